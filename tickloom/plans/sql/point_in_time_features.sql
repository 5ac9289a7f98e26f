-- Each score with the features known at its time.
-- uses: bar_features
WITH known AS (
SELECT * FROM bar_features QUALIFY seq = max(seq) OVER (PARTITION BY symbol, ts))
SELECT s.score_id, s.symbol, b.seq AS bar_seq,
       b.ret_1, b.ret_3, b.ret_12, b.bb_position, b.volume_ratio,
       a.anchor_vol_1, a.anchor_vol_3, b.trend, b.vol_regime
FROM model_scores AS s
ASOF LEFT JOIN known AS b ON b.symbol = s.symbol AND s.ts >= b.ts
ASOF LEFT JOIN (FROM known WHERE symbol = 'BTC') AS a ON s.ts >= a.ts
