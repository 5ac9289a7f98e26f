-- The valid scores with the label of the last bar at or before them.
-- uses: move_label
WITH known AS (
SELECT * FROM move_label QUALIFY seq = max(seq) OVER (PARTITION BY symbol, ts)),
matched AS MATERIALIZED (
SELECT s.symbol, s.p, m.label, m.future_move
FROM model_scores AS s ASOF JOIN known AS m ON m.symbol = s.symbol AND s.ts >= m.ts)
SELECT symbol, p, label
FROM matched
WHERE future_move IS NOT NULL AND isfinite(p) AND p BETWEEN 0 AND 1
