-- The anchor's absolute returns.
-- uses: bar_returns
SELECT seq, ts, abs(ret_1) AS anchor_vol_1, abs(ret_3) AS anchor_vol_3
FROM bar_returns
WHERE symbol = 'BTC'
