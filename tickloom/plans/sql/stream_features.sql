-- The latest features with the length and the average of each series.
-- uses: bar_features, latest_features
SELECT l.symbol, b.row_no AS n_bars, seq, l.ts, l.close_price, b.ema,
       l.* EXCLUDE (symbol, seq, ts, close_price)
FROM latest_features AS l JOIN bar_features AS b USING (seq)
