-- The stored closes that the feed states differently.
-- uses: clean_bars, fresh_bars
SELECT symbol, ts, stored_close, feed_close, feed_close / nullif(stored_close, 0) - 1 AS revision
FROM (SELECT symbol, ts, arg_max(close_price, seq) AS stored_close FROM clean_bars GROUP BY ALL)
JOIN (SELECT symbol, ts, arg_max(close_price, seq) AS feed_close FROM fresh_bars GROUP BY ALL)
     USING (symbol, ts)
WHERE abs(feed_close - stored_close) > 1e-9 * abs(stored_close)
