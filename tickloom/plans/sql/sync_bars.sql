-- The history after missing symbols were loaded and stale ones upserted.
-- uses: clean_bars, fresh_bars, freshness
WITH downloaded AS (
SELECT 'feed' AS origin, b.seq, p.symbol, b.* EXCLUDE (seq, symbol)
FROM fresh_bars AS b
JOIN feed_bars AS raw USING (seq)
JOIN symbol_params AS p ON p.ticker = raw.ticker
JOIN freshness AS f ON f.symbol = p.symbol
WHERE b.ts BETWEEN f.load_from AND TIMESTAMP '2024-01-31')
SELECT *
FROM (FROM downloaded UNION ALL SELECT 'stored', * EXCLUDE (row_no) FROM clean_bars)
QUALIFY bool_and(origin = 'stored') OVER (PARTITION BY symbol)
     OR row_number() OVER (PARTITION BY symbol, ts ORDER BY origin, seq DESC) = 1
