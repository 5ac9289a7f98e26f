-- The bars with a time and a close, numbered along each series.
-- uses: parsed_bars
SELECT seq, symbol, ts,
       row_number() OVER (PARTITION BY symbol ORDER BY ts, seq) AS row_no,
       open_price, high_price, low_price, close_price, volume
FROM parsed_bars
WHERE ts IS NOT NULL AND close_price IS NOT NULL
