-- The store after imported symbols have replaced their history.
-- uses: clean_bars, scan_bars_csv
SELECT symbol, ts, 'file' AS origin, open_price, high_price, low_price, close_price, volume
FROM scan_bars_csv
UNION ALL
SELECT symbol, ts, 'stored', open_price, high_price, low_price, close_price, volume
FROM clean_bars
WHERE symbol NOT IN (SELECT symbol FROM scan_bars_csv)
