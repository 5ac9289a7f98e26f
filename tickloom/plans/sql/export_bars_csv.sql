-- The clean bars, which an export and import must leave unchanged.
-- uses: clean_bars
SELECT symbol, ts, open_price, high_price, low_price, close_price, volume
FROM clean_bars
