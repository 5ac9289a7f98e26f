-- The store after each priced tick was appended as a flat bar.
-- uses: clean_bars
SELECT symbol, ts, 'stored' AS origin, open_price, high_price, low_price, close_price, volume
FROM clean_bars
UNION ALL
SELECT split_part(ticker, '-', 1), date_trunc('second', received_at), 'tick',
       price, price, price, price, 0
FROM price_ticks
WHERE isfinite(price)
