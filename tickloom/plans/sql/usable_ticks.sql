-- The ticks with a time and a price, each once.
SELECT DISTINCT tick_id, split_part(ticker, '-', 1) AS symbol, ts AS quoted_at, price,
       if(isfinite(volume), volume, NULL) AS volume, received_at
FROM price_ticks
WHERE ts IS NOT NULL AND isfinite(price)
