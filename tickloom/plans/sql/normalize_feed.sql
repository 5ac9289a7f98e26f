-- The provider's hourly and daily bars in one layout.
SELECT seq, split_part(ticker, '-', 1) AS symbol,
       coalesce(f.ts, bar_date::TIMESTAMP) AS ts,
       f.ts IS NULL AND bar_date IS NOT NULL AS daily,
       if(isfinite(open_price), open_price, NULL) AS open_price,
       if(isfinite(high_price), high_price, NULL) AS high_price,
       if(isfinite(low_price), low_price, NULL) AS low_price,
       if(isfinite(close_price), close_price, NULL) AS close_price,
       if(isfinite(volume), volume, NULL) AS volume
FROM feed_bars AS f
