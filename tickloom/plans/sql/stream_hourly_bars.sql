-- The hourly bars of all ticks.
-- uses: usable_ticks
SELECT symbol, date_trunc('hour', quoted_at) AS ts,
       first(price ORDER BY quoted_at, tick_id) AS open_price,
       max(price) AS high_price,
       min(price) AS low_price,
       last(price ORDER BY quoted_at, tick_id) AS close_price,
       coalesce(sum(volume), 0) AS volume,
       count(*) AS n_ticks
FROM usable_ticks
GROUP BY symbol, ts
