-- Hourly bars over four years and one-minute bars over the last day.
-- uses: usable_ticks
WITH placed AS (
SELECT *, '1h' AS bar_size, date_trunc('hour', quoted_at) AS ts
FROM usable_ticks
WHERE quoted_at > (SELECT max(quoted_at) FROM usable_ticks) - INTERVAL 1461 DAYS
UNION ALL
SELECT *, '1m', date_trunc('minute', quoted_at)
FROM usable_ticks
WHERE quoted_at > (SELECT max(quoted_at) FROM usable_ticks) - INTERVAL 24 HOURS)
SELECT symbol, bar_size, ts,
       first(price ORDER BY quoted_at, tick_id) AS open_price,
       max(price) AS high_price,
       min(price) AS low_price,
       last(price ORDER BY quoted_at, tick_id) AS close_price,
       coalesce(sum(volume), 0) AS volume,
       count(*) AS n_ticks
FROM placed
GROUP BY symbol, bar_size, ts
