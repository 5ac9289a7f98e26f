-- The unbroken runs of LONG rows.
WITH marked AS (
SELECT *, status IS NOT DISTINCT FROM 'LONG' AS is_long,
       row_number() OVER logged AS place, lead(created_at) OVER logged AS next_at
FROM signal_log
WINDOW logged AS (PARTITION BY symbol ORDER BY created_at, signal_id)),
runs AS (
SELECT *, place - row_number() OVER (PARTITION BY symbol ORDER BY place) AS run
FROM marked
WHERE is_long)
SELECT first(signal_id ORDER BY place) AS first_id, symbol,
       min(created_at) AS started_at, max(created_at) AS last_at,
       last(next_at ORDER BY place) AS ended_at,
       first(price ORDER BY place) AS entry_price, count(*) AS n_signals
FROM runs
GROUP BY symbol, run
