-- Active and idle signals per symbol and day.
WITH marked AS (
SELECT *,
       coalesce(isfinite(probability) AND probability > 0 AND contains(status, 'LONG'), false)
           AS active
FROM signal_log)
SELECT symbol, created_at::DATE AS log_date,
       count(*) FILTER (active) AS n_active,
       count(*) FILTER (NOT active) AS n_idle,
       avg(probability) FILTER (active) AS mean_probability
FROM marked
GROUP BY symbol, log_date
