-- Each feature's last seven days against its past.
-- uses: feature_values
SELECT symbol, feature,
       count(*) FILTER (past) AS n_past,
       count(*) FILTER (NOT past) AS n_recent,
       avg(x) FILTER (past) AS mean_past,
       avg(x) FILTER (NOT past) AS mean_recent,
       CASE WHEN count(DISTINCT x) FILTER (past) > 1 THEN stddev_samp(x) FILTER (past)
            WHEN n_past > 1 THEN 0 END AS std_past,
       (mean_recent - mean_past) / nullif(std_past, 0) AS drift
FROM (SELECT *, ts < TIMESTAMP '2024-01-24' AS past FROM feature_values)
GROUP BY symbol, feature
