-- What each threshold from 1% to 99% would have signalled and caught.
-- uses: judged_scores
SELECT symbol, threshold_pct,
       count(*) FILTER (p >= threshold_pct / 100) AS n_long,
       count(*) FILTER (p >= threshold_pct / 100 AND label = 1) AS n_hits,
       n_hits / nullif(n_long, 0) AS hit_rate,
       n_hits / nullif(count(*) FILTER (label = 1), 0) AS recall
FROM (SELECT *, unnest(range(1, 100))::INTEGER AS threshold_pct FROM judged_scores)
GROUP BY symbol, threshold_pct
