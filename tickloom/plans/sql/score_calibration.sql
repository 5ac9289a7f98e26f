-- Scores by tenths against the share of large moves.
-- uses: judged_scores
SELECT symbol, least(floor(10 * p), 9)::INTEGER AS bucket_no,
       count(*) AS n_scores, avg(p) AS mean_p, avg(label) AS hit_rate
FROM judged_scores
GROUP BY symbol, bucket_no
