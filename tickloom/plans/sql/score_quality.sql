-- The area under the ROC curve, by rank sums, and the Brier score.
-- uses: judged_scores
WITH ranked AS (
SELECT *, rank() OVER (PARTITION BY symbol ORDER BY p)
          + (count(*) OVER (PARTITION BY symbol, p) - 1) / 2 AS mid_rank
FROM judged_scores)
SELECT symbol, count(*) AS n_scores, count(*) FILTER (label = 1) AS n_pos,
       (sum(mid_rank * label) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * (n_scores - n_pos), 0)
           AS auc,
       avg((p - label) ^ 2) AS brier
FROM ranked
GROUP BY symbol
