-- Each log row with the majority vote of itself and the two rows of its symbol before it.
WITH votes AS (
SELECT signal_id, symbol, created_at, status,
       CAST(count(*) OVER voters AS INTEGER) AS n_votes,
       CAST(count(*) FILTER (status = 'LONG') OVER voters AS INTEGER) AS n_long
FROM signal_log
WINDOW voters AS (PARTITION BY symbol ORDER BY created_at, signal_id ROWS 2 PRECEDING))
SELECT *, CASE WHEN n_long >= 2 THEN 'LONG' ELSE 'Wait & See' END AS confirmed_status
FROM votes
