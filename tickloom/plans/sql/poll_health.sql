-- The collector's counts per hour.
-- uses: poll_answers, scan_news_json, valid_articles, unseen_titles
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_polls,
       count(*) FILTER (answer IS NULL) AS n_unreadable,
       count(answer) FILTER ((answer ->> '$.status') IS DISTINCT FROM 'ok') AS n_refused,
       coalesce(sum(a.n), 0)::BIGINT AS n_articles,
       coalesce(sum(v.n), 0)::BIGINT AS n_valid,
       coalesce(sum(u.n), 0)::BIGINT AS n_unseen
FROM poll_answers
LEFT JOIN (SELECT poll_id, count(*) AS n FROM scan_news_json GROUP BY ALL) AS a USING (poll_id)
LEFT JOIN (SELECT poll_id, count(*) AS n FROM valid_articles GROUP BY ALL) AS v USING (poll_id)
LEFT JOIN (SELECT poll_id, count(*) AS n FROM unseen_titles GROUP BY ALL) AS u USING (poll_id)
GROUP BY hour_start
