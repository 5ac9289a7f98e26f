-- Label counts in every 24-hour window that starts on a full hour.
WITH placed AS (
SELECT sentiment,
       date_trunc('hour', coalesce(published_at, created_at)) - to_hours(unnest(range(24)))
           AS window_start
FROM market_news)
SELECT window_start, count(*) AS n_articles,
       count(*) FILTER (sentiment = 'POSITIVE') AS n_positive,
       count(*) FILTER (sentiment = 'NEGATIVE') AS n_negative,
       count(*) FILTER (sentiment = 'NEUTRAL') AS n_neutral
FROM placed
GROUP BY window_start
