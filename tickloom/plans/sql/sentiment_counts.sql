-- The label counts of the ten latest articles.
SELECT count(*) AS n_articles,
       count(*) FILTER (sentiment = 'POSITIVE') AS n_positive,
       count(*) FILTER (sentiment = 'NEGATIVE') AS n_negative,
       count(*) FILTER (sentiment = 'NEUTRAL') AS n_neutral
FROM (FROM market_news ORDER BY created_at DESC, news_id DESC LIMIT 10)
