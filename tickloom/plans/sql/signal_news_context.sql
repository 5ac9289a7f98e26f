-- Each signal with the label counts of the ten articles stored last before it.
WITH numbered AS (
SELECT *, row_number() OVER (ORDER BY created_at, news_id) AS place FROM market_news),
ends AS (SELECT created_at, max(place) AS last_place FROM numbered GROUP BY created_at),
shown AS (
SELECT signal_id, symbol, unnest(range(-9, 1)) + last_place AS place
FROM signal_log AS s ASOF LEFT JOIN ends AS e ON s.created_at >= e.created_at)
SELECT signal_id, symbol, arg_max(news_id, place) AS newest_news_id,
       count(news_id) AS n_articles,
       count(*) FILTER (sentiment = 'POSITIVE') AS n_positive,
       count(*) FILTER (sentiment = 'NEGATIVE') AS n_negative,
       count(*) FILTER (sentiment = 'NEUTRAL') AS n_neutral
FROM shown LEFT JOIN numbered USING (place)
GROUP BY signal_id, symbol
