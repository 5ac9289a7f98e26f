-- Label counts and mean score per day and topic.
-- uses: sentiment_scores, text_topics
WITH topics AS (
SELECT DISTINCT news_id, topic
FROM (SELECT news_id, unnest([title, description]) AS text FROM market_news)
JOIN text_topics USING (text)
WHERE topic != 'crypto')
SELECT coalesce(published_at, created_at)::DATE AS news_date, coalesce(t.topic, 'other') AS topic,
       count(*) AS n_articles,
       count(*) FILTER (sentiment = 'POSITIVE') AS n_positive,
       count(*) FILTER (sentiment = 'NEGATIVE') AS n_negative,
       count(*) FILTER (sentiment = 'NEUTRAL') AS n_neutral,
       avg(score) AS mean_score
FROM (SELECT * EXCLUDE (sentiment) FROM market_news)
JOIN sentiment_scores USING (news_id)
LEFT JOIN topics AS t USING (news_id)
GROUP BY ALL
