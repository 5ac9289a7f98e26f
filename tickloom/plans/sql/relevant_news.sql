-- The English articles on crypto and at least one other topic.
-- uses: scan_news_json, text_topics
SELECT poll_id, item_no, title,
       bool_or(topic = 'geopolitics') AS is_geopolitics,
       bool_or(topic = 'macro') AS is_macro,
       bool_or(topic = 'regulation') AS is_regulation
FROM (SELECT *, unnest([title, description]) AS text FROM scan_news_json)
JOIN text_topics USING (text)
WHERE coalesce(lang, 'en') = 'en'
GROUP BY poll_id, item_no, title
HAVING bool_or(topic = 'crypto') AND bool_or(topic != 'crypto')
