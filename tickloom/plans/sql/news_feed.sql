-- The dashboard's news panel.
SELECT (row_number() OVER (ORDER BY created_at DESC, news_id DESC))::INTEGER AS feed_no,
       news_id, source_name, left(title, 55) || '...' AS headline,
       if(sentiment IN ('POSITIVE', 'NEGATIVE'), sentiment, 'NEUTRAL') AS sentiment,
       published_at, description, url
FROM market_news
QUALIFY feed_no <= 10
