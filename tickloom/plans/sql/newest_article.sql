-- The article with the highest id.
SELECT news_id, source_name, title, description, url,
       if(sentiment != '', sentiment, 'NEUTRAL') AS sentiment
FROM market_news
ORDER BY news_id DESC
LIMIT 1
