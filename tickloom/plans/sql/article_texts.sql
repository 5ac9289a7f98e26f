-- The text of each stored article that is scored.
SELECT news_id, if(coalesce(description, '') = '', title, title || '. ' || description) AS text
FROM market_news
