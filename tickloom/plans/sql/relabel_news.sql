-- The stored labels that differ from the current lexicon's.
-- uses: sentiment_scores
SELECT news_id, n.sentiment AS old_sentiment, s.sentiment AS new_sentiment
FROM market_news AS n JOIN sentiment_scores AS s USING (news_id)
WHERE n.sentiment IS DISTINCT FROM s.sentiment
