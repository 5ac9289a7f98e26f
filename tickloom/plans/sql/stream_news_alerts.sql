-- The first article of each title that has not been sent.
-- uses: news_alert_fields
SELECT title, news_id, source_name, url, marker
FROM market_news
JOIN news_alert_fields USING (news_id)
ANTI JOIN (FROM sent_alerts WHERE kind = 'news') USING (title)
QUALIFY news_id = min(news_id) OVER (PARTITION BY title)
