-- The alerts that have not been sent, without their wording.
-- uses: stream_news_alerts
SELECT 'signal' AS kind, signal_id AS ref_id, symbol AS subject, 'Markdown' AS parse_mode
FROM signal_log ANTI JOIN (FROM sent_alerts WHERE kind = 'signal') USING (signal_id)
WHERE status = 'LONG'
UNION ALL
SELECT 'news', news_id, title, 'HTML' FROM stream_news_alerts
