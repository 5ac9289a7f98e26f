-- The articles with a valid title.
-- uses: timed_articles
SELECT poll_id, item_no, title, published_at, stated_at IS NULL AS time_assumed
FROM timed_articles
WHERE is_valid
