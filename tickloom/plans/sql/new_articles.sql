-- The articles that an ingestion stores, without their id and label.
-- uses: relevant_news, timed_articles
SELECT title, poll_id, item_no, source_name, description, url, published_at,
       fetched_at AS created_at
FROM timed_articles
SEMI JOIN relevant_news USING (poll_id, item_no)
ANTI JOIN market_news USING (title)
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY title ORDER BY poll_id, item_no) = 1
