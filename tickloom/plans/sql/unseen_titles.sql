-- The valid titles that are not stored, with their first copy.
-- uses: valid_articles
SELECT title, poll_id, item_no, count(*) OVER (PARTITION BY title) AS n_copies
FROM valid_articles ANTI JOIN market_news USING (title)
QUALIFY row_number() OVER (PARTITION BY title ORDER BY poll_id, item_no) = 1
