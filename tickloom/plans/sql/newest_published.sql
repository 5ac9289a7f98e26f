-- The ten newest relevant articles, less the withdrawn ones.
-- uses: relevant_news, timed_articles
SELECT (row_number() OVER (ORDER BY published_at DESC, poll_id, item_no))::INTEGER AS rank_no,
       poll_id, item_no, title, published_at
FROM timed_articles SEMI JOIN relevant_news USING (poll_id, item_no)
QUALIFY rank_no <= 10 AND is_valid
