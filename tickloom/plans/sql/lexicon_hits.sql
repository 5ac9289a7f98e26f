-- How often each scored term occurs.
-- uses: scored_terms, article_tokens
SELECT term, valence, count(news_id) AS n_hits, count(DISTINCT news_id) AS n_articles
FROM scored_terms LEFT JOIN article_tokens USING (term)
GROUP BY term, valence
