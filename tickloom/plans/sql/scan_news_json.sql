-- One row per article of each poll.
-- uses: poll_answers
WITH listed AS (SELECT *, json_extract(answer, '$.articles[*]') AS articles FROM poll_answers),
items AS (
SELECT *, generate_subscripts(articles, 1)::INTEGER AS item_no, unnest(articles) AS article
FROM listed)
SELECT poll_id, item_no, fetched_at, lang,
       article ->> '$.publishedAt' AS published_raw,
       article ->> '$.source.name' AS source_name,
       article ->> '$.title' AS title,
       article ->> '$.description' AS description,
       article ->> '$.url' AS url
FROM items
