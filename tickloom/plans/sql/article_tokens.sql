-- The numbered tokens of each stored article.
-- uses: article_texts
WITH split AS (
SELECT news_id,
       list_filter(
           list_transform(regexp_split_to_array(text, '[[:space:]]+'),
                          lambda t: regexp_replace(t, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')),
           lambda t: t != '') AS tokens
FROM article_texts)
SELECT news_id, place, token, lower(token) AS term
FROM (SELECT news_id, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token FROM split)
