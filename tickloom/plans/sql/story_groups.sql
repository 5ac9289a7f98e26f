-- The articles connected by equal URLs or titles, by transitive closure.
WITH RECURSIVE marks AS (
SELECT news_id, 'url' AS kind, url AS mark FROM market_news
UNION ALL
SELECT news_id, 'title',
       translate(trim(title, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
FROM market_news),
links AS (
SELECT a.news_id AS member, b.news_id AS other
FROM marks AS a JOIN marks AS b USING (kind, mark)
WHERE mark != ''),
reached AS (
SELECT news_id, news_id AS member FROM market_news
UNION
SELECT news_id, other FROM reached JOIN links USING (member))
SELECT news_id, min(member) AS story_id, count(*) AS story_size
FROM reached
GROUP BY news_id
