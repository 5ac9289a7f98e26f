-- The articles with their publish time, and whether their title is valid.
-- uses: scan_news_json
SELECT *,
       if(regexp_full_match(published_raw, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ'),
          try_strptime(published_raw, '%Y-%m-%dT%H:%M:%SZ'), NULL) AS stated_at,
       coalesce(stated_at, fetched_at) AS published_at,
       title != '' AND NOT contains(title, '[Removed]') AS is_valid
FROM scan_news_json
