-- The marker and the escaped fields of each article's alert.
WITH escaped AS (
SELECT *, list_transform(
           [title, source_name, url],
           lambda field: field.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
                              .replace('"', '&quot;').replace('''', '&#39;')) AS fields
FROM market_news)
SELECT news_id,
       CASE WHEN upper(sentiment) IN ('POSITIVE', 'BULLISH') THEN 'up'
            WHEN upper(sentiment) IN ('NEGATIVE', 'BEARISH') THEN 'down'
            ELSE 'neutral' END AS marker,
       fields[1] AS title_html, fields[2] AS source_html, fields[3] AS url_html
FROM escaped
