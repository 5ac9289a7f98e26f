-- The topics that each title or description, incoming or stored, mentions as whole words.
-- uses: scan_news_json
WITH texts AS (
SELECT unnest([title, description]) AS text FROM scan_news_json
UNION
SELECT unnest([title, description]) FROM market_news),
fenced AS (
SELECT text, regexp_replace(translate(text, '<>', '##'), '([\pL\p{Nd}]+)', '<\1>', 'g') AS words
FROM texts),
flagged AS (
SELECT text,
       regexp_matches(words, '(?i)<(war|conflict|military|sanction|geopolitical> <crisis'
                             || '|oil> <prices|crude)>') AS geopolitics,
       regexp_matches(words, '(?i)<(fed> <rate|interest> <rate|inflation|recession|FOMC'
                             || '|central> <bank|liquidity> <crunch|brent)>') AS macro,
       regexp_matches(words, '(?i)<(SEC|CFTC|regulation|subprime|ETF|wall> <street|banking)>')
           AS regulation,
       regexp_matches(words, '(?i)<(crypto|bitcoin|ethereum|btc|eth)>') AS crypto
FROM fenced)
SELECT text, topic
FROM (UNPIVOT flagged ON COLUMNS(* EXCLUDE (text)) INTO NAME topic VALUE mentioned)
WHERE mentioned
