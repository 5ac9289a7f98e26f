-- The anchor's price at each publication and three hours later.
-- uses: clean_bars
WITH closes AS (
SELECT ts, arg_max(close_price, seq) AS price FROM clean_bars WHERE symbol = 'BTC' GROUP BY ts)
SELECT news_id, sentiment, b.price AS price_before, a.price AS price_after,
       if(a.ts != b.ts, a.price / nullif(b.price, 0) - 1, NULL) AS reaction
FROM (FROM market_news WHERE published_at IS NOT NULL) AS n
ASOF LEFT JOIN closes AS b ON n.published_at >= b.ts
ASOF LEFT JOIN closes AS a ON n.published_at + INTERVAL 3 HOURS >= a.ts
