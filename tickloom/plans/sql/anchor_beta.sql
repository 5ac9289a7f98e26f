-- The monthly slope and correlation of hourly returns on the anchor's.
-- uses: compact_hourly_bars
WITH hourly AS (
SELECT b.symbol, b.ts, b.close_price / a.close_price - 1 AS ret
FROM compact_hourly_bars AS a
JOIN compact_hourly_bars AS b ON b.symbol = a.symbol AND b.ts = a.ts + INTERVAL 1 HOUR
WHERE a.close_price > 0 AND b.close_price > 0)
SELECT s.symbol, date_trunc('month', ts)::DATE AS month_start, count(*) AS n_hours,
       if(count(DISTINCT m.ret) > 1, regr_slope(s.ret, m.ret), NULL) AS beta,
       if(count(DISTINCT m.ret) > 1 AND count(DISTINCT s.ret) > 1, corr(s.ret, m.ret), NULL)
           AS correlation
FROM hourly AS s JOIN hourly AS m USING (ts)
WHERE s.symbol != 'BTC' AND m.symbol = 'BTC'
GROUP BY s.symbol, month_start
