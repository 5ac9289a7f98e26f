-- One position per symbol at a time, followed trade by trade.
-- uses: signal_outcomes
WITH RECURSIVE numbered AS MATERIALIZED (
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY created_at, signal_id) AS place
FROM signal_outcomes),
taken AS (
SELECT symbol, place, 1::BIGINT AS trade_no FROM numbered WHERE place = 1
UNION ALL
SELECT t.symbol, min(later.place), t.trade_no + 1
FROM taken AS t
JOIN numbered AS held ON held.symbol = t.symbol AND held.place = t.place
JOIN numbered AS later ON later.symbol = t.symbol AND later.created_at >= held.exit_ts
GROUP BY t.symbol, t.trade_no),
compounded AS (
SELECT symbol, trade_no, signal_id, outcome, exit_ts,
       product(1 + coalesce(trade_return, 0)) OVER (PARTITION BY symbol ORDER BY trade_no) AS equity
FROM taken JOIN numbered USING (symbol, place))
SELECT *, greatest(1, max(equity) OVER (PARTITION BY symbol ORDER BY trade_no)) AS peak_equity
FROM compounded
