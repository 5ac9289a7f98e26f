-- The first later bar that reaches a level of each LONG signal, by trying all of them.
-- uses: clean_bars
WITH longs AS (
SELECT * FROM signal_log
WHERE status = 'LONG' AND isfinite(price) AND isfinite(take_profit) AND isfinite(stop_loss)
  AND price > 0 AND take_profit > 0 AND stop_loss > 0),
exits AS (
SELECT signal_id, min(row_no) AS row_no
FROM longs JOIN clean_bars USING (symbol)
WHERE ts > created_at AND (coalesce(low_price, close_price) <= stop_loss
                           OR coalesce(high_price, close_price) >= take_profit)
GROUP BY signal_id)
SELECT signal_id, symbol, created_at,
       CASE WHEN ts IS NULL THEN 'open'
            WHEN coalesce(low_price, close_price) <= stop_loss THEN 'stop_loss'
            ELSE 'take_profit' END AS outcome,
       ts AS exit_ts,
       CASE outcome WHEN 'stop_loss' THEN stop_loss WHEN 'take_profit' THEN take_profit END
           / price - 1 AS trade_return
FROM longs LEFT JOIN exits USING (signal_id) LEFT JOIN clean_bars USING (symbol, row_no)
