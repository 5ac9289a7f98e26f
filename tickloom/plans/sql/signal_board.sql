-- The dashboard's market panel. Halves are rounded up in their decimal form.
-- uses: stream_board
WITH shown AS (
SELECT symbol, created_at, price, active,
       if(active, status, 'Idle') AS status,
       if(active, probability, NULL) AS probability,
       if(active, take_profit, NULL) AS take_profit,
       if(active, stop_loss, NULL) AS stop_loss
FROM stream_board)
SELECT symbol, strftime(created_at, '%H:%M:%S') AS sync_time,
       format('${:,.4f}', round(try_cast(price::VARCHAR AS DECIMAL(38, 20)), 4)::DOUBLE)
           AS price_text,
       active, status, probability,
       format('${:,.2f}', round(try_cast(take_profit::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE)
           AS tp_text,
       format('${:,.2f}', round(try_cast(stop_loss::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE)
           AS sl_text
FROM shown
