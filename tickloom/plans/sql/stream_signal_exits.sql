-- The first tick that reaches a level of each standing signal.
-- uses: latest_signals, usable_ticks
SELECT s.symbol, s.signal_id,
       CASE WHEN t.tick_id IS NULL THEN 'open'
            WHEN t.price <= s.stop_loss THEN 'stop_loss'
            ELSE 'take_profit' END AS outcome,
       t.tick_id, t.quoted_at AS exit_ts, t.price AS exit_price
FROM latest_signals AS s
LEFT JOIN usable_ticks AS t
       ON t.symbol = s.symbol AND t.quoted_at > s.created_at
      AND (t.price <= s.stop_loss OR t.price >= s.take_profit)
WHERE s.status = 'LONG' AND isfinite(s.take_profit) AND isfinite(s.stop_loss)
QUALIFY row_number() OVER (PARTITION BY s.symbol ORDER BY t.quoted_at, t.tick_id) = 1
