-- The log with each symbol's newest row decided anew.
-- uses: latest_signals, signal_decision, finite_params
WITH newest AS (
SELECT * FROM signal_decision
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, score_id DESC) = 1),
changed AS (
SELECT l.signal_id, symbol, l.price, d.probability, d.status,
       if(d.status = 'LONG' AND isfinite(l.price), l.price * (1 + tp_pct), NULL) AS take_profit,
       if(d.status = 'LONG' AND isfinite(l.price), l.price * (1 - sl_pct), NULL) AS stop_loss,
       l.created_at, true AS updated
FROM latest_signals AS l JOIN newest AS d USING (symbol) LEFT JOIN finite_params USING (symbol))
SELECT * FROM changed
UNION ALL
SELECT *, false FROM signal_log ANTI JOIN changed USING (signal_id)
