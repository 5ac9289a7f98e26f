-- The logged signals that break a rule.
-- uses: finite_params
WITH logged AS (
SELECT signal_id, symbol, status, tp_pct, sl_pct, 100 * coalesce(confidence, 0.52) AS needed,
       if(isfinite(price), price, NULL) AS price,
       if(isfinite(probability), probability, NULL) AS probability,
       if(isfinite(take_profit), take_profit, NULL) AS take_profit,
       if(isfinite(stop_loss), stop_loss, NULL) AS stop_loss,
       min(signal_id) OVER (PARTITION BY symbol, created_at) AS first_id
FROM signal_log LEFT JOIN finite_params USING (symbol))
SELECT signal_id, 'unscored' AS issue, symbol FROM logged
WHERE probability IS NULL OR status IS NULL
UNION ALL
SELECT signal_id, 'unknown_status', symbol FROM logged
WHERE status NOT IN ('LONG', 'Wait & See')
UNION ALL
SELECT signal_id, 'wrong_status', symbol FROM logged
WHERE (status = 'LONG' AND probability < needed - 0.005)
   OR (status = 'Wait & See' AND probability > needed + 0.005)
UNION ALL
SELECT signal_id, 'missing_level', symbol FROM logged
WHERE status = 'LONG' AND (take_profit IS NULL OR stop_loss IS NULL)
UNION ALL
SELECT signal_id, 'wrong_level', symbol FROM logged
WHERE status = 'LONG' AND (abs(take_profit - price * (1 + tp_pct)) > 1e-6 * abs(price)
                           OR abs(stop_loss - price * (1 - sl_pct)) > 1e-6 * abs(price))
UNION ALL
SELECT signal_id, 'duplicate', symbol FROM logged
WHERE first_id < signal_id
