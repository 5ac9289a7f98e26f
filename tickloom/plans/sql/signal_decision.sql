-- LONG or wait for every score, with its levels.
-- uses: finite_params
SELECT score_id, symbol, ts, price,
       round((100 * chance)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS probability,
       if(chance >= coalesce(confidence, 0.52), 'LONG', 'Wait & See') AS status,
       if(status = 'LONG' AND isfinite(price), price * (1 + tp_pct), NULL) AS take_profit,
       if(status = 'LONG' AND isfinite(price), price * (1 - sl_pct), NULL) AS stop_loss
FROM (SELECT *, if(isfinite(p), p, 0) AS chance FROM model_scores)
LEFT JOIN finite_params USING (symbol)
