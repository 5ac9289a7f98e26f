-- The fields of each LONG signal's alert. Halves are rounded up in their decimal form.
-- uses: finite_params
SELECT signal_id, symbol || '/USDT' AS pair,
       format('${:.4f}', round(try_cast(price::VARCHAR AS DECIMAL(38, 20)), 4)::DOUBLE)
           AS entry_text,
       format('${:.4f}', round(try_cast(take_profit::VARCHAR AS DECIMAL(38, 20)), 4)::DOUBLE)
           AS tp_text,
       format('${:.4f}', round(try_cast(stop_loss::VARCHAR AS DECIMAL(38, 20)), 4)::DOUBLE)
           AS sl_text,
       format('+{:.1f}%', round(try_cast((tp_pct * 100)::VARCHAR AS DECIMAL(38, 20)), 1)::DOUBLE)
           AS tp_pct_text,
       format('-{:.1f}%', round(try_cast((sl_pct * 100)::VARCHAR AS DECIMAL(38, 20)), 1)::DOUBLE)
           AS sl_pct_text,
       format('{:.2f}%', round(try_cast(probability::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE)
           AS probability_text,
       strftime(created_at, '%Y-%m-%d %H:%M:%S') AS time_text
FROM signal_log LEFT JOIN finite_params USING (symbol)
WHERE status = 'LONG'
