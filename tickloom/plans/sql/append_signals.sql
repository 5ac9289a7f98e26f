-- The log with the decisions appended under consecutive new ids.
-- uses: signal_decision
SELECT signal_id, NULL::BIGINT AS score_id, * EXCLUDE (signal_id)
FROM signal_log
UNION ALL
SELECT (SELECT coalesce(max(signal_id), 0) FROM signal_log) + row_number() OVER (ORDER BY score_id),
       score_id, symbol, price, probability, status, take_profit, stop_loss, ts
FROM signal_decision
