-- Each symbol's newest log row.
SELECT symbol, * EXCLUDE (symbol)
FROM signal_log
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY created_at DESC, signal_id DESC) = 1
