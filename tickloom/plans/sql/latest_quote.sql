-- Each symbol's last quote of each day.
-- uses: usable_ticks
SELECT symbol, quoted_at::DATE AS quote_date, tick_id, quoted_at AS ts, price
FROM usable_ticks
QUALIFY row_number() OVER (PARTITION BY symbol, quote_date ORDER BY ts DESC, tick_id DESC) = 1
