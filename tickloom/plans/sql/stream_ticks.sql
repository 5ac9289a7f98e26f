-- One flat bar per symbol and 30-second cycle.
-- uses: usable_ticks
SELECT symbol, time_bucket(INTERVAL 30 SECONDS, received_at) + INTERVAL 30 SECONDS AS ts, tick_id,
       price AS open_price, price AS high_price, price AS low_price, price AS close_price,
       0::DOUBLE AS volume
FROM usable_ticks
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY quoted_at DESC, tick_id DESC) = 1
