-- Returns over 1, 3 and 12 bars.
-- uses: clean_bars
SELECT seq, symbol, ts,
       close_price / nullif(lag(close_price, 1) OVER series, 0) - 1 AS ret_1,
       close_price / nullif(lag(close_price, 3) OVER series, 0) - 1 AS ret_3,
       close_price / nullif(lag(close_price, 12) OVER series, 0) - 1 AS ret_12
FROM clean_bars
WINDOW series AS (PARTITION BY symbol ORDER BY ts, seq)
