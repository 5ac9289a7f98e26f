-- The 12-bar mean, deviation and bands.
-- uses: clean_bars
WITH framed AS (
SELECT *, list(close_price) OVER (PARTITION BY symbol ORDER BY row_no ROWS 11 PRECEDING) AS closes
FROM clean_bars),
moments AS (
SELECT *, list_min(closes) = list_max(closes) AS flat,
       if(row_no >= 12, if(flat, close_price, list_avg(closes)), NULL) AS mean_12,
       if(row_no >= 12, if(flat, 0, list_stddev_samp(closes)), NULL) AS std_12
FROM framed)
SELECT seq, symbol, ts, mean_12, std_12,
       mean_12 + 2 * std_12 AS bb_upper,
       mean_12 - 2 * std_12 AS bb_lower,
       (close_price - bb_lower) / (bb_upper - bb_lower + 1e-9) AS bb_position
FROM moments
