-- Counts of the damage in each symbol's raw history.
-- uses: parsed_bars
WITH marked AS (
SELECT *, ts IS NOT NULL AND close_price IS NOT NULL AS clean,
       max(ts) FILTER (close_price IS NOT NULL) OVER (
           PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS newest_before
FROM parsed_bars)
SELECT symbol, count(*) AS n_rows,
       count(*) - count(ts) AS n_bad_time,
       count(*) - count(close_price) AS n_bad_close,
       count(*) FILTER (clean) AS n_clean,
       count(*) FILTER (clean AND volume IS NULL) AS n_no_volume,
       n_clean - count(DISTINCT ts) FILTER (clean) AS n_repeats,
       count(*) FILTER (clean AND ts < newest_before) AS n_late,
       count(*) FILTER (clean AND open_price = high_price AND high_price = low_price
                        AND low_price = close_price AND volume = 0) AS n_flat,
       count(*) FILTER (clean AND high_price < low_price) AS n_crossed,
       count(*) FILTER (clean AND close_price <= 0) AS n_nonpositive
FROM marked
GROUP BY symbol
