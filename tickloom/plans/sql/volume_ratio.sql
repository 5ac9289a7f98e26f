-- Volume relative to its 12-bar mean.
-- uses: clean_bars
SELECT seq, symbol, ts,
       CASE WHEN count(volume) OVER (PARTITION BY symbol) = 0 THEN 1
            WHEN count(volume) OVER recent = 12
            THEN volume / nullif(avg(volume) OVER recent + 1e-9, 0) END AS volume_ratio
FROM clean_bars
WINDOW recent AS (PARTITION BY symbol ORDER BY row_no ROWS 11 PRECEDING)
