-- The last bar of each series.
-- uses: clean_bars
SELECT * EXCLUDE (row_no)
FROM clean_bars
QUALIFY row_no = max(row_no) OVER (PARTITION BY symbol)
