-- The exponential average, computed bar by bar.
-- uses: clean_bars
WITH RECURSIVE averaged AS (
SELECT seq, symbol, ts, row_no, close_price, close_price AS ema FROM clean_bars WHERE row_no = 1
UNION ALL
SELECT b.seq, b.symbol, b.ts, b.row_no, b.close_price,
       (1 - 2 / 51) * a.ema + 2 / 51 * b.close_price
FROM averaged AS a JOIN clean_bars AS b ON b.symbol = a.symbol AND b.row_no = a.row_no + 1)
SELECT seq, symbol, ts, ema, (close_price - ema > 1e-12 * abs(ema))::INTEGER AS trend
FROM averaged
