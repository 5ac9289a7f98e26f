-- The move over the next three bars, and whether it is large.
-- uses: clean_bars, finite_params
SELECT seq, symbol, ts,
       abs(lead(close_price, 3) OVER series - close_price) / nullif(close_price, 0) AS future_move,
       if(future_move >= coalesce(move_threshold, 0.018), 1, 0) AS label
FROM clean_bars LEFT JOIN finite_params USING (symbol)
WINDOW series AS (PARTITION BY symbol ORDER BY ts, seq)
