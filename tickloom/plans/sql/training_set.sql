-- Each bar's label with the complete features of the bar before it.
-- uses: bar_features, move_label
SELECT b.seq, b.symbol, b.ts, b.close_price,
       f.ret_1, f.ret_3, f.ret_12, f.bb_position, f.volume_ratio,
       f.anchor_vol_1, f.anchor_vol_3, f.trend, f.vol_regime, m.label
FROM clean_bars AS b
JOIN move_label AS m USING (seq)
JOIN bar_features AS f ON f.symbol = b.symbol AND f.row_no = b.row_no - 1
WHERE f.ret_1 + f.ret_3 + f.ret_12 + f.bb_position + f.volume_ratio
      + f.anchor_vol_1 + f.anchor_vol_3 + f.trend + f.vol_regime IS NOT NULL
