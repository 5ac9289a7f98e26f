-- Each symbol's last bar and the last known value of each feature.
-- uses: bar_features
SELECT symbol,
       arg_max(seq, row_no) AS seq,
       arg_max(ts, row_no) AS ts,
       arg_max(close_price, row_no) AS close_price,
       arg_max(ret_1, row_no) AS ret_1,
       arg_max(ret_3, row_no) AS ret_3,
       arg_max(ret_12, row_no) AS ret_12,
       arg_max(bb_position, row_no) AS bb_position,
       arg_max(volume_ratio, row_no) AS volume_ratio,
       arg_max(anchor_vol_1, row_no) AS anchor_vol_1,
       arg_max(anchor_vol_3, row_no) AS anchor_vol_3,
       arg_max(trend, row_no) AS trend,
       arg_max(vol_regime, row_no) AS vol_regime
FROM bar_features
GROUP BY symbol
