-- The features with holes filled forward, then backward.
-- uses: bar_features
SELECT seq, symbol, ts,
       coalesce(last_value(ret_1 IGNORE NULLS) OVER past,
                first_value(ret_1 IGNORE NULLS) OVER future) AS ret_1,
       coalesce(last_value(ret_3 IGNORE NULLS) OVER past,
                first_value(ret_3 IGNORE NULLS) OVER future) AS ret_3,
       coalesce(last_value(ret_12 IGNORE NULLS) OVER past,
                first_value(ret_12 IGNORE NULLS) OVER future) AS ret_12,
       coalesce(last_value(bb_position IGNORE NULLS) OVER past,
                first_value(bb_position IGNORE NULLS) OVER future) AS bb_position,
       coalesce(last_value(volume_ratio IGNORE NULLS) OVER past,
                first_value(volume_ratio IGNORE NULLS) OVER future) AS volume_ratio,
       coalesce(last_value(anchor_vol_1 IGNORE NULLS) OVER past,
                first_value(anchor_vol_1 IGNORE NULLS) OVER future) AS anchor_vol_1,
       coalesce(last_value(anchor_vol_3 IGNORE NULLS) OVER past,
                first_value(anchor_vol_3 IGNORE NULLS) OVER future) AS anchor_vol_3,
       coalesce(last_value(trend IGNORE NULLS) OVER past,
                first_value(trend IGNORE NULLS) OVER future) AS trend,
       coalesce(last_value(vol_regime IGNORE NULLS) OVER past,
                first_value(vol_regime IGNORE NULLS) OVER future) AS vol_regime
FROM bar_features
WINDOW past AS (PARTITION BY symbol ORDER BY row_no ROWS UNBOUNDED PRECEDING),
       future AS (PARTITION BY symbol ORDER BY row_no
                  ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
