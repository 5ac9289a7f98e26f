-- Each bar with its own nine features.
-- uses: bar_returns, bollinger, volume_ratio, asof_nearest, ema_trend, volatility_regime
SELECT seq, b.symbol, b.ts, b.row_no, b.close_price, ema,
       ret_1, ret_3, ret_12, bb_position, v.volume_ratio,
       if(b.symbol = 'BTC', abs(ret_1), a.anchor_vol_1) AS anchor_vol_1,
       if(b.symbol = 'BTC', abs(ret_3), a.anchor_vol_3) AS anchor_vol_3,
       trend, vol_regime
FROM clean_bars AS b
JOIN bar_returns USING (seq)
JOIN bollinger USING (seq)
JOIN volume_ratio AS v USING (seq)
JOIN ema_trend USING (seq)
JOIN volatility_regime USING (seq)
LEFT JOIN asof_nearest AS a USING (seq)
