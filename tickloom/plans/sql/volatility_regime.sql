-- Band width, and its ratio to its 24-bar mean.
-- uses: bollinger
SELECT seq, symbol, ts, bandwidth,
       if(count(bandwidth) OVER recent = 24,
          bandwidth / nullif(avg(bandwidth) OVER recent + 1e-9, 0), NULL) AS vol_regime
FROM (SELECT *, 4 * std_12 / nullif(mean_12 + 1e-9, 0) AS bandwidth FROM bollinger)
WINDOW recent AS (PARTITION BY symbol ORDER BY ts, seq ROWS 23 PRECEDING)
