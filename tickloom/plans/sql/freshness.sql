-- Whether each configured symbol is missing, stale or current.
-- uses: clean_bars
SELECT symbol, count(ts) AS n_bars, max(ts) AS last_ts,
       CASE WHEN count(ts) = 0 THEN 'missing'
            WHEN max(ts) < TIMESTAMP '2024-01-30 22:00:00' THEN 'stale'
            ELSE 'current' END AS state,
       CASE state WHEN 'missing' THEN TIMESTAMP '2020-01-31'
                  WHEN 'stale' THEN TIMESTAMP '2024-01-24' END AS load_from
FROM symbol_params LEFT JOIN clean_bars USING (symbol)
GROUP BY symbol
