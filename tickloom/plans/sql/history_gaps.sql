-- The runs of uncovered hours in the synced history.
-- uses: sync_bars
SELECT symbol,
       lag(covered) OVER (PARTITION BY symbol ORDER BY covered) + INTERVAL 1 HOUR AS gap_start,
       covered AS gap_end,
       date_diff('hour', gap_start, covered) AS hours_missing
FROM (SELECT DISTINCT symbol, date_trunc('hour', ts) AS covered FROM sync_bars)
QUALIFY hours_missing > 0
