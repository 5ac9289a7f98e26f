-- Each symbol's newest log row, and whether it is active.
-- uses: latest_signals
SELECT *,
       coalesce(isfinite(probability) AND probability > 0 AND contains(status, 'LONG'), false)
           AS active
FROM latest_signals
