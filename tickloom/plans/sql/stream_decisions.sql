-- The decisions, each LONG with one alert.
-- uses: signal_decision
SELECT *, (status = 'LONG')::BIGINT AS n_alerts
FROM signal_decision
