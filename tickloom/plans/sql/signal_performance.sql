-- The monthly scorecard of LONG signals.
-- uses: signal_outcomes
SELECT symbol, date_trunc('month', created_at)::DATE AS month_start,
       count(*) FILTER (outcome = 'take_profit') AS n_wins,
       count(*) FILTER (outcome = 'stop_loss') AS n_losses,
       count(*) FILTER (outcome = 'open') AS n_open,
       n_wins / nullif(n_wins + n_losses, 0) AS win_rate,
       avg((epoch_us(exit_ts) - epoch_us(created_at)) / 3600e6) AS mean_hours,
       coalesce(sum(trade_return) FILTER (outcome = 'take_profit'), 0) AS gross_gain,
       coalesce(sum(trade_return) FILTER (outcome = 'stop_loss'), 0) AS gross_loss
FROM signal_outcomes
GROUP BY symbol, month_start
