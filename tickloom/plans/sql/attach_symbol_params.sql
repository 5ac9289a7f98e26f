-- Each score with its symbol's settings.
-- uses: finite_params
SELECT score_id, s.symbol, ticker,
       coalesce(move_threshold, 0.018) AS move_threshold,
       coalesce(confidence, 0.52) AS confidence,
       tp_pct, sl_pct,
       CASE WHEN p.symbol IS NULL THEN 'unlisted'
            WHEN ticker IS NULL OR ticker = '' THEN 'no_ticker'
            WHEN tp_pct IS NULL OR sl_pct IS NULL THEN 'no_risk_levels' END AS problem
FROM model_scores AS s LEFT JOIN finite_params AS p ON p.symbol = s.symbol
