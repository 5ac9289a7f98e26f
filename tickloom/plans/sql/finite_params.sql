-- The symbols' settings, with non-finite numbers as null.
SELECT symbol, ticker,
       if(isfinite(move_threshold), move_threshold, NULL) AS move_threshold,
       if(isfinite(confidence), confidence, NULL) AS confidence,
       if(isfinite(tp_pct), tp_pct, NULL) AS tp_pct,
       if(isfinite(sl_pct), sl_pct, NULL) AS sl_pct
FROM symbol_params
