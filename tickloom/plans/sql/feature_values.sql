-- The training set with one row per feature value.
-- uses: training_set
UNPIVOT (SELECT * EXCLUDE (close_price, label) REPLACE (trend::DOUBLE AS trend) FROM training_set)
ON COLUMNS(* EXCLUDE (seq, symbol, ts))
INTO NAME feature VALUE x
