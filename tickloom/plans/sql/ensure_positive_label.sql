-- The training labels with the emergency positives set.
-- uses: training_set, class_weights
SELECT seq, symbol, ts, if(seq = forced_seq, 1, label) AS label
FROM training_set JOIN class_weights USING (symbol)
