-- Class counts and weights per symbol.
-- uses: training_set
SELECT symbol, count(*) AS n_rows,
       count(*) FILTER (label = 1) AS n_pos,
       count(*) FILTER (label = 0) AS n_neg,
       n_rows >= 100 AS trainable,
       if(trainable AND n_pos = 0, last(seq ORDER BY ts, seq), NULL) AS forced_seq,
       if(trainable, n_neg / greatest(n_pos, 1), NULL) AS pos_weight
FROM training_set
GROUP BY symbol
