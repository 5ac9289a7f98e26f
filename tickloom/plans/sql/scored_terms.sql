-- The lexicon's words, overridden and extended by the market's own.
WITH market(term, valence) AS (VALUES
    ('bullish', 2.0), ('bearish', -2.0), ('pump', 1.5), ('dump', -1.5),
    ('scam', -2.5), ('hack', -2.0), ('surge', 1.5), ('collapse', -2.5),
    ('war', -2.0), ('attack', -1.5), ('ban', -2.0), ('etf', 1.5))
SELECT term, valence::DOUBLE AS valence FROM market
UNION ALL
SELECT term, valence FROM sentiment_lexicon ANTI JOIN market USING (term)
WHERE kind = 'word' AND isfinite(valence) AND valence != 0
