-- Each stored article's score and label under the core rules.
-- uses: scored_terms, article_texts, article_tokens
WITH modifiers AS (
SELECT news_id, place, kind FROM article_tokens JOIN sentiment_lexicon USING (term)),
contrasts AS (
SELECT news_id, min(place) AS but FROM article_tokens WHERE term = 'but' GROUP BY news_id),
hits AS (
SELECT h.news_id, h.place, h.token, valence,
       sum(CASE m.kind WHEN 'booster' THEN 0.293 WHEN 'dampener' THEN -0.293 ELSE 0 END
           * coalesce([1, 0.95, 0.9][h.place - m.place], 0))::DOUBLE AS boost,
       count(*) FILTER (m.kind = 'negation') AS negations
FROM article_tokens AS h
JOIN scored_terms USING (term)
LEFT JOIN modifiers AS m ON m.news_id = h.news_id AND m.place < h.place AND m.place >= h.place - 3
GROUP BY ALL),
sums AS (
SELECT news_id,
       round(sum((valence + sign(valence) * (
                      if(token = upper(token) AND regexp_matches(text, '\p{Ll}'), 0.733, 0)
                      + boost))
                 * pow(-0.74, negations)
                 * CASE WHEN place < but THEN 0.5 WHEN place > but THEN 1.5 ELSE 1 END), 9) AS total
FROM hits JOIN article_texts USING (news_id) LEFT JOIN contrasts USING (news_id)
GROUP BY news_id),
amplified AS (
SELECT news_id, len(string_split(text, '?')) - 1 AS questions,
       coalesce(total + sign(total) * (
           0.292 * least(len(string_split(text, '!')) - 1, 4)
           + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END
       ), 0) AS s
FROM article_texts LEFT JOIN sums USING (news_id))
SELECT news_id, round(s / sqrt(s * s + 15), 4) AS score,
       CASE WHEN score >= 0.05 THEN 'POSITIVE' WHEN score <= -0.05 THEN 'NEGATIVE'
            ELSE 'NEUTRAL' END AS sentiment
FROM amplified
