"""Reference DuckDB SQL for the corpus queries, used by the tests to compute expected results.

These queries favor clarity over scale. They assume unique ids and tables registered as views.
"""

_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_TERMS_SQL = r"regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{M}\p{N}]+')"
_STRIPPED_LINE_SQL = (
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)
_LINES_SQL = """
    SELECT doc_id, source, text_hash, unnest(parts) AS line, unnest(range(len(parts))) AS place
    FROM (SELECT *, md5(text) AS text_hash, string_split(coalesce(text, ''), chr(10)) AS parts
          FROM documents)"""

LINE_DEDUP = f"""
WITH lines AS (SELECT *, {_ASCII_LOWER_SQL.format(_STRIPPED_LINE_SQL)} AS key FROM ({_LINES_SQL})),
common AS (
    SELECT key, max(doc_id) AS owner FROM lines WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
judged AS (
    SELECT *, coalesce(doc_id != owner, false) AS dropped FROM lines LEFT JOIN common USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id"""

QUALITY_RULES = f"""
WITH texts AS (SELECT doc_id, text, {_WORDS_SQL.format("text")} AS words FROM documents),
lines AS (
    SELECT *, {_WORDS_SQL.format("lower(line)")} AS words FROM ({_LINES_SQL}) WHERE len(words) > 0),
hosts AS (SELECT source, count(DISTINCT text_hash) AS texts FROM lines GROUP BY source),
templates AS (
    SELECT l.source, words FROM lines l JOIN hosts h ON l.source IS NOT DISTINCT FROM h.source
    GROUP BY l.source, words, texts HAVING count(DISTINCT text_hash) > greatest(5, 0.01 * texts)),
by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
        count(t.words) AS n_template_lines, sum(len(t.words)) AS n_template_words
    FROM lines l LEFT JOIN templates t
        ON l.source IS NOT DISTINCT FROM t.source AND l.words = t.words
    GROUP BY doc_id),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS run
    FROM texts),
repeats AS (
    SELECT doc_id, count(DISTINCT word) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS word
          FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1))
    GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(n_template_lines, 0) AS n_template_lines,
        coalesce(n_template_words, 0)::BIGINT AS n_template_words
    FROM texts LEFT JOIN by_line USING (doc_id) LEFT JOIN repeats USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND NOT depleted AS kept, n_template_lines, n_template_words, depleted
FROM (SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
          n_template_words > 0
              AND n_words - n_template_words < greatest(10, 0.3::DOUBLE * n_words) AS depleted
      FROM measured)"""

DECONTAMINATION = f"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, {_TERMS_SQL} AS words FROM documents
    UNION ALL SELECT 'item', item_id, {_TERMS_SQL} FROM benchmark),
shingles AS (
    SELECT DISTINCT kind, id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS shingle
    FROM texts),
items AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE kind = 'item'),
matches AS (
    SELECT d.id AS doc_id, i.id AS item_id, count(*) / size AS containment
    FROM shingles d JOIN items i USING (shingle) WHERE d.kind = 'document'
    GROUP BY d.id, i.id, size HAVING 100 * count(*) >= 80 * size)
SELECT doc_id, count(item_id) > 0 AS contaminated, count(item_id) AS n_items,
    max(containment) AS containment, first(item_id ORDER BY containment DESC, item_id) AS item_id
FROM documents LEFT JOIN matches USING (doc_id) GROUP BY doc_id"""

NEAR_DEDUP = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, {_WORDS_SQL.format(_ASCII_LOWER_SQL.format("text"))} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 1], ' ') FOR i IN range(1, greatest(len(words), 2))])
            AS shingle
    FROM texts WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    WHERE 100 * least(a.size, b.size) >= 80 * greatest(a.size, b.size)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT other, origin FROM reached JOIN links ON one = doc_id)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
    min(origin) AS component_id, doc_id = min(origin) AS kept
FROM reached r GROUP BY doc_id"""
