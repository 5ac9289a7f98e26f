"""Rule-based quality filtering using per-document metrics and per-host template (boilerplate) lines."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.documents import (
    with_row_key,
    disable_broadcast,
    restore_columns,
    stored,
    with_columns_computed_once,
)
from tickloom.llm.text import (
    split_lines,
    shingle_hashes,
    shingles,
    remove_lines,
    split_words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 5
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter."""

    # Minimum word count, both before and after template lines are removed.
    min_words: int = 10
    # Maximum percentage of words covered by five-word windows that repeat within the text.
    max_repeat_percent: int = 20
    # A line is a template line if its document frequency within a host exceeds both limits. The
    # share scales the rule as a host grows; the absolute count protects small hosts.
    max_line_documents: int = 5
    max_line_share: float = 0.01
    # A document is marked ``depleted`` if less than this share of its words survives template removal.
    min_remaining_share: float = 0.3


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_column: str = "source"
) -> DataFrame:
    """Remove per-host template lines and flag short, repetitive or mostly-template documents.

    Line comparison ignores case and spacing. Documents with identical texts count once, so exact
    duplicates are not mistaken for templates; those are left to deduplication.

    Returns every input row with its remaining ``text`` and the following columns, overwriting
    existing columns with the same names. The first five describe the original text.

    * ``n_words``, ``word_chars`` (code points in those words), ``n_symbols``
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line
    * ``n_repeat_words``: words in five-word windows that occur at least twice
    * ``n_template_lines``, ``n_template_words``: number of lines and words removed
    * ``base_failed``: the original text is too short or too repetitive
    * ``depleted``: too few words remain after template removal
    * ``kept``: neither ``base_failed`` nor ``depleted``

    A null text stays null, has no words and fails. Rows with a null host are treated as one host.
    Duplicate rows get identical results, ids do not affect the outcome, and empty input produces
    empty output.
    """
    keyed_docs = with_row_key(docs, **{host_column: "string"})
    keyed_docs = keyed_docs.withColumn("host_hash", F.xxhash64(host_column))
    templates = disable_broadcast(_find_template_lines(keyed_docs, rules))
    keyed_docs = _with_quality_metrics(keyed_docs).join(
        templates, ["row", "host_hash"], "left"
    )

    n_words = F.col("n_words")
    template = F.col("template")
    n_template_words = F.coalesce(_array_sum(template["n_words"]), F.lit(0))
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    min_remaining_words = F.greatest(
        F.lit(rules.min_words), rules.min_remaining_share * n_words
    )
    depleted = (n_template_words > 0) & (
        n_words - n_template_words < min_remaining_words
    )
    return restore_columns(
        keyed_docs,
        docs,
        text=remove_lines(F.col("text"), template["position"]),
        **{name: F.col(name) for name in METRIC_COLUMNS},
        base_failed=base_failed,
        kept=~base_failed & ~depleted,
        n_template_lines=F.coalesce(F.array_size(template), F.lit(0)).cast("bigint"),
        n_template_words=n_template_words,
        depleted=depleted,
    )


def _find_template_lines(keyed_docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the positions and word counts of ``template`` lines for each document that has any."""
    lines = keyed_docs.select(
        "row", "host_hash", F.posexplode(split_lines(F.lower("text")))
    )
    lines = with_columns_computed_once(lines, words=split_words("col")).filter(
        "size(words) > 0"
    )
    lines = stored(
        lines.selectExpr(
            "row",
            "host_hash",
            "xxhash64(words) AS line",
            "pos AS position",
            "size(words) n_words",
        )
    )
    n_distinct_texts = F.count_distinct("row.text_hash")
    host_counts = stored(
        lines.groupBy("host_hash").agg(n_distinct_texts.alias("host_texts"))
    )
    line_counts = lines.groupBy("host_hash", "line").agg(
        n_distinct_texts.alias("texts")
    )
    frequent_lines = stored(
        line_counts.filter(F.col("texts") > rules.max_line_documents)
    )
    exceeds_max_share = F.col("texts") > rules.max_line_share * F.col("host_texts")
    templates = stored(
        frequent_lines.join(host_counts, "host_hash").filter(exceeds_max_share)
    )
    matches_by_doc = lines.join(templates, ["host_hash", "line"], "left_semi").groupBy(
        "row", "host_hash"
    )
    return stored(
        matches_by_doc.agg(
            F.collect_set(F.struct("position", "n_words")).alias("template")
        )
    )


def _with_quality_metrics(keyed_docs: DataFrame) -> DataFrame:
    words = F.col("words")
    lines = F.col("worded_lines")
    non_blank_lines = F.filter(
        split_lines("text"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    tokenized = with_columns_computed_once(
        keyed_docs, words=split_words("text"), worded_lines=non_blank_lines
    )
    tokenized = with_columns_computed_once(tokenized, windows=_sorted_windows(words))
    tokenized = with_columns_computed_once(
        tokenized, repeats=_find_repeated_window_starts(F.col("windows"))
    )
    metric_exprs = (
        F.size(words),
        F.length(F.concat_ws("", words)),
        F.coalesce(F.regexp_count("text", F.lit(SYMBOL_PATTERN)), F.lit(0)),
        F.size(lines) - F.size(F.array_distinct(lines)),
        _count_covered_words(F.col("repeats")),
    )
    metrics = {
        name: expr.cast("bigint") for name, expr in zip(METRIC_COLUMNS, metric_exprs)
    }
    return with_columns_computed_once(tokenized, **metrics).select(
        *keyed_docs.columns, *METRIC_COLUMNS
    )


def _sorted_windows(words: Column) -> Column:
    """Return the word windows and their start positions, sorted so that duplicates are adjacent.

    Returns an empty array if all window hashes are distinct.
    """
    n_distinct = F.size(F.array_distinct(shingle_hashes(words, REPEAT_WINDOW_WORDS)))
    indexed_windows = F.transform(
        shingles(words, REPEAT_WINDOW_WORDS),
        lambda window, start: F.struct(window.alias("words"), start.alias("start")),
    )
    has_repeat = n_distinct <= F.size(words) - REPEAT_WINDOW_WORDS
    return F.when(has_repeat, F.sort_array(indexed_windows)).otherwise(F.array())


def _find_repeated_window_starts(windows: Column) -> Column:
    def has_adjacent_duplicate(window: Column, index: Column) -> Column:
        prev_words, next_words = (
            F.get(windows, index + offset)["words"] for offset in (-1, 1)
        )
        return (window["words"] == prev_words) | (window["words"] == next_words)

    return F.sort_array(F.filter(windows, has_adjacent_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_non_overlapping_words(start: Column, index: Column) -> Column:
        return F.least(F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW_WORDS))

    return _array_sum(F.transform(starts, count_non_overlapping_words))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
