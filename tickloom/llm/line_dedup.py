"""Deduplicate long lines that occur in many documents, keeping them in only one document.

A line's key is the line with leading and trailing ASCII whitespace trimmed and A-Z lowercased. Keys
are compared by a 128-bit hash and counted incrementally, batch by batch, in a :class:`LineIndex`.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.documents import (
    with_row_key,
    disable_broadcast,
    restore_columns,
    stored,
    with_columns_computed_once,
)
from tickloom.llm.line_index import HASH_COLUMNS, LineIndex
from tickloom.llm.text import split_lines, remove_lines
from tickloom.sources.scratch import new_scratch_path

MIN_CHARS = 40
MIN_DOCUMENTS = 5


def dedup_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = 4,
) -> DataFrame:
    """Remove long lines that are duplicated across documents.

    A line is removed if its key has at least ``min_chars`` code points and occurs in at least
    ``min_documents`` documents. The largest ``doc_id`` containing the key keeps all its occurrences.
    The corpus is indexed in ``batches`` batches in descending id order; the batch count does not
    affect the result.

    Returns every input row with its remaining ``text``, ``n_lines`` (before removal) and
    ``n_dropped``, overwriting existing columns with those names. A null or empty text counts as one
    empty line and yields ``""``. Rows with the same id count as one document, as do all rows with a
    null id, which rank last. Empty input produces empty output.
    """
    spark = docs.sparkSession
    keyed_docs = with_row_key(docs)
    batched = _extract_line_occurrences(keyed_docs, min_chars).withColumn(
        "batch", _assign_batch_number(keyed_docs, batches)
    )
    occurrences = stored(batched, "batch")
    index = LineIndex(spark, new_scratch_path(spark))
    for batch_id in range(batches):
        index.add(
            batch_id,
            occurrences.filter(F.col("batch") == batch_id).select(
                *HASH_COLUMNS, "row.doc_id"
            ),
        )
    return _remove_common_lines(docs, occurrences, index, min_documents)


def dedup_next_batch(
    docs: DataFrame,
    index: LineIndex,
    batch_id: int,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Add new documents to a persistent index and remove their lines that are now common.

    A line is kept by its owner, a document from the batch in which it first appeared. Replaying the
    latest batch is idempotent, as ``foreachBatch`` requires. The output has the same format as that
    of :func:`dedup_lines`.
    """
    occurrences = stored(_extract_line_occurrences(with_row_key(docs), min_chars))
    index.add(batch_id, occurrences.select(*HASH_COLUMNS, "row.doc_id"))
    return _remove_common_lines(docs, occurrences, index, min_documents)


def _extract_line_occurrences(keyed_docs: DataFrame, min_chars: int) -> DataFrame:
    lines = keyed_docs.select(
        "row", F.posexplode(split_lines("text")).alias("position", "line")
    )
    lines = with_columns_computed_once(
        lines, stripped=F.btrim("line", F.lit(string.whitespace))
    )
    key = F.translate("stripped", string.ascii_uppercase, string.ascii_lowercase)
    keyed_lines = lines.filter(F.length("stripped") >= min_chars).withColumn("key", key)
    return keyed_lines.selectExpr(
        "row", "position", "xxhash64(key) AS high", "xxhash64(1, key) AS low"
    )


def _assign_batch_number(keyed_docs: DataFrame, batches: int) -> Column:
    quantiles = [(i + 1) / batches for i in range(batches)]
    bounds = (
        keyed_docs.select(F.percentile_approx("doc_id", quantiles)).first()[0] or []
    )
    below_bound_flags = (
        F.coalesce(F.col("row.doc_id") <= bound, F.lit(True)) for bound in bounds[:-1]
    )
    return sum((is_below.cast("int") for is_below in below_bound_flags), F.lit(0))


def _remove_common_lines(
    docs: DataFrame, occurrences: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    common_lines = index.common_lines(min_documents)
    duplicates = occurrences.join(common_lines, HASH_COLUMNS).filter(
        "NOT row.doc_id <=> owner"
    )
    dropped_positions = stored(
        duplicates.groupBy("row").agg(F.collect_set("position").alias("dropped"))
    )
    return restore_columns(
        with_row_key(docs).join(disable_broadcast(dropped_positions), "row", "left"),
        docs,
        text=remove_lines(F.coalesce("text", F.lit("")), F.col("dropped")),
        n_lines=F.size(split_lines("text")).cast("bigint"),
        n_dropped=F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint"),
    )
