"""Schema conventions and helpers shared by all operators on document tables.

A table has ``doc_id``, ``text`` and any number of other columns. No column is assumed to be unique
or non-null, so results are joined back to documents on ``row``: a composite key of the id and a
hash of the text. Passthrough columns are temporarily renamed, so they cannot collide with an
operator's own columns.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import RaggedArray, split_batches_by_size
from tickloom.sources.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

ROW_KEY_DDL = "row STRUCT<doc_id: BIGINT, text_hash: BIGINT>"

# Bytes of text that a Python task processes per batch; a longer text is never split.
BATCH_BYTES = 2 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_typed_columns(df: DataFrame, **column_types: str) -> DataFrame:
    """Select the named columns, cast to the given types. Invalid UTF-8 in strings is replaced."""
    return select_with_passthrough(df, **column_types).select(*column_types)


def select_with_passthrough(df: DataFrame, **column_types: str) -> DataFrame:
    """Cast columns like :func:`select_typed_columns`, keeping the others under placeholder names.

    Use :func:`restore_columns` to restore the original names.
    """
    if missing := [name for name in column_types if name not in df.columns]:
        raise ValueError(f"The table lacks the columns {missing}; it has {df.columns}.")
    names_by_index = {df.columns.index(name): name for name in column_types}
    names = (
        names_by_index.get(index, f"_other_{index}") for index in range(len(df.columns))
    )
    typed_cols = {
        name: F.col(name).cast(data_type) for name, data_type in column_types.items()
    }
    typed_cols |= {
        name: F.make_valid_utf8(typed_cols[name])
        for name in column_types
        if column_types[name] == "string"
    }
    return df.toDF(*names).withColumns(typed_cols)


def with_row_key(docs: DataFrame, **extra_types: str) -> DataFrame:
    """Cast ``doc_id``, ``text`` and the ``extra_types`` columns, and add the join key ``row``.

    Other columns are kept as in :func:`select_with_passthrough`.
    """
    rows = select_with_passthrough(docs, doc_id="bigint", text="string", **extra_types)
    return rows.withColumn(
        "row", F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    )


def restore_columns(rows: DataFrame, docs: DataFrame, **outputs: Column) -> DataFrame:
    """Restore the columns of ``docs`` after :func:`select_with_passthrough` and append ``outputs``.

    An output replaces an input column of the same name.
    """
    columns, remaining_outputs = [], dict(outputs)
    for index, name in enumerate(docs.columns):
        if name in remaining_outputs:
            columns.append(remaining_outputs.pop(name).alias(name))
        elif name.lower() not in outputs:
            placeholder = f"_other_{index}"
            columns.append(
                F.col(placeholder if placeholder in rows.columns else name).alias(name)
            )
    return rows.select(
        *columns, *(expr.alias(name) for name, expr in remaining_outputs.items())
    )


def with_columns_computed_once(rows: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns that are computed once per row.

    The optimizer would inline an ordinary column's expression into filters and lambda bodies, where
    it is evaluated once per array element. A generator acts as an optimization barrier.
    """
    fields = F.struct(*(expr.alias(name) for name, expr in exprs.items()))
    return rows.select("*", F.inline_outer(F.array(fields)))


def stored(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared checkpoint directory and read them back.

    The data survives executor loss, so upstream shuffle files are cleaned up immediately.
    Spark also gets accurate size statistics, and can split a skewed key when joining two such tables.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.partitionBy(*partition_cols).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, so that a table that grows with the corpus is not broadcast."""
    return df.hint("merge")


def compress_texts(rows: DataFrame) -> DataFrame:
    """Return ``row``, ``n_bytes`` and the compressed text as ``body``, for corpus-wide shuffles."""

    def compress_batches(batches: Batches) -> Batches:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            texts = RaggedArray.of_bytes(batch["text"])
            body = pa.array(map(compress, texts), pa.binary())
            yield pa.record_batch(
                {"row": batch["row"], "n_bytes": texts.lengths, "body": body}
            )

    compressed = rows.select("row", "text").mapInArrow(
        compress_batches, f"{ROW_KEY_DDL}, n_bytes BIGINT, body BINARY"
    )
    # Spark infers this filter for inner joins; adding it lets inner and outer joins reuse a shuffle.
    return compressed.filter("row IS NOT NULL")


def decompress_batches(
    batches: Batches, max_bytes: int = BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    """Yield size-bounded batches of :func:`compress_texts` output with their decompressed texts."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in split_batches_by_size(batches, "n_bytes", max_bytes):
        bodies = RaggedArray.of_bytes(batch["body"])
        texts = [np.frombuffer(decompress(body), np.uint8) for body in bodies]
        yield batch, RaggedArray.of_arrays(texts, np.uint8)
