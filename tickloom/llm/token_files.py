"""Store a corpus as a single stream of token ids, with random access to every token.

The stream is split at document boundaries into segments of about a million tokens, each encoded
with :mod:`tickloom.llm.direct_codes`. Segments are written as rows of an uncompressed Parquet
table, so any storage that Spark supports works and task retries leave no partial files::

    segments/   segment, n_tokens, doc_ids, doc_tokens, codes    in stream order
    index/      segment, n_tokens, first_token                   written last
"""

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import direct_codes
from tickloom.llm.arrays import RaggedArray, split_batches_by_size, lengths_to_offsets
from tickloom.llm.direct_codes import DirectCodes
from tickloom.llm.documents import BATCH_BYTES, Batches, with_row_key
from tickloom.llm.tokenizer import BroadcastTokenizer
from tickloom.operators.blocks import accumulate
from tickloom.operators.running import running_sum
from tickloom.sources.files import escape_glob

_SEGMENTS_SCHEMA = "segment BIGINT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>, doc_tokens ARRAY<BIGINT>, codes BINARY"
_INDEX_SCHEMA = "segment BIGINT, n_tokens BIGINT, first_token BIGINT"
# Rows are megabytes in size, so the writer must check its buffer sizes after every row.
_WRITER_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
}
# These tasks only encode, so they can afford a large word cache.
_CACHE_BYTES = 128 << 20
# Positions are matched to segments with an equi-join on pages of this many tokens.
_PAGE_TOKENS = 1 << 18


class TokenFiles:
    """Reader for a token stream stored in a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.segments = spark.read.schema(_SEGMENTS_SCHEMA).parquet(
            f"{escape_glob(path)}/segments"
        )
        self.index = spark.read.schema(_INDEX_SCHEMA).parquet(
            f"{escape_glob(path)}/index"
        )

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Decode each document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

        ``start`` is the document's token offset in the stream. The checksum covers the decoded ids
        as little-endian 32-bit integers, so files can be verified without returning the ids.
        """
        schema = "segment BIGINT, doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
        decoded = self.segments.mapInArrow(
            partial(_decode_segments, with_ids),
            f"{schema}, ids ARRAY<BIGINT>" if with_ids else schema,
        )
        with_offsets = decoded.join(self.index.drop("n_tokens"), "segment", "left")
        with_offsets = with_offsets.withColumn(
            "start", F.col("first_token") + F.col("start")
        )
        return with_offsets.drop("segment", "first_token")

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct ``position``, dropping those out of range."""
        pages = F.expr(
            f"explode(sequence(first_token DIV {_PAGE_TOKENS}, "
            f"(first_token + n_tokens) DIV {_PAGE_TOKENS}))"
        )
        paged = positions.selectExpr(
            "BIGINT(position)", f"position DIV {_PAGE_TOKENS} AS page"
        )
        matched = paged.join(self.index.withColumn("page", pages), "page").filter(
            "position >= first_token AND position < first_token + n_tokens"
        )
        # The size of each collected set is bounded by the segment's token count.
        by_segment = matched.groupBy("segment", "first_token").agg(
            F.expr("collect_set(position) asked")
        )
        lookups = self.segments.join(by_segment, "segment").select(
            "codes", "first_token", "asked"
        )
        return lookups.mapInArrow(_look_up_tokens, "position BIGINT, token_id BIGINT")


def write_token_files(
    docs: DataFrame, path: str, end_id: int, tokenizer_path: str | None = None
) -> TokenFiles:
    """Tokenize each text, append ``end_id``, and write the stream in ascending ``doc_id`` order.

    ``path`` must be a new directory accessible to all executors. Null or empty text produces only
    the end id. Every row is written: null ids sort first, and ties are broken by a hash of the
    text. Other columns are ignored, and empty input gives an empty stream.
    """
    if not 0 <= end_id < 2**32:
        raise ValueError("The end id must be an unsigned 32-bit integer.")
    spark = docs.sparkSession
    encode = partial(
        _encode_segments,
        BroadcastTokenizer(spark, tokenizer_path, _CACHE_BYTES),
        end_id,
    )
    sorted_docs = (
        with_row_key(docs)
        .select("doc_id", "text")
        .orderBy("doc_id", F.xxhash64("text"))
    )
    writer = sorted_docs.mapInArrow(encode, _SEGMENTS_SCHEMA).write.options(
        **_WRITER_OPTIONS
    )
    writer.parquet(f"{path}/segments")

    segments = spark.read.schema(_SEGMENTS_SCHEMA).parquet(
        f"{escape_glob(path)}/segments"
    )
    sizes = segments.select("segment", "n_tokens")
    running_totals = accumulate(sizes, [], ["segment"], so_far=running_sum("n_tokens"))
    index = running_totals.selectExpr(
        "segment", "n_tokens", "so_far - n_tokens AS first_token"
    )
    index.write.parquet(f"{path}/index")
    return TokenFiles(spark, path)


def _encode_segments(
    tokenizer: BroadcastTokenizer, end_id: int, batches: Batches
) -> Batches:
    first_segment = TaskContext.get().partitionId() << 32
    for segment, batch in enumerate(
        split_batches_by_size(batches, "text", BATCH_BYTES), first_segment
    ):
        ids = tokenizer.encoder().encode(RaggedArray.of_bytes(batch["text"]))
        stream = np.insert(ids.values.astype(np.uint32), ids.offsets[1:], end_id)
        list_offsets = [0, len(batch)]
        yield pa.record_batch(
            {
                "segment": [segment],
                "n_tokens": [len(stream)],
                "doc_ids": pa.ListArray.from_arrays(list_offsets, batch["doc_id"]),
                "doc_tokens": pa.ListArray.from_arrays(list_offsets, ids.lengths + 1),
                "codes": [direct_codes.encode(stream)],
            }
        )


def _decode_segments(with_ids: bool, batches: Batches) -> Batches:
    for batch in batches:
        for row, codes in enumerate(
            map(DirectCodes, RaggedArray.of_bytes(batch["codes"]))
        ):
            offsets = lengths_to_offsets(batch["doc_tokens"][row].values.to_numpy())
            ids = RaggedArray(
                codes.read(0, len(codes)).astype("<u4", copy=False), offsets
            )
            columns = {
                "segment": pa.repeat(batch["segment"][row], len(ids)),
                "doc_id": batch["doc_ids"][row].values,
                "start": offsets[:-1],
                "n_tokens": ids.lengths,
                "ids_crc32": list(map(zlib.crc32, ids)),
            }
            if with_ids:
                columns["ids"] = ids.to_lists().cast(pa.list_(pa.int64()))
            yield pa.record_batch(columns)


def _look_up_tokens(batches: Batches) -> Batches:
    for batch in batches:
        for row, codes in enumerate(
            map(DirectCodes, RaggedArray.of_bytes(batch["codes"]))
        ):
            positions = batch["asked"][row].values.to_numpy()
            token_ids = codes.take(positions - batch["first_token"][row].as_py())
            yield pa.record_batch(
                {"position": positions, "token_id": token_ids.astype(np.int64)}
            )
