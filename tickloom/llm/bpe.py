"""BPE encoding and decoding. Passages duplicated across documents are encoded only once.

Content-defined chunking with a rolling hash splits identical passages into identical chunks. Spark
counts chunk digests across the corpus, encodes each shared chunk in one of the documents containing
it, and joins the token IDs back to all of them. Each document then encodes only its unique chunks
and repairs the tokenization at chunk boundaries.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tickloom.llm.arrays import RaggedArray, split_batches_by_size, lengths_to_offsets
from tickloom.llm.documents import (
    BATCH_BYTES,
    ROW_KEY_DDL,
    Batches,
    with_row_key,
    compress_texts,
    select_typed_columns,
    stored,
    decompress_batches,
)
from tickloom.llm.join_repair import repair_chunk_boundaries
from tickloom.llm.rolling import find_chunk_offsets
from tickloom.llm.tokenizer import BroadcastTokenizer

# Bytes of text to encode per batch. Offsets and token IDs take about 40 times as much memory.
_ENCODE_BATCH_BYTES = 1 << 19


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    chunk_bytes: int = 512,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode every text exactly as the tokenizers library does, without adding special tokens.

    Returns one row per input row with ``doc_id``, ``ids`` and ``n_shared_bytes``, the number of
    bytes in chunks that were encoded once for the whole corpus. ``with_decoded`` adds a ``decoded``
    column that matches the output of :func:`decode_documents` without needing another pass.
    ``chunk_bytes`` is the mean chunk size and does not affect the token IDs.

    A null or empty text produces no tokens. Document IDs may be null or duplicated, other columns
    are ignored, and an empty input produces an empty DataFrame.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    keyed_docs = with_row_key(docs).select("row", "text")
    texts = compress_texts(keyed_docs)

    chunk_refs = stored(
        keyed_docs.mapInArrow(
            partial(_list_chunks, chunk_bytes), f"{ROW_KEY_DDL}, digest BINARY"
        )
    )
    shared_digests = stored(chunk_refs.groupBy("digest").count().filter("count > 1"))
    chunk_refs = stored(chunk_refs.join(shared_digests, "digest", "left_semi"))

    chunk_owners = chunk_refs.groupBy("digest").agg(F.min("row").alias("row"))
    assignments = chunk_owners.groupBy("row").agg(
        F.collect_list("digest").alias("duties")
    )
    encoded_chunks = texts.join(assignments, "row").mapInArrow(
        partial(_encode_shared_chunks, tokenizer, chunk_bytes),
        "digest BINARY, ids BINARY",
    )
    # Deduplicate first so that each row's collected list is bounded by the size of its own text.
    shared_by_row = (
        stored(chunk_refs.distinct())
        .join(encoded_chunks.hint("merge"), "digest")
        .groupBy("row")
    )
    shared_by_row = shared_by_row.agg(
        F.collect_list(F.struct("digest", "ids")).alias("received")
    )

    schema = "doc_id BIGINT, ids ARRAY<INT>, n_shared_bytes BIGINT"
    return texts.join(shared_by_row.hint("merge"), "row", "left").mapInArrow(
        partial(_assemble_token_ids, tokenizer, chunk_bytes, with_decoded),
        f"{schema}, decoded STRING" if with_decoded else schema,
    )


def decode_documents(
    encoded_docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode each row's ``ids`` into ``text``, including special tokens, and keep ``doc_id``.

    Null and unknown token IDs are skipped, a null list decodes to ``""``, and invalid UTF-8 bytes
    become the Unicode replacement character.
    """
    tokenizer = BroadcastTokenizer(encoded_docs.sparkSession, tokenizer_path)

    def decode_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "n_bytes", BATCH_BYTES):
            values = batch["ids"].flatten().fill_null(-1).to_numpy()
            ids = RaggedArray(
                values,
                lengths_to_offsets(
                    batch["ids"].value_lengths().fill_null(0).to_numpy()
                ),
            )
            text = pa.array(tokenizer.encoder().decode(ids), pa.string())
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": text})

    typed_docs = select_typed_columns(encoded_docs, doc_id="bigint", ids="array<int>")
    docs_with_size = typed_docs.selectExpr(
        "doc_id", "ids", "4L * array_size(ids) AS n_bytes"
    )
    return docs_with_size.mapInArrow(decode_batches, "doc_id BIGINT, text STRING")


def _chunk_and_hash(
    texts: RaggedArray, chunk_bytes: int
) -> tuple[RaggedArray, list[bytes]]:
    chunks = RaggedArray(texts.values, find_chunk_offsets(texts, chunk_bytes))
    return chunks, list(map(xxh3_128_digest, chunks))


def _list_chunks(chunk_bytes: int, batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
        texts = RaggedArray.of_bytes(batch["text"])
        chunks, digests = _chunk_and_hash(texts, chunk_bytes)
        row_keys = batch["row"].take(texts.owners(chunks.offsets[:-1]))
        yield pa.record_batch(
            {"row": row_keys, "digest": pa.array(digests, pa.binary())}
        )


def _encode_shared_chunks(
    tokenizer: BroadcastTokenizer, chunk_bytes: int, batches: Batches
) -> Batches:
    for batch, texts in decompress_batches(batches, _ENCODE_BATCH_BYTES):
        chunks, digests = _chunk_and_hash(texts, chunk_bytes)
        chunks_by_digest = dict(zip(digests, chunks))
        assigned_digests = batch["duties"].flatten().unique()
        assigned_chunks = RaggedArray.of_arrays(
            [chunks_by_digest[digest] for digest in assigned_digests.to_pylist()],
            np.uint8,
        )
        ids = [
            chunk_ids.tobytes()
            for chunk_ids in tokenizer.encoder().encode(assigned_chunks)
        ]
        yield pa.record_batch(
            {"digest": assigned_digests, "ids": pa.array(ids, pa.binary())}
        )


def _assemble_token_ids(
    tokenizer: BroadcastTokenizer,
    chunk_bytes: int,
    with_decoded: bool,
    batches: Batches,
) -> Batches:
    for batch, texts in decompress_batches(batches, _ENCODE_BATCH_BYTES):
        encoder = tokenizer.encoder()
        chunks, digests = _chunk_and_hash(texts, chunk_bytes)
        ids_by_digest = {
            chunk["digest"]: np.frombuffer(chunk["ids"], encoder.id_type)
            for chunk in batch["received"].flatten().to_pylist()
        }
        cum_shared_bytes = lengths_to_offsets(
            chunks.lengths * [digest in ids_by_digest for digest in digests]
        )
        unique_chunks = {
            digest: chunk
            for digest, chunk in zip(digests, chunks)
            if digest not in ids_by_digest
        }
        ids_by_digest.update(
            zip(
                unique_chunks,
                encoder.encode(
                    RaggedArray.of_arrays([*unique_chunks.values()], np.uint8)
                ),
            )
        )

        encoded_chunks = RaggedArray.of_arrays(
            [ids_by_digest[digest] for digest in digests], encoder.id_type
        )
        ids = repair_chunk_boundaries(
            texts, encoded_chunks.values, chunks.offsets, encoder
        )
        columns = {
            "doc_id": batch["row"].field("doc_id"),
            "ids": ids.to_lists().cast(pa.list_(pa.int32())),
            "n_shared_bytes": np.diff(
                cum_shared_bytes[np.searchsorted(chunks.offsets, texts.offsets)]
            ),
        }
        if with_decoded:
            columns["decoded"] = pa.array(encoder.decode(ids), pa.string())
        yield pa.record_batch(columns)
