"""Test chunked BPE encoding and decoding against the reference ``tokenizers`` library."""

import random
from collections import Counter
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    count_rows,
    documents,
    encode_with_reference,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
    get_tokenizer_path,
)
from tests.support import create_df, session_settings
from tickloom.llm.arrays import RaggedArray
from tickloom.llm.bpe import decode_documents, encode_documents
from tickloom.llm.join_repair import repair_chunk_boundaries
from tickloom.llm.rolling import align_to_character_starts, find_chunk_offsets
from tickloom.llm.tokenizer import Encoder, BroadcastTokenizer

# Synthetic fragments that exercise the tokenizer's handling of whitespace, punctuation,
# combining marks and special tokens.
FRAGMENTS = [
    *" \n\t\r'.,!?<|>0ae×é漢🙂\u00a0\u0085\u2003\u3000\u180e\u0301\x00\x1c",
    *[
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "the",
        "ing",
        "123",
        "...",
        "<|endoftext|>",
        "a" * 150,
        "\n" * 91,
    ],
]


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(Path(get_tokenizer_path()).read_text(encoding="utf-8"))


@pytest.mark.parametrize("mean_chunk", [2, 15, 120, 700])
def test_repairs_arbitrary_chunk_boundaries(encoder, mean_chunk):
    rng = random.Random(mean_chunk)
    samples = [
        "".join(
            rng.choices(rng.sample(FRAGMENTS, rng.randint(1, 8)), k=rng.randint(0, 200))
        )
        for _ in range(150)
    ]
    samples += [generate_text(1, 900).replace(" ", ""), "0" * 3001]
    texts = RaggedArray.of_bytes(pa.array(samples))
    n_bytes = len(texts.values)
    split_offsets = np.random.default_rng(1).integers(
        n_bytes, size=n_bytes // mean_chunk
    )
    boundaries = np.union1d(
        align_to_character_starts(texts.values, split_offsets), texts.offsets
    )
    unrepaired = encoder.encode(RaggedArray(texts.values, boundaries)).values
    repaired = repair_chunk_boundaries(texts, unrepaired, boundaries, encoder)
    assert [ids.tolist() for ids in repaired] == encode_with_reference(samples)


@pytest.mark.parametrize("cache_bytes", [0, 1 << 20])
def test_word_encoding_is_independent_of_batch_contents(cache_bytes):
    encoder = Encoder(
        Path(get_tokenizer_path()).read_text(encoding="utf-8"), cache_bytes
    )
    rng = random.Random(cache_bytes)
    fragments = [*FRAGMENTS, "<|endof", "text|>", "s", "ll"]
    samples = [
        "".join(rng.choices(fragments, k=rng.randint(0, 4))) for _ in range(20_000)
    ]
    batches = (RaggedArray.of_bytes(pa.array(batch)) for batch in batched(samples, 500))
    actual = [ids.tolist() for texts in batches for ids in encoder.encode(texts)]
    assert actual == encode_with_reference(samples)


def test_chunking_is_independent_of_passage_offset():
    def get_chunks(text: str) -> set[bytes]:
        texts = RaggedArray.of_bytes(pa.array([text]))
        return {
            chunk.tobytes()
            for chunk in RaggedArray(texts.values, find_chunk_offsets(texts, 64))
        }

    passage = generate_text("passage", 9000)
    assert len(get_chunks(passage)) > 500
    assert (
        len(
            get_chunks(passage)
            - get_chunks(f"{generate_text(1, 777)} {passage} {generate_text(2, 9)}")
        )
        <= 3
    )


def test_encoding_matches_reference_and_reuses_shared_chunks(spark):
    passage = generate_text("shared", 400)
    rows = [
        (i, f"{generate_text(i, 10 + i)} {passage} {generate_text(-i, 20)}")
        for i in range(12)
    ]
    rows += make_edge_case_documents()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        encoded_df = encode_documents(
            documents(spark, rows), chunk_bytes=64, with_decoded=True
        )
        actual = encoded_df.collect()

    expected = zip(rows, encode_with_reference(text for _, text in rows))
    assert Counter((row.doc_id, row.decoded, *row.ids) for row in actual) == Counter(
        (doc_id, text or "", *ids) for (doc_id, text), ids in expected
    )
    shared_byte_counts = [
        row.n_shared_bytes for row in actual if row.doc_id in range(12)
    ]
    assert min(shared_byte_counts) > 0.85 * len(passage.encode())
    assert "ReusedExchange" in get_executed_plan(encoded_df)


def test_decoding_matches_reference_including_invalid_sequences(spark):
    rng = random.Random(3)
    sequences = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(400)]
    ]
    sequences += [[50_256, 64], []]
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = [
        reference_tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences
    ] + ["", "a"]
    df = create_df(
        spark,
        enumerate([*sequences, None, [None, -1, 64]]),
        "doc_id BIGINT, ids ARRAY<INT>",
    )
    assert count_rows(decode_documents(df), "doc_id", "text") == Counter(
        enumerate(expected)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text_produces_no_tokens(spark, rows):
    encoded_df = encode_documents(documents(spark, rows))
    assert [row.ids for row in encoded_df.collect()] == [[]] * len(rows)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BroadcastTokenizer(spark, get_tokenizer_path("word_bpe_49k.json"))
