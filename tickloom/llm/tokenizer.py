"""Byte-level BPE tokenization for Spark tasks, with output identical to the tokenizers library.

Byte-level BPE never merges across word boundaries, so texts are split into words and cached, and
the library encodes each distinct word only once.
"""

import json
import os
import string
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickloom.llm.arrays import RaggedArray, lengths_to_offsets

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
CACHE_BYTES = 32 << 20

# Memory overhead of a cache entry, excluding the word's bytes and token ids.
_CACHE_ENTRY_BYTES = 120
# The library has overhead per input text and for growing a single result, so each call passes a
# small batch of runs, each holding many words.
_WORDS_PER_RUN = 64
_RUN_BATCH_SIZE = 8
# Punctuation that always ends a run of letters or digits.
_CLOSING_PUNCTUATION = b".,;:!?"
# Characters that some regex engines treat as whitespace but str.isspace does not.
_LEGACY_WHITESPACE = (
    "\N{MONGOLIAN VOWEL SEPARATOR}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NO-BREAK SPACE}"
)


class BroadcastTokenizer:
    """A tokenizer definition that is read on the driver and broadcast to the executors.

    ``path`` defaults to ``byte_bpe_50k.json`` in the directory named by ``TOKENIZER_DIR``. Each
    worker caches encoded words and clears its cache once it exceeds ``cache_bytes``.
    """

    def __init__(
        self, spark: SparkSession, path: str | None, cache_bytes: int = CACHE_BYTES
    ):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Name a tokenizer file, or its folder in TOKENIZER_DIR.")
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE),
            "rb",
        ) as file:
            definition = file.read().decode()
        _check_supported(json.loads(definition))
        self._shared = spark.sparkContext.broadcast({"definition": definition})
        self._cache_bytes = cache_bytes

    def encoder(self) -> "Encoder":
        """Return this worker process's encoder, whose word cache persists across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            # Disable the library's parallelism because Spark allocates one core per task.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = Encoder(state["definition"], self._cache_bytes)
        return state["encoder"]


class Encoder:
    """Encodes and decodes batches of UTF-8 texts, without special tokens, truncation or padding."""

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES):
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._words: dict[bytes, bytes] = {}
        self._cached_bytes = 0
        self._cache_limit = cache_bytes

        added_tokens = {
            i: t.content.encode()
            for i, t in self._library.get_added_tokens_decoder().items()
        }
        byte_decoder = _build_byte_alphabet()
        bytes_by_id = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in self._library.get_vocab().items()
            if token_id not in added_tokens
        } | added_tokens
        pieces = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        # Append an empty sentinel piece that all unknown ids map to.
        self._pieces = RaggedArray.of_bytes(pa.array([*pieces, b""]))

        self.id_type = np.min_scalar_type(len(pieces))
        self.token_bytes = self._pieces.lengths
        # Context that can affect a word boundary: the longest added token plus a few characters.
        self.context_bytes = max(map(len, added_tokens.values()), default=0) + 16

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids of each text."""
        bounds = find_safe_boundaries(texts)
        words = RaggedArray(texts.values, bounds).to_binary().dictionary_encode()
        ids = self._ids_of_words(words.dictionary).take(words.indices.to_numpy())
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(bounds, texts.offsets)]
        )

    def decode(self, ids: RaggedArray) -> list[str]:
        """Decode each list of ids to text, skipping unknown ids and replacing invalid UTF-8."""
        unknown_id = len(self._pieces) - 1
        is_known = (ids.values >= 0) & (ids.values < unknown_id)
        pieces = self._pieces.take(
            np.where(is_known, ids.values, unknown_id).astype(np.int64)
        )
        texts = RaggedArray(pieces.values, pieces.offsets[ids.offsets])
        return [str(text, "utf-8", "replace") for text in texts]

    def _ids_of_words(self, words: pa.Array) -> RaggedArray:
        if self._cached_bytes > self._cache_limit:
            self._words, self._cached_bytes = {}, 0
        ids = pa.array(list(map(self._words.get, words.to_numpy(False))), pa.binary())
        if ids.null_count:
            is_cache_miss = ids.is_null()
            ids = pc.replace_with_mask(
                ids, is_cache_miss, self._learn(words.filter(is_cache_miss))
            )
        packed = RaggedArray.of_bytes(ids)
        return RaggedArray(
            packed.values.view(self.id_type), packed.offsets // self.id_type.itemsize
        )

    def _learn(self, words: pa.Array) -> pa.Array:
        """Encode and cache new words, and return each word's token ids packed as bytes."""
        word_bytes = RaggedArray.of_bytes(words)
        id_chunks = []
        for runs in batched(_concat_into_safe_runs(word_bytes), _RUN_BATCH_SIZE):
            [encoding] = self._library.encode_batch_fast(
                [list(runs)], is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, self.id_type))
        ids = np.concatenate(id_chunks)
        offsets = (
            np.searchsorted(
                lengths_to_offsets(self.token_bytes[ids]), word_bytes.offsets
            )
            * ids.itemsize
        )
        packed = RaggedArray(ids.view(np.uint8), offsets).to_binary()
        self._words.update(zip(words.to_numpy(False), packed.to_numpy(False)))
        self._cached_bytes += (
            len(word_bytes.values) + ids.nbytes + _CACHE_ENTRY_BYTES * len(words)
        )
        return packed


def find_safe_boundaries(texts: RaggedArray) -> np.ndarray:
    """Return the offsets at which the texts can be split without changing their tokenization.

    These are the text boundaries, a space or line feed after a non-whitespace character, and
    closing punctuation after a letter or digit.
    """
    data = texts.values
    candidates = np.flatnonzero(_DEMANDED_ENDING[data])
    preceding_pairs = (
        data.take(candidates - 2, mode="clip").astype(np.uint16) << 8
        | data[candidates - 1]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = (
        _ENDING[preceding_pairs] >= _DEMANDED_ENDING[data[candidates]]
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _concat_into_safe_runs(words: RaggedArray) -> list[str]:
    """Concatenate words into runs, splitting wherever joining them could change their tokens."""
    concatenated = RaggedArray(words.values, words.offsets[[0, -1]])
    is_split = ~np.isin(words.offsets, find_safe_boundaries(concatenated), kind="table")
    is_split[::_WORDS_PER_RUN] = is_split[-1] = True
    return (
        RaggedArray(words.values, words.offsets[is_split])
        .to_binary()
        .cast(pa.string())
        .to_pylist()
    )


def _build_boundary_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the lookup tables used to detect safe boundaries.

    The first maps a byte pair to the class of the character that ends with it. The second maps a
    byte to the minimum class that must precede it for a boundary, or 0 if it never starts one.
    """
    maybe_space, visible, alphanumeric = range(3)
    class_by_suffix = np.full((256, 256), visible, np.uint8)
    spaces = [*filter(str.isspace, map(chr, range(0x3001))), *_LEGACY_WHITESPACE]
    accented = filter(str.isalpha, map(chr, range(0xC0, 0x180)))
    letters = [*string.ascii_letters, *string.digits, *accented]
    for char_class, characters in ((maybe_space, spaces), (alphanumeric, letters)):
        for *prefix, last_byte in map(str.encode, characters):
            class_by_suffix[prefix[-1] if prefix else slice(None), last_byte] = (
                char_class
            )
    required_class = np.zeros(256, np.uint8)
    required_class[list(b" \n")] = visible
    required_class[list(_CLOSING_PUNCTUATION)] = alphanumeric
    return class_by_suffix.ravel(), required_class


_ENDING, _DEMANDED_ENDING = _build_boundary_tables()


def _build_byte_alphabet() -> dict[int, int]:
    """Map the vocabulary's placeholder code points (256 and up) back to unprintable bytes."""
    unprintable = (
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    )
    return dict(enumerate(unprintable, 256))


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    added_token_bytes = RaggedArray.of_bytes(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or definition["normalizer"]
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        or len(find_safe_boundaries(added_token_bytes)) > len(added_tokens) + 1
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")
