"""Span-level language identification.

A word's script determines its candidate languages. Each candidate gets a naive Bayes score from
the word's character n-grams, and Viterbi decoding labels the words so that the language switches
only where the score gain exceeds a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.arrays import (
    RaggedArray,
    split_batches_by_size,
    gather_slices,
    build_struct_list_array,
)
from tickloom.llm.documents import BATCH_BYTES, Batches, select_typed_columns
from tickloom.llm.scripts import N_SCRIPTS, Alphabet, WordBatch
from tickloom.llm.viterbi import viterbi_decode

UNDETERMINED = "und"
# These two limits bound the model size regardless of corpus size.
MAX_LANGUAGES = 256
NGRAM_HASH_BITS = 17
# Maximum n-gram length. Each letter ends this many n-grams, so their scores are averaged.
NGRAM_SIZE = 3
# A language is a candidate for the scripts that make up at least this share of its words.
MIN_SCRIPT_SHARE = 0.02

_NGRAM_BUCKETS = 1 << NGRAM_HASH_BITS
# Interpolation weight of the cross-language mean probability; caps the penalty for a rare n-gram.
_SMOOTHING = 0.02
# Scores are fixed-point integers (1/256 nat), so their sums do not depend on how texts are batched.
_LOG_PROB_SCALE = 256
_EXCLUDED_SCORE = -(1 << 28)
_WORD_BATCH_SIZE = 4096
_RESULT_SCHEMA = """doc_id BIGINT, lang_pred STRING, score DOUBLE,
    spans ARRAY<STRUCT<start: BIGINT, stop: BIGINT, lang: STRING>>"""


@dataclass(frozen=True)
class LanguageModel:
    """Model trained by :func:`fit_language_model`. The arrays have one column per language."""

    alphabet: Alphabet
    languages: list[str]
    gram_scores: np.ndarray
    script_candidates: np.ndarray

    def word_scores(self, words: WordBatch) -> np.ndarray:
        """Return each word's log-likelihood in each language, up to a constant."""
        scores = [np.empty((0, len(self.languages)), np.int32)]
        for ngrams, offsets in _hash_ngrams(words):
            letter_scores = self.gram_scores.take(ngrams, axis=0).sum(
                axis=0, dtype=np.int32
            )
            cumulative_scores = letter_scores.cumsum(axis=0, dtype=np.int32)[
                offsets[1:] - 1
            ]
            scores.append(np.diff(cumulative_scores, axis=0, prepend=np.int32(0)))
        is_candidate = self.script_candidates.take(words.scripts, axis=0)
        return np.where(is_candidate, np.concatenate(scores), _EXCLUDED_SCORE)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model from n-gram and script counts over the full ``text`` of rows with a ``lang``.

    Duplicate rows are counted each time. If no labelled text contains a letter, the model's only
    language is ``und``.
    """
    labelled = select_typed_columns(docs, text="string", lang="string").dropna(
        subset="lang"
    )
    languages = sorted(
        row[0] for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    alphabet = Alphabet()
    partial_counts = labelled.mapInArrow(
        partial(_count_features, alphabet, languages),
        "language BIGINT, feature BIGINT, n BIGINT",
    )
    totals = partial_counts.groupBy("feature", "language").sum("n").toArrow()
    feature_ids, language_ids, feature_counts = (
        column.to_numpy() for column in totals.columns
    )
    counts = np.zeros((_NGRAM_BUCKETS + N_SCRIPTS, len(languages)), np.float32)
    counts[feature_ids, language_ids] = feature_counts

    has_features = counts.any(axis=0)
    languages = [
        name for name, has_letters in zip(languages, has_features) if has_letters
    ]
    counts = counts[:, has_features] if languages else np.ones((len(counts), 1))
    ngram_probs, script_probs = (
        part / part.sum(axis=0, dtype=float)
        for part in np.split(counts, [_NGRAM_BUCKETS])
    )
    mean_probs = ngram_probs.mean(axis=1, keepdims=True)
    ratio = np.divide(
        ngram_probs, mean_probs, out=np.ones_like(ngram_probs), where=mean_probs > 0
    )
    scores = (
        np.log((1 - _SMOOTHING) * ratio + _SMOOTHING) * _LOG_PROB_SCALE / NGRAM_SIZE
    )
    script_candidates = script_probs >= MIN_SCRIPT_SHARE
    script_candidates[~script_candidates.any(axis=1)] = True
    gram_scores = scores.round().astype(np.int16, order="C")
    return LanguageModel(
        alphabet, languages or [UNDETERMINED], gram_scores, script_candidates
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Predict the languages of each full text; a language switch costs ``switch_penalty`` nats.

    Returns one row per input row with ``doc_id``, the single-language ``spans`` (``start`` and
    ``stop`` in code points, ``lang``) and ``lang_pred``, the language with the most letters, with
    ties broken by name. ``score`` is that language's share of the letters multiplied by its
    posterior probability over the words assigned to it.

    A text that is null or has no letters is ``und`` with score 0 and no spans. Ids may be null or
    duplicated, other columns are ignored, and empty input produces empty output.
    """
    # Scale the batch size down as languages increase: a batch holds one score per word and language.
    batch_bytes = 8 * BATCH_BYTES // max(len(model.languages), 4)
    penalty = round(switch_penalty * _LOG_PROB_SCALE)

    def predict_batches(batches: Batches) -> Batches:
        return (
            _predict_batch(batch, model, penalty)
            for batch in split_batches_by_size(batches, "text", batch_bytes)
        )

    return select_typed_columns(docs, doc_id="bigint", text="string").mapInArrow(
        predict_batches, _RESULT_SCHEMA
    )


def _hash_ngrams(words: WordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per chunk of words, the n-gram hashes ending at each letter or word end, and offsets."""
    for chunk_start in range(0, len(words.starts), _WORD_BATCH_SIZE):
        chunk = slice(chunk_start, chunk_start + _WORD_BATCH_SIZE)
        letters = gather_slices(
            words.characters, words.starts[chunk], words.ends[chunk] + 1
        )
        symbols = letters.values
        symbols[letters.offsets[1:] - 1] = 0
        ngrams = np.empty((NGRAM_SIZE, len(symbols)), np.intp)
        hashes, shifted_symbols = np.uint32(0), symbols
        for lag in range(NGRAM_SIZE):
            hashes = ((hashes ^ hashes >> 15) + shifted_symbols + 1) * np.uint32(
                0x9E3779B1
            )
            ngrams[lag] = hashes >> 32 - NGRAM_HASH_BITS
            # Left-pad each word with zeros so that n-grams never reach into the previous word.
            shifted_symbols = np.roll(symbols, lag + 1) * (
                lag == 0 or shifted_symbols != 0
            )
        yield ngrams, letters.offsets


def _count_features(
    alphabet: Alphabet, languages: list[str], batches: Batches
) -> Batches:
    counts = defaultdict(lambda: np.zeros(_NGRAM_BUCKETS + N_SCRIPTS, np.int64))
    for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
        texts_by_language = defaultdict(list)
        for text, language in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            words = alphabet.words(texts)
            counts[language][_NGRAM_BUCKETS:] += np.bincount(
                words.scripts, minlength=N_SCRIPTS
            )
            for ngrams, _ in _hash_ngrams(words):
                np.add.at(counts[language], ngrams.ravel(), 1)
    for language, feature_counts in counts.items():
        feature_ids = np.flatnonzero(feature_counts)
        language_ids = np.full(len(feature_ids), languages.index(language))
        yield pa.record_batch(
            {
                "language": language_ids,
                "feature": feature_ids,
                "n": feature_counts[feature_ids],
            }
        )


def _predict_batch(
    batch: pa.RecordBatch, model: LanguageModel, penalty: int
) -> pa.RecordBatch:
    words = model.alphabet.words(batch["text"].to_pylist())
    scores = RaggedArray(model.word_scores(words), words.first_words)
    labels = viterbi_decode(scores, penalty)
    text_idx = scores.owners()
    n_texts = len(batch)
    n_languages = len(model.languages)

    text_lang_keys = text_idx * n_languages + labels
    letter_counts = np.bincount(
        text_lang_keys, words.ends - words.starts, n_texts * n_languages
    )
    letter_counts = letter_counts.reshape(n_texts, n_languages)
    top_lang = letter_counts.argmax(axis=1)
    is_top_lang = labels == top_lang[text_idx]
    log_likelihood = np.stack(
        [
            np.bincount(text_idx, column * is_top_lang, n_texts)
            for column in scores.values.T
        ]
    )
    log_likelihood = log_likelihood / _LOG_PROB_SCALE
    posterior = np.exp(
        log_likelihood[top_lang, np.arange(n_texts)]
        - np.logaddexp.reduce(log_likelihood)
    )
    letter_share = letter_counts.max(axis=1) / np.maximum(letter_counts.sum(axis=1), 1)

    lang_names = pa.array([*model.languages, UNDETERMINED])
    span_boundaries = np.flatnonzero(np.diff(text_lang_keys, prepend=-1, append=-1))
    first_word = span_boundaries[:-1]
    last_word = span_boundaries[1:] - 1
    text_offsets = words.text_starts[text_idx[first_word]]
    spans = build_struct_list_array(
        np.searchsorted(first_word, words.first_words),
        start=words.starts[first_word] - text_offsets,
        stop=words.ends[last_word] - text_offsets,
        lang=lang_names.take(labels[first_word]),
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lang_pred": lang_names.take(
                np.where(letter_share > 0, top_lang, n_languages)
            ),
            "score": letter_share * posterior,
            "spans": spans,
        }
    )
