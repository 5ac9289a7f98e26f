"""Column expressions for splitting text into lines, words and shingles.

The shingle functions access words by index, so the words array must be a materialized column,
created with :func:`tickloom.llm.documents.with_columns_computed_once`. All expressions then run in
time linear in the text length.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds. Null or empty text gives one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Null text gives an empty array."""
    return _split_non_empty(text, r"[\x20\x09-\x0D]+")


def extract_terms(text: Column | str) -> Column:
    """Extract lowercased runs of letters and digits. Null text gives an empty array."""
    return _split_non_empty(F.lower(text), r"[^\p{L}\p{M}\p{N}]+")


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def shingles(words: Column, width: int) -> Column:
    """Return every n-gram of ``width`` words, in order, as a space-joined string."""
    return _map_sliding_windows(words, width, lambda *ngram: F.concat_ws(" ", *ngram))


def shingle_hashes(words: Column, width: int) -> Column:
    """Return a 64-bit hash of every n-gram of ``width`` words, in order."""
    return _map_sliding_windows(words, width, F.xxhash64)


def remove_lines(text: Column, line_indices: Column) -> Column:
    """Remove the lines at ``line_indices``, or return the text unchanged if that array is null."""

    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(index_range(F.size(lines)), line_indices), lambda i: lines[i]
        )

    # Wrap the lines in a single-element array so the text is split once, not once per index.
    kept_lines = F.transform(F.array(split_lines(text)), filter_lines)[0]
    return F.when(line_indices.isNull(), text).otherwise(F.array_join(kept_lines, "\n"))


def _split_non_empty(text: Column | str, separator: str) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def _map_sliding_windows(
    words: Column, width: int, combine: Callable[..., Column]
) -> Column:
    starts = index_range(F.size(words) - (width - 1))
    return F.transform(
        starts, lambda i: combine(*(words[i + offset] for offset in range(width)))
    )
