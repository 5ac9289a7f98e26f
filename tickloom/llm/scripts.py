"""Word segmentation and Unicode script detection."""

import unicodedata
from typing import NamedTuple

import numpy as np

from tickloom.llm.arrays import lengths_to_offsets, ragged_ranges

# Unicode blocks of the common scripts, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [(0x41, 0x2FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Oriya": [(0xB00, 0xB7F)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x33FFF)],
}

# Script ids start at 2 in the order above; 1 is any other letter, and 0 is a non-letter.
N_SCRIPTS = len(SCRIPT_RANGES) + 2
# Longer words are split, so scripts without spaces are scored, and can switch language, in chunks
# of this many letters.
MAX_WORD_LETTERS = 24

_NO_LETTER, _OTHER_SCRIPT, _MARK = 0, 1, 255
# Unicode has no letters at or above this code point.
_LAST_CODE_POINT = 0x34000


class WordBatch(NamedTuple):
    """The words in a batch of texts. Positions are code point offsets from the batch start."""

    characters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    # Start of each text, as a position and as a word index. Both have an extra end entry.
    text_starts: np.ndarray
    first_words: np.ndarray


class Alphabet:
    """Lookup tables from code point to script id and lowercase form."""

    def __init__(self):
        characters = list(map(chr, range(_LAST_CODE_POINT + 1)))
        categories = np.array(
            [unicodedata.category(character)[0] for character in characters]
        )
        scripts = np.full(len(characters), _OTHER_SCRIPT, np.uint8)
        for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 2):
            for first, last in blocks:
                scripts[first : last + 1] = script_id
        scripts[categories != "L"] = _NO_LETTER
        scripts[categories == "M"] = _MARK
        self._scripts = scripts
        self._lower = np.array(
            [ord(character.lower()[0]) for character in characters], np.uint32
        )

    def words(self, texts: list[str | None]) -> WordBatch:
        """Split texts into lowercase runs of letters in a single script.

        Combining marks inherit the script of their base character.
        """
        joined = "".join(f" {text or ''}" for text in [*texts, ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        scripts = self._scripts.take(code_points, mode="clip")
        marks = np.flatnonzero(scripts == _MARK)
        base_positions = np.maximum.accumulate(
            np.where(scripts[marks - 1] == _MARK, 0, marks - 1)
        )
        scripts[marks] = scripts[base_positions]

        changes = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        is_letter_run = scripts[changes[:-1]] != _NO_LETTER
        starts = changes[:-1][is_letter_run]
        ends = changes[1:][is_letter_run]
        chunks = ragged_ranges(
            np.zeros_like(starts), (ends - starts - 1) // MAX_WORD_LETTERS + 1
        )
        run_indices = chunks.owners()
        starts = starts[run_indices] + chunks.values * MAX_WORD_LETTERS
        ends = np.minimum(ends[run_indices], starts + MAX_WORD_LETTERS)

        text_starts = lengths_to_offsets([len(text or "") + 1 for text in texts]) + 1
        lowercased = self._lower.take(code_points, mode="clip")
        first_words = np.searchsorted(starts, text_starts)
        return WordBatch(
            lowercased, starts, ends, scripts[starts], text_starts, first_words
        )
