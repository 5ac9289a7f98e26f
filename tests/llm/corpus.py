"""Small test corpora and helpers. All text is synthetic, and some is deliberately malformed."""

import os
import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import create_df, to_records

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, source STRING, lang STRING, n_chars BIGINT"
)

# Names that collide with the operators' output or internal columns, and some that need quoting.
CONFLICTING_COLUMNS = "row words count node hash ids item position kept Score n_lines _other_2 a.b".split()

_SYLLABLES = "ka lo mi ne su ra té vo shi bra zu pé qua dor fen gil".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: object, n_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    words = text.split(" ")
    rng = random.Random(str(seed))
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return nulls, empty and very long texts, duplicate IDs and rows, and IDs beyond double precision."""
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\r\n\x0b\x0c\n"),
        (-2, "word"),
        (None, generate_text("no id", 120)),
        (None, generate_text("no id either", 30)),
        (None, None),
        (9001, generate_text("twice", 90)),
        (9001, generate_text("twice", 90)),
        (9002, generate_text("one id", 40)),
        (9002, generate_text("two texts", 40)),
        (
            2**62 + 1,
            "\n".join(generate_text(("long", line), 60) for line in range(500)),
        ),
        (2**62 + 2, "ab" * 30_000),
        (
            2**62 + 3,
            "İß ΣΑΣ 漢字かな 🙂\u00a0\u2003nul\x00 <|endoftext|> it's \x1c e\u0301 12 3",
        ),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count each combination of values in ``columns``, for order-independent comparisons."""
    return Counter(tuple(row.values()) for row in to_records(df.select(*columns)))


def ascii_lower(text: str) -> str:
    return text.translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_with_reference(texts: Iterable[str | None]) -> list[list[int]]:
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
