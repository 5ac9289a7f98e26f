"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the Spark session, the output of the previous stage, and the data directory. All
but the last preserve the input columns. See the docstring of each stage's operator for how it
handles nulls, duplicate rows, extra columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.bpe import encode_documents
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.documents import select_with_passthrough, restore_columns, stored
from tickloom.llm.line_dedup import dedup_lines
from tickloom.llm.near_dedup import drop_near_duplicates
from tickloom.llm.quality import apply_quality_rules
from tickloom.llm.queries import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's template lines and drop documents that fail the quality rules."""
    input_df = select_with_passthrough(
        docs, doc_id="bigint", text="string", source="string"
    )
    return _with_updated_text(apply_quality_rules(input_df).filter("kept"), docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each long, frequent line in only one document. Documents left empty are retained."""
    return _with_updated_text(
        dedup_lines(select_with_passthrough(docs, doc_id="bigint", text="string")), docs
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    input_df = select_with_passthrough(docs, doc_id="bigint", text="string")
    flagged_df = find_contamination(input_df, read_table(spark, sf_dir, "benchmark"))
    return restore_columns(flagged_df.filter("NOT contaminated"), docs)


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and the SHA-256 of its decoded text."""
    return encode_documents(docs, with_decoded=True).selectExpr(
        "doc_id",
        "ids",
        "BIGINT(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _with_updated_text(updated_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of ``docs`` with the updated text, recomputing ``n_chars`` if present."""
    if "n_chars" in docs.columns:
        return restore_columns(
            updated_df, docs, n_chars=F.length("text").cast("bigint")
        )
    return restore_columns(updated_df, docs)
