"""Queries that run each corpus operator on a full table in a data directory, with production settings.

Texts and token ids are returned as digests to keep results small and easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.bpe import encode_documents
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.documents import select_typed_columns
from tickloom.llm.html_extraction import extract_main_text, fit_block_weights
from tickloom.llm.language import identify_languages, fit_language_model
from tickloom.llm.line_dedup import dedup_lines
from tickloom.llm.near_dedup import SimilaritySettings, group_near_duplicates
from tickloom.llm.quality import METRIC_COLUMNS, apply_quality_rules
from tickloom.llm.substring_dedup import remove_repeated_substrings
from tickloom.llm.token_files import write_token_files
from tickloom.llm.toxicity import fit_toxicity, score_toxicity
from tickloom.sources.scratch import new_scratch_path

END_OF_DOCUMENT_ID = 2
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a digest of the remaining text."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) kept_sha256"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, template removal counts and filter flags."""
    result_columns = (
        "base_failed",
        "kept",
        "n_template_lines",
        "n_template_words",
        "depleted",
    )
    evaluated = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *METRIC_COLUMNS, *result_columns)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main language and spans, with a third of documents held out of training."""
    docs = read_table(spark, data_dir, "documents")
    train_docs = select_typed_columns(
        docs, doc_id="bigint", text="string", lang="string"
    ).filter(~_is_held_out())
    predictions = identify_languages(docs, fit_language_model(train_docs))
    return predictions.select("doc_id", _is_held_out(), "lang_pred", "score", "spans")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"), with_decoded=True
    )
    return encoded.selectExpr(
        "doc_id",
        "BIGINT(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "n_shared_bytes",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count in repeated substrings of 400+ bytes and a digest of the rest."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "BIGINT(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and nearest examples, training without held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = select_typed_columns(
        read_table(spark, data_dir, "labels"), doc_id="bigint", toxic="int"
    )
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~_is_held_out())))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out(), "score", predicted, "terms", "evidence"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and best match."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    flagged = find_contamination(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "n_items", "containment", "item_id")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_weights(pages))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's location and checksum."""
    docs = read_table(spark, data_dir, "documents")
    files = write_token_files(docs, new_scratch_path(spark), END_OF_DOCUMENT_ID)
    return files.documents(with_ids=False)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using word bigrams, and whether it is the representative."""
    docs = read_table(spark, data_dir, "documents")
    groups = group_near_duplicates(docs, SimilaritySettings(shingle_words=2))
    return groups.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id kept"
    )


def _is_held_out() -> Column:
    return F.expr("crc32(STRING(doc_id)) % 3 <=> 1").alias("held_out")
