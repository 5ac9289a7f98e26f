"""Readers for input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.schemas import INPUT_SCHEMAS
from tickloom.settings import DEFAULT_SYMBOLS
from tickloom.sources.files import Folder
from tickloom.sources.scratch import materialize

_DEFAULT_ROWS = {
    "symbol_params": DEFAULT_SYMBOLS,
    "sentiment_lexicon": (),
    "sent_alerts": (),
}


def has_input(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether the table exists in the data directory."""
    return bool(Folder(spark, data_dir).glob(f"{table}.parquet"))


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_or_default(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Like :func:`read_input`, but fall back to default rows if an optional table is missing."""
    if table in _DEFAULT_ROWS and not has_input(spark, data_dir, table):
        return materialize(
            spark.createDataFrame(_DEFAULT_ROWS[table], INPUT_SCHEMAS[table])
        )
    return read_input(spark, data_dir, table)


def read_lexicon_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a lexicon in the common TSV format: term and valence, ignoring any extra columns."""
    entries = spark.read.schema("term STRING, valence DOUBLE").csv(
        path, sep="\t", quote=""
    )
    term_valences = (
        entries.dropna().groupBy("term").agg(F.avg("valence").alias("valence"))
    )
    return term_valences.selectExpr("term", "'word' AS kind", "valence")


def stream_input(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, oldest file first."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source only accepts a single file if its path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")
