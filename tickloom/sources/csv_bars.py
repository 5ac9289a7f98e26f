"""Read and write per-symbol CSV history files whose headers vary between files.

Spark's CSV reader applies one column layout to all files. This module reads the files as text and
joins each line with its own file's header layout, handling any number of layouts in a single pass.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.cells import parse_bar_time, parse_number
from tickloom.operators.frames import with_columns_evaluated_once
from tickloom.schemas import BAR_VALUE_COLUMNS
from tickloom.sources.scratch import materialize

FILE_SUFFIX = "_1h.csv"

# Accepted header names for each column, in order of preference.
HEADER_ALIASES = {
    "ts": ("Datetime", "Date"),
    "open_price": ("Open",),
    "high_price": ("High",),
    "low_price": ("Low",),
    "close_price": ("Close",),
    "volume": ("Volume",),
}

_CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def read_csv_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's history files as ``file_name``, ``line_no`` and ``line_text`` rows.

    Large files are split across tasks. Line numbers start at 1 for the header and increase
    monotonically within a file, with gaps at input split boundaries.
    """
    raw_lines = spark.read.option("pathGlobFilter", f"*{FILE_SUFFIX}").text(input_dir)
    indexed_lines = materialize(
        raw_lines.selectExpr(
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS id",
            "value AS line_text",
        )
    )
    split_min_ids = materialize(
        indexed_lines.groupBy("file_name", "split_start").agg(
            F.min("id").alias("first")
        )
    )
    return indexed_lines.join(split_min_ids, ["file_name", "split_start"]).selectExpr(
        "file_name", "2 * split_start + id - first + 1 AS line_no", "line_text"
    )


def parse_csv_bars(lines: DataFrame) -> DataFrame:
    """Parse lines from ``<symbol>_1h.csv`` files into typed bars; ``seq`` is the line number.

    Lines without a parseable timestamp and close price, such as repeated headers, are dropped.
    """
    symbol = F.regexp_extract("file_name", rf"(?s)^(.+)\Q{FILE_SUFFIX}\E\z", 1)
    tokenized = lines.select(
        symbol.alias("symbol"), "line_no", _split_csv_line("line_text").alias("cells")
    )
    tokenized = tokenized.filter("symbol != ''")

    def build_position_expr(aliases: tuple[str, ...]) -> str:
        candidates = ", ".join(
            f"nullif(array_position(cells, '{alias}'), 0)" for alias in aliases
        )
        return f"INT(coalesce({candidates}))"

    position_exprs = [
        f"{build_position_expr(aliases)} AS {column}"
        for column, aliases in HEADER_ALIASES.items()
    ]
    header_layouts = materialize(
        tokenized.filter("line_no = 1").selectExpr("symbol", *position_exprs)
    )
    value_exprs = [
        f"try_element_at(cells, {column}) AS {column}" for column in HEADER_ALIASES
    ]
    data_rows = tokenized.filter("line_no > 1").join(header_layouts, "symbol")
    typed_bars = with_columns_evaluated_once(
        data_rows.selectExpr("line_no AS seq", "symbol", *value_exprs),
        ts=parse_bar_time("ts"),
        **{name: parse_number(name) for name in BAR_VALUE_COLUMNS},
    )
    return typed_bars.filter("ts IS NOT NULL AND close_price IS NOT NULL")


def write_csv_bars(bars: DataFrame, output_dir: str) -> None:
    """Export bars to a new directory as CSV files partitioned by ``symbol``."""
    output_columns = [
        F.col(column).alias(aliases[0]) for column, aliases in HEADER_ALIASES.items()
    ]
    sorted_bars = bars.hint("rebalance", "symbol").sortWithinPartitions(
        "symbol", "ts", "seq"
    )
    formatted_bars = sorted_bars.withColumn("ts", F.col("ts").cast("string")).select(
        "symbol", *output_columns
    )
    formatted_bars.write.partitionBy("symbol").csv(output_dir, header=True)


def read_exported_bars(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read bars exported by :func:`write_csv_bars`."""
    value_columns_ddl = ", ".join(f"{name} DOUBLE" for name in BAR_VALUE_COLUMNS)
    raw_bars = spark.read.schema(f"ts STRING, {value_columns_ddl}, symbol STRING").csv(
        input_dir, header=True
    )
    return raw_bars.select(
        "symbol", parse_bar_time("ts").alias("ts"), *BAR_VALUE_COLUMNS
    ).fillna("")


def _split_csv_line(column_name: str) -> Column:
    line = F.col(column_name)
    unquoted_fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN)),
        lambda field: F.regexp_replace(field, r'(?s)^"(.*)"\z', "$1"),
    )
    return F.when(line.contains('"'), unquoted_fields).otherwise(F.split(line, ","))
