"""Helpers for building input rows and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.awkward import SYMBOL_PARAMS
from tickloom.plans import sql
from tickloom.plans.catalog import discover_queries
from tickloom.schemas import INPUT_SCHEMAS
from tickloom.settings import (
    PAGE_ROWS,
    TASK_MEMORY_ROWS,
    MAX_UNSPLIT_GROUP_ROWS,
    SizeThreshold,
)

START_TIME = datetime(2024, 1, 1)

# Low enough that a few hundred rows exercise the code paths for very large groups.
TINY_LIMITS = {MAX_UNSPLIT_GROUP_ROWS: 10, TASK_MEMORY_ROWS: 7, PAGE_ROWS: 8}


def at_hour(hours: float) -> datetime:
    return START_TIME + timedelta(hours=hours)


@contextmanager
def session_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def override_limits(
    spark: SparkSession, values: Mapping[SizeThreshold, int]
) -> AbstractContextManager:
    return session_settings(
        spark, {limit.key: value for limit, value in values.items()}
    )


@contextmanager
def started(
    spark: SparkSession, names: Iterable[str], folder: str
) -> Iterator[dict[str, Future]]:
    """Run the named queries concurrently; on small tables, one query leaves most cores idle."""
    queries = discover_queries()

    @inheritable_thread_target(spark)
    def run_query(name: str) -> pa.Table:
        return queries[name](spark, folder).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in names}
        pool.shutdown(cancel_futures=True)


def _to_arrow_table(rows: Iterable[Sequence | Mapping], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], table_or_ddl: str
) -> DataFrame:
    """Create a DataFrame with an input table's schema or a DDL schema; omitted values are null."""
    schema = INPUT_SCHEMAS.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def append_part_file(
    folder: Path, table: str, rows: Iterable[Sequence | Mapping]
) -> None:
    """Append a Parquet part file to an input table in a data directory."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(
        _to_arrow_table(rows, INPUT_SCHEMAS[table]), table_dir / f".{file_name}"
    )
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_tables(
    folder: Path, tables: Mapping[str, Iterable[Sequence | Mapping]]
) -> str:
    """Write all input tables to a data directory and return its path; omitted tables are empty."""
    for table in INPUT_SCHEMAS:
        append_part_file(folder, table, tables.get(table, []))
    return str(folder)


def write_history_until(
    folder: Path, bars: Sequence[Mapping], until: datetime = datetime.max
) -> str:
    """Write a data directory with the bars through ``until`` as raw history, sequenced in input order."""
    raw_bars = [
        {"seq": seq, "symbol": bar["symbol"], "bar_time": str(bar["ts"])}
        | {name: repr(bar[name]) for name in ("close_price", "volume")}
        for seq, bar in enumerate(bars)
        if bar["ts"] <= until
    ]
    return write_tables(
        folder, {"price_bars": raw_bars, "symbol_params": SYMBOL_PARAMS}
    )


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run one of the library's DuckDB reference statements and return the result."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return pa.table(connection.sql(sql.build_statement(name)))


def to_records(data: DataFrame | pa.Table) -> list[dict]:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect the values of one column, sorted by the ``order_by`` columns."""
    records = to_records(df.select(*dict.fromkeys([name, *order_by])))
    return [
        row[name]
        for row in sorted(records, key=lambda row: [row[key] for key in order_by])
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_to_sorted_records(actual), _to_sorted_records(expected)):
        mismatched_columns = [
            name for name in left if not _is_close(left[name], right[name])
        ]
        assert not mismatched_columns, f"{mismatched_columns} differ:\n{left}\n{right}"


def _to_sorted_records(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
