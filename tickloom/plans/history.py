"""Queries that import, clean, reconcile and inspect price history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import history
from tickloom.jobs.workspace import Workspace
from tickloom.operators import bars, profiles, ticks
from tickloom.operators.blocks import Blocks
from tickloom.operators.frames import get_last_per_key
from tickloom.operators.indicators import SERIES_ORDER
from tickloom.schemas import BAR_VALUE_COLUMNS
from tickloom.settings import BATCH_AS_OF
from tickloom.sources.csv_bars import read_exported_bars, write_csv_bars
from tickloom.sources.inputs import read_input


def _load_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.clean_bars(read_input(spark, data_dir, "price_bars"))


def _create_seeded_workspace(
    spark: SparkSession, data_dir: str, name: str
) -> Workspace:
    workspace = Workspace.fresh(spark, name)
    history.seed_history(workspace, read_input(spark, data_dir, "price_bars"))
    return workspace


def _read_stored_bars(workspace: Workspace) -> DataFrame:
    return workspace.history.read().select("symbol", "ts", "origin", *BAR_VALUE_COLUMNS)


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed bars that have a timestamp and a close, with row numbers per symbol."""
    raw_bars = read_input(spark, data_dir, "price_bars")
    blocks = Blocks.plan(raw_bars, ["symbol"], SERIES_ORDER, prepare=bars.clean_bars)
    numbered = blocks.number(bars.clean_bars(raw_bars), "row_no")
    return numbered.select("seq", "symbol", "ts", "row_no", *BAR_VALUE_COLUMNS)


def last_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last clean bar for each symbol."""
    return get_last_per_key(_load_clean_bars(spark, data_dir), ["symbol"], SERIES_ORDER)


def scan_bars_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import per-symbol CSV files, using each file's header, into a table partitioned by symbol."""
    lines = read_input(spark, data_dir, "csv_lines")
    imported = history.import_csv(Workspace.fresh(spark, "csv-import"), lines)
    return imported.select("symbol", "ts", *BAR_VALUE_COLUMNS)


def export_bars_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean history as CSV files partitioned by symbol, and read them back."""
    output_dir = f"{Workspace.fresh(spark, 'csv-export').root}/bars"
    write_csv_bars(_load_clean_bars(spark, data_dir), output_dir)
    return read_exported_bars(spark, output_dir)


def write_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the history of the symbols in the CSV files and return the updated table."""
    workspace = _create_seeded_workspace(spark, data_dir, "csv-replace")
    history.import_csv(workspace, read_input(spark, data_dir, "csv_lines"))
    return _read_stored_bars(workspace)


def append_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each tick that has a price as a flat bar and return the updated table."""
    workspace = _create_seeded_workspace(spark, data_dir, "append-quotes")
    history.append_quotes(workspace, read_input(spark, data_dir, "price_ticks"))
    return _read_stored_bars(workspace)


def normalize_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the provider's hourly and daily bars to a common schema, keyed by symbol."""
    return bars.normalize_feed(read_input(spark, data_dir, "feed_bars"))


def freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = BATCH_AS_OF
) -> DataFrame:
    """Classify each configured symbol as missing, stale or current, with its load start time."""
    params = read_input(spark, data_dir, "symbol_params")
    return bars.classify_freshness(
        _load_clean_bars(spark, data_dir), params, as_of
    ).drop("ticker")


def sync_bars(
    spark: SparkSession, data_dir: str, as_of: datetime = BATCH_AS_OF
) -> DataFrame:
    """Backfill missing symbols, upsert stale ones from the feed and return the updated table."""
    workspace = _create_seeded_workspace(spark, data_dir, "sync")
    feed = read_input(spark, data_dir, "feed_bars")
    history.sync_history(
        workspace, feed, read_input(spark, data_dir, "symbol_params"), as_of
    )
    return workspace.history.read()


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full feed into the history by symbol and timestamp, and store the result."""
    stored = bars.with_origin(_load_clean_bars(spark, data_dir), "stored")
    incoming = bars.get_fresh_bars(read_input(spark, data_dir, "feed_bars"))
    merged = Workspace.fresh(spark, "upsert").history.replace(
        bars.upserted(stored, incoming)
    )
    return merged.select("symbol", "ts", "origin", "seq", *BAR_VALUE_COLUMNS)


def history_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = BATCH_AS_OF
) -> DataFrame:
    """Find the gaps that remain in each symbol's hourly history after a sync."""
    stored = _load_clean_bars(spark, data_dir).select("symbol", "ts")
    freshness_df = bars.classify_freshness(
        stored, read_input(spark, data_dir, "symbol_params"), as_of
    )
    incoming = bars.select_bars_to_sync(
        read_input(spark, data_dir, "feed_bars"), freshness_df, as_of
    )
    return bars.find_history_gaps(stored.union(incoming.select("symbol", "ts")))


def feed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored close prices that an upsert would overwrite with a different value."""
    return bars.find_feed_revisions(
        _load_clean_bars(spark, data_dir), read_input(spark, data_dir, "feed_bars")
    )


def bar_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, duplicate, late and implausible rows per symbol in the raw history."""
    return bars.compute_bar_quality(read_input(spark, data_dir, "price_bars"))


def compact_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history, a mix of hourly bars and appended quotes, to one bar per hour."""
    return bars.compact_hourly(_load_clean_bars(spark, data_dir))


def anchor_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly beta of each symbol's hourly returns against the anchor symbol."""
    return profiles.compute_anchor_beta(compact_hourly_bars(spark, data_dir))


def bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ticks to hourly bars over four years and to one-minute bars over the last day."""
    return ticks.bar_history(read_input(spark, data_dir, "price_ticks"))


def latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last quote per symbol and day."""
    return ticks.daily_last_quotes(read_input(spark, data_dir, "price_ticks"))
