"""The workspace directory where a deployment's batch and streaming jobs store their tables."""

import uuid
from functools import cached_property

from pyspark.sql import SparkSession

from tickloom import schemas
from tickloom.models.store import ModelStore
from tickloom.sources.files import Folder
from tickloom.sources.scratch import get_checkpoint_dir
from tickloom.sources.table import (
    PARTITION_BY_ALERT_TOPIC,
    PARTITION_BY_DAY,
    PARTITION_BY_MONTH,
    PARTITION_BY_CREATED_MONTH,
    PARTITION_BY_SYMBOL,
    PARTITION_BY_SYMBOL_BUCKET,
    PARTITION_BY_TITLE_BUCKET,
    Table,
)

# Commit tag for the initial load of existing data into a workspace; makes seeding idempotent.
SEED_TAG = "seed"


class Workspace:
    """The tables under ``root``. Each is created on first write and reads as empty until then."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Workspace":
        """Create an empty workspace under the cluster's shared checkpoint directory."""
        return cls(
            spark,
            f"{get_checkpoint_dir(spark)}/tickloom-{name}-{uuid.uuid4().hex[:12]}",
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/checkpoints/{stream_name}"

    def tables(self) -> list[Table]:
        """Return all tables, including the series tails of every stream that has run."""
        names = [
            n
            for n, attr in vars(Workspace).items()
            if isinstance(attr, cached_property)
        ]
        streams = Folder(self.spark, f"{self.root}/series_tails").glob("*")
        return [getattr(self, name) for name in names] + list(
            map(self.series_tails, streams)
        )

    def _table(self, name: str, *layout, **options) -> Table:
        return Table(self.spark, f"{self.root}/{name}", *layout, **options)

    @cached_property
    def history(self) -> Table:
        """The price history."""
        return self._table(
            "history", schemas.HISTORY, PARTITION_BY_SYMBOL, ("ts", "seq")
        )

    @cached_property
    def live_bars(self) -> Table:
        """Flat bars that live cycles add to the history, at most 2,880 per symbol per day."""
        layout = (
            schemas.LIVE_BARS,
            PARTITION_BY_SYMBOL_BUCKET | PARTITION_BY_DAY,
            ("symbol", "ts"),
        )
        return self._table("live_bars", *layout)

    @cached_property
    def revised_history(self) -> Table:
        """History with one bar per symbol and timestamp. Upserts rewrite one month of a bucket."""
        layout = (
            schemas.HISTORY,
            PARTITION_BY_SYMBOL_BUCKET | PARTITION_BY_MONTH,
            ("symbol", "ts"),
        )
        return self._table("revised_history", *layout)

    @cached_property
    def quotes(self) -> Table:
        """All received quotes, deduplicated."""
        return self._table(
            "quotes", schemas.QUOTES, PARTITION_BY_DAY, ("symbol", "ts", "tick_id")
        )

    @cached_property
    def quote_log(self) -> Table:
        """Quotes as received, including duplicates. Used to look up trade exits."""
        return self._table("quote_log", schemas.QUOTES, PARTITION_BY_DAY)

    @cached_property
    def hourly_bars(self) -> Table:
        """Hourly bars aggregated from the received quotes."""
        layout = (schemas.HOURLY_BARS, PARTITION_BY_DAY | PARTITION_BY_SYMBOL, ("ts",))
        return self._table("hourly_bars", *layout, bounded_partitions=True)

    @cached_property
    def symbols(self) -> Table:
        """Every symbol seen on the bar stream, including those with only invalid records."""
        return self._table("symbols", schemas.SYMBOLS)

    def series_tails(self, stream_name: str) -> Table:
        """Return a stream's state for incremental features: the trailing bars of each series."""
        return self._table(f"series_tails/{stream_name}", schemas.SERIES_TAILS)

    @cached_property
    def current_features(self) -> Table:
        """The latest features for each symbol."""
        return self._table("current_features", schemas.CURRENT_FEATURES)

    @cached_property
    def models(self) -> ModelStore:
        """The published models."""
        return ModelStore(self.spark, f"{self.root}/models")

    @cached_property
    def forecast_coefficients(self) -> Table:
        """The coefficients of each symbol's price forecast model, strongest feature first."""
        return self._table("forecast_coefficients", schemas.FORECAST_COEFFICIENTS)

    @cached_property
    def scans(self) -> Table:
        """The scanner's unrounded scores and decisions, one commit per scan."""
        return self._table("scans", schemas.SCAN_RESULTS)

    @cached_property
    def signal_log(self) -> Table:
        """All signal decisions, including decisions to wait."""
        return self._table("signal_log", schemas.SIGNAL_LOG, PARTITION_BY_CREATED_MONTH)

    @cached_property
    def last_seeded_signal(self) -> Table:
        """The highest signal ID in the seeded signal log."""
        return self._table("last_seeded_signal", schemas.SIGNAL_IDS)

    @cached_property
    def board(self) -> Table:
        """The latest signal for each symbol."""
        return self._table("board", schemas.SIGNAL_BOARD)

    @cached_property
    def exits(self) -> Table:
        """The exit status of each active signal."""
        return self._table("exits", schemas.EXITS)

    @cached_property
    def news(self) -> Table:
        """The stored articles, bucketed by title so that a title lookup reads only one bucket."""
        return self._table("news", schemas.NEWS, PARTITION_BY_TITLE_BUCKET)

    @cached_property
    def mood_windows(self) -> Table:
        """Sliding-window counts of news sentiment."""
        return self._table("mood_windows", schemas.SENTIMENT_WINDOWS)

    @cached_property
    def headlines(self) -> Table:
        """The most recently stored articles."""
        return self._table("headlines", schemas.HEADLINES)

    @cached_property
    def panels(self) -> Table:
        """The contents of all dashboard panels."""
        return self._table("panels", schemas.PANELS)

    @cached_property
    def outbox(self) -> Table:
        """The alerts that have been queued for delivery."""
        return self._table("outbox", schemas.OUTBOX, PARTITION_BY_ALERT_TOPIC)
