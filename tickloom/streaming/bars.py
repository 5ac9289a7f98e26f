"""Streaming jobs that ingest quotes and provider bars into the bar tables."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import hour_start, time_literal
from tickloom.jobs.workspace import SEED_TAG, Workspace
from tickloom.operators import bars, ticks
from tickloom.operators.frames import filter_new_rows
from tickloom.sources.scratch import materialize
from tickloom.streaming.base import Batch, StreamJob


class CycleBars(StreamJob):
    """Aggregate ticks into ``live_bars``, with one flat bar per symbol and 30-second cycle.

    A cycle may span several micro-batches. Its latest quote is kept regardless of arrival order.
    """

    name = "cycle-bars"

    def condense(self, df: DataFrame) -> DataFrame:
        return ticks.cycle_bars(df)

    def process(self, batch: Batch) -> None:
        live_bars_table = self.workspace.live_bars
        live_bars_table.merge_batch(
            batch.rows, bars.BAR_KEY, ticks.CYCLE_PRECEDENCE, batch.tag
        )


class QuoteLog(StreamJob):
    """Append ticks to ``quote_log``, so signals can be checked against early-arriving quotes."""

    name = "quote-log"

    def transform(self, source_df: DataFrame) -> DataFrame:
        return ticks.usable_quotes(source_df)

    def process(self, batch: Batch) -> None:
        self.workspace.quote_log.append(batch.rows, batch.tag)


class HourlyBars(StreamJob):
    """Aggregate ticks into ``hourly_bars``. Late ticks update their bar; duplicates are ignored."""

    name = "hourly-bars"

    def condense(self, df: DataFrame) -> DataFrame:
        return ticks.distinct_quotes(df)

    def process(self, batch: Batch) -> None:
        quotes_table = self.workspace.quotes
        min_hour, max_hour = batch.rows.agg(
            F.min(hour_start("ts")), F.max(hour_start("ts"))
        ).first()
        if min_hour is None:
            return
        # Duplicate ticks share a timestamp, so files outside the batch's hours can be skipped.
        end_time = time_literal(max_hour) + timedelta(hours=1)
        in_time_range = (F.col("ts") >= time_literal(min_hour)) & (
            F.col("ts") < end_time
        )
        existing_df = quotes_table.read_partitions_of(batch.rows).filter(in_time_range)
        inserted_df = quotes_table.append(
            filter_new_rows(batch.rows, existing_df, ["tick_id"]), batch.tag
        )

        affected_hours_df = inserted_df.select(
            "symbol", hour_start("ts").alias("hour")
        ).distinct()
        quotes_df = (
            quotes_table.read_partitions_of(inserted_df)
            .filter(in_time_range)
            .withColumn("hour", hour_start("ts"))
        )
        affected_quotes_df = quotes_df.join(
            affected_hours_df, ["symbol", "hour"], "left_semi"
        )
        hourly_bars_df = materialize(ticks.roll_up(affected_quotes_df, seconds=3600))
        # An hour's tick count never decreases, so the bar with the higher count is the newer one.
        self.workspace.hourly_bars.merge_batch(
            hourly_bars_df, bars.BAR_KEY, ["n_ticks"], batch.tag
        )


class FeedUpserts(StreamJob):
    """Upsert provider bars into ``revised_history``. The result is independent of arrival order."""

    name = "feed-upserts"

    def __init__(self, workspace: Workspace, raw_history_df: DataFrame):
        super().__init__(workspace)
        self.raw_history = raw_history_df

    def start(
        self, source_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the stream, seeding the table with deduplicated raw history on the first run."""
        if not self.workspace.revised_history.commits():
            self._upsert(
                bars.with_origin(bars.clean_bars(self.raw_history), "stored"), SEED_TAG
            )
        return super().start(source_df, interval)

    def transform(self, source_df: DataFrame) -> DataFrame:
        return bars.get_fresh_bars(source_df)

    def process(self, batch: Batch) -> None:
        self._upsert(batch.rows, batch.tag)

    def _upsert(self, df: DataFrame, tag: str) -> None:
        self.workspace.revised_history.merge_batch(
            df, bars.BAR_KEY, bars.bar_precedence(), tag
        )
