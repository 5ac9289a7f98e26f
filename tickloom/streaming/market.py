"""Streaming jobs that generate signals from live quotes."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import time_literal
from tickloom.jobs.history import whole_history
from tickloom.jobs.market import DEFAULT_RECIPE, Recipe, record_scan, train_and_scan
from tickloom.jobs.news import announce_news
from tickloom.jobs.workspace import Workspace
from tickloom.models.scoring import signals_from_features
from tickloom.operators import anchor, incremental
from tickloom.operators.asof import asof_join
from tickloom.operators.bars import BAR_KEY
from tickloom.operators.frames import filter_new_rows, anti_join
from tickloom.operators.indicators import SERIES_ORDER, default_missing_volume_ratio
from tickloom.operators.ticks import LIVE_SEQ, as_history
from tickloom.settings import ANCHOR_SYMBOL, BATCH_AS_OF
from tickloom.sources.scratch import materialize
from tickloom.streaming.bars import CycleBars
from tickloom.streaming.base import Batch
from tickloom.streaming.features import keeping_earlier_models, update_current_features

_TAG_TIME_FORMAT = "%Y%m%dT%H%M%S"


class CycleSignals(CycleBars):
    """Emit one signal per cycle bar, writing to ``live_bars``, ``signal_log`` and ``outbox``.

    A cycle is complete once a tick from a later cycle arrives. It is then scored with
    point-in-time features as of the end of the cycle. Late bars are still scored, but require
    reprocessing their symbol's history. Signals that are already logged are never updated.
    """

    name = "cycle-signals"

    def __init__(self, workspace: Workspace, params: DataFrame):
        super().__init__(workspace)
        self.params = params
        # This table's latest tag is the watermark: all cycles up to that time have been scored.
        self.tails = workspace.series_tails(self.name)

    def process(self, batch: Batch) -> None:
        super().process(batch)
        if self.tails.commits():
            self._score_late_bars(batch)
        open_cycle_ts = _get_latest_timestamp(batch.rows)
        if open_cycle_ts is not None:
            unscored_df = self._live_bars_after(self._scored_until())
            self._score_until(
                _get_latest_timestamp(
                    unscored_df.filter(F.col("ts") < time_literal(open_cycle_ts))
                )
            )

    def finish(self) -> None:
        self._score_until(
            _get_latest_timestamp(self._live_bars_after(self._scored_until()))
        )

    def _scored_until(self) -> datetime:
        tag = self.tails.last_tag()
        return datetime.strptime(tag, _TAG_TIME_FORMAT) if tag else datetime.min

    def _live_bars_after(self, since: datetime) -> DataFrame:
        recent_bars_df = self.workspace.live_bars.read_from(
            "day", since.date().isoformat()
        )
        return as_history(recent_bars_df.filter(F.col("ts") > time_literal(since)))

    def _score_until(self, until: datetime | None) -> None:
        while until is not None and (watermark := self._scored_until()) < until:
            history_df = self.workspace.history.read().filter(
                F.col("ts") > time_literal(watermark)
            )
            bars_df = history_df.unionByName(self._live_bars_after(watermark))
            pending_df = bars_df.filter(F.col("ts") <= time_literal(until))
            series_df = materialize(
                incremental.extend_series(self.tails.read(), pending_df)
            )
            tag = f"{self.name}-after-{watermark:{_TAG_TIME_FORMAT}}"
            # After a restart, this may return an existing scan that ends earlier; the loop catches up.
            new_watermark = _get_latest_timestamp(
                record_scan(self.workspace, self._decide(series_df), self.params, tag)
            )
            tails_df = incremental.get_series_tails(
                series_df.filter(F.col("ts") <= time_literal(new_watermark))
            )
            self.tails.replace(tails_df, new_watermark.strftime(_TAG_TIME_FORMAT))

    def _score_late_bars(self, batch: Batch) -> None:
        workspace = self.workspace
        behind_watermark = F.col("ts") <= time_literal(self._scored_until())
        late_keys_df = batch.rows.filter(behind_watermark).select(*BAR_KEY)
        if late_keys_df.isEmpty():
            return
        symbol_and_anchor = F.explode(F.array("symbol", F.lit(ANCHOR_SYMBOL))).alias(
            "symbol"
        )
        symbols_df = materialize(late_keys_df.select(symbol_and_anchor).distinct())
        tails_df = self.tails.read()
        history_df = whole_history(workspace, symbols_df).filter(behind_watermark)
        recomputed_df = materialize(
            incremental.extend_series(tails_df.filter("false"), materialize(history_df))
        )

        unscored_keys_df = filter_new_rows(
            late_keys_df, workspace.scans.read(), BAR_KEY
        )
        new_flags_df = unscored_keys_df.withColumn("is_new", F.lit(True))
        flagged_df = materialize(
            recomputed_df.drop("is_new").join(new_flags_df, list(BAR_KEY), "left")
        )
        record_scan(
            workspace, self._decide(flagged_df), self.params, f"{batch.tag}-late"
        )
        unaffected_tails_df = anti_join(tails_df, symbols_df, ["symbol"])
        self.tails.replace(
            unaffected_tails_df.unionByName(incremental.get_series_tails(recomputed_df))
        )

    def _decide(self, series_df: DataFrame) -> DataFrame:
        live_bars_df = default_missing_volume_ratio(
            series_df.filter(f"is_new AND seq = {LIVE_SEQ}")
        )
        timeline_df = anchor.build_anchor_timeline(series_df)
        joined_df = asof_join(
            live_bars_df, timeline_df, SERIES_ORDER, anchor.TIMELINE_ORDER
        )
        features_df = anchor.forward_fill_anchor_features(
            joined_df, whole_history(self.workspace)
        )
        return signals_from_features(
            features_df, self.workspace.models.read(), self.params
        )


class MarketLoop(CycleBars):
    """The live entry point. Each micro-batch stores quotes, publishes news alerts and runs a scan.

    Models are retrained every ``recipe.retrain_every`` batches and once more after the last tick.
    Other batches update features incrementally without reprocessing the history. Each scan is
    logged with the timestamp of the latest live bar, or ``started_at`` if there is none yet.
    """

    name = "market-loop"

    def __init__(
        self,
        workspace: Workspace,
        params: DataFrame,
        recipe: Recipe = DEFAULT_RECIPE,
        started_at: datetime = BATCH_AS_OF,
    ):
        super().__init__(workspace)
        self.params = params
        self.recipe = recipe
        self.started_at = started_at

    def process(self, batch: Batch) -> None:
        super().process(batch)
        self._announce_news()
        as_of = self._last_bar_time(_get_latest_timestamp(batch.rows) or datetime.min)
        if batch.number % self.recipe.retrain_every == 0:
            with keeping_earlier_models():
                self._retrain_and_scan(batch.tag, as_of)
                return
        # Use the stored bars, since a cycle's latest quote may have arrived in an earlier batch.
        stored_bars_df = self.workspace.live_bars.read_partitions_of(batch.rows)
        bars_df = as_history(
            stored_bars_df.join(batch.rows, list(BAR_KEY), "left_semi")
        )
        features_df = update_current_features(self.workspace, bars_df, batch)
        signals_df = signals_from_features(
            features_df, self.workspace.models.read(), self.params
        )
        record_scan(self.workspace, signals_df, self.params, batch.tag, as_of)

    def finish(self) -> None:
        last_batch_tag = self.workspace.live_bars.last_tag() or self.name
        if self.workspace.models.last_tag() != last_batch_tag:
            self._announce_news()
            self._retrain_and_scan(f"{last_batch_tag}-final", self._last_bar_time())

    def _last_bar_time(self, lower_bound: datetime = datetime.min) -> datetime:
        recent_bars_df = self.workspace.live_bars.read_from(
            "day", lower_bound.date().isoformat()
        )
        return _get_latest_timestamp(recent_bars_df) or self.started_at

    def _announce_news(self) -> None:
        # The outbox tag stores the news table's commit offset, so only unpublished commits are read.
        prefix = f"{self.name}-news-"
        tag = self.workspace.outbox.last_tag(prefix)
        commit_offset = int(tag.removeprefix(prefix)) if tag else 0
        news_changes = self.workspace.news.changes(commit_offset)
        if news_changes.n_commits > commit_offset:
            announce_news(
                self.workspace,
                news_changes.rows,
                tag=f"{prefix}{news_changes.n_commits}",
            )

    def _retrain_and_scan(self, tag: str, as_of: datetime) -> None:
        history_df = whole_history(self.workspace)
        train_and_scan(self.workspace, history_df, self.params, as_of, self.recipe, tag)


def _get_latest_timestamp(df: DataFrame) -> datetime | None:
    return df.agg(F.max("ts")).first()[0]
