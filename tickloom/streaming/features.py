"""Streaming jobs that update features and retrain models from raw bars."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tickloom.jobs.history import whole_history
from tickloom.jobs.market import DEFAULT_RECIPE, Recipe, train
from tickloom.jobs.workspace import Workspace
from tickloom.operators.bars import parse_bars, filter_valid_bars, with_origin
from tickloom.operators.features import with_latest_anchor_features
from tickloom.operators.frames import anti_join
from tickloom.operators.incremental import extend_series, get_series_tails, rewind_tails
from tickloom.operators.indicators import default_missing_volume_ratio
from tickloom.reporting import log
from tickloom.sources.scratch import materialize
from tickloom.streaming.base import Batch, StreamJob

# Retain more bars than the feature lookback requires, so most late bars fall within the tail.
TAIL_BARS = 256


def update_current_features(
    workspace: Workspace, bars_df: DataFrame, batch: Batch
) -> DataFrame:
    """Return each symbol's latest features after the batch has added ``bars_df`` to the history.

    Each series is updated incrementally from its stored tail. It is recomputed from the full
    history only if a late bar predates the tail or the previous batch committed no tails. Bars
    that another job adds to the history are not reflected until such a recomputation.
    """
    tails_table = workspace.series_tails(batch.stream)
    tails_df = tails_table.committed(batch.tag)
    if tails_df is None:
        if tails_table.last_tag() == batch.previous_tag:
            series_df = _advance_from_tails(workspace, tails_table.read(), bars_df)
        else:
            series_df = extend_series(
                tails_table.read().filter("false"), whole_history(workspace), TAIL_BARS
            )
        tails_df = tails_table.replace(
            get_series_tails(series_df, TAIL_BARS), batch.tag
        )
    latest_bars_df = default_missing_volume_ratio(get_series_tails(tails_df, 1))
    return with_latest_anchor_features(latest_bars_df, whole_history(workspace))


def _advance_from_tails(
    workspace: Workspace, tails_df: DataFrame, bars_df: DataFrame
) -> DataFrame:
    rewind_result = rewind_tails(tails_df, bars_df)
    recompute_symbols_df = materialize(rewind_result.exhausted)
    tails_df, bars_df = (
        anti_join(df, recompute_symbols_df, ["symbol"]) for df in rewind_result[:2]
    )
    history_df = whole_history(workspace, recompute_symbols_df).select(*bars_df.columns)
    return extend_series(
        materialize(tails_df), materialize(bars_df.union(history_df)), TAIL_BARS
    )


@contextmanager
def keeping_earlier_models() -> Iterator[None]:
    """Log and suppress retraining errors so the stream continues with the previous models.

    Training is retried at the next scheduled retraining or when the stream finishes.
    """
    try:
        yield
    except Exception:
        log.exception("Retraining failed. The earlier models stay in use.")


class _BarStream(StreamJob):
    def transform(self, source_df: DataFrame) -> DataFrame:
        return parse_bars(source_df)

    def _store(self, batch: Batch) -> DataFrame:
        bars_df = with_origin(filter_valid_bars(batch.rows), "stored")
        return self.workspace.history.append(
            bars_df, batch.tag, one_pass=self.reads_batch_once
        )


class CurrentFeatures(_BarStream):
    """Append raw bars to ``history`` and update ``current_features``. Bars may be out of order."""

    name = "current-features"
    # The history commit materializes the batch, and all downstream steps read from that commit.
    reads_batch_once = True

    def process(self, batch: Batch) -> None:
        features_df = update_current_features(self.workspace, self._store(batch), batch)
        self.workspace.current_features.replace(features_df, batch.tag)


class Retraining(_BarStream):
    """Append raw bars to ``history`` and retrain ``models`` at the recipe's batch interval."""

    name = "retraining"

    def __init__(
        self, workspace: Workspace, params: DataFrame, recipe: Recipe = DEFAULT_RECIPE
    ):
        super().__init__(workspace)
        self.params, self.recipe = params, recipe

    def process(self, batch: Batch) -> None:
        symbols_table = self.workspace.symbols
        batch_symbols_df = batch.rows.select("symbol").distinct()
        symbols_table.append(
            anti_join(batch_symbols_df, symbols_table.read(), ["symbol"]), batch.tag
        )
        self._store(batch)
        if batch.number % self.recipe.retrain_every == 0:
            with keeping_earlier_models():
                self._retrain(batch.tag)

    def finish(self) -> None:
        self._retrain(self.workspace.history.last_tag())

    def _retrain(self, tag: str | None) -> None:
        workspace = self.workspace
        symbols_df = workspace.symbols.read()
        train(
            workspace,
            workspace.history.read(),
            self.params,
            symbols_df,
            self.recipe,
            tag,
        )
