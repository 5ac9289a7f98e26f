"""Named queries that generate, store, display and evaluate signals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs import signals as jobs
from tickloom.jobs.workspace import Workspace
from tickloom.operators import alerts, dashboard, evaluation, signals, trades
from tickloom.operators.bars import clean_bars
from tickloom.operators.indicators import plan_series_blocks
from tickloom.operators.params import with_validated_params
from tickloom.sources.database import Database
from tickloom.sources.inputs import read_input


def _read_signal_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "signal_log")


def _read_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "model_scores")


def _read_symbol_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "symbol_params")


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_bars = read_input(spark, data_dir, "price_bars")
    blocks = plan_series_blocks(raw_bars, prepare=clean_bars)
    scores = _read_model_scores(spark, data_dir)
    params = _read_symbol_params(spark, data_dir)
    return evaluation.join_scores_with_labels(
        scores, clean_bars(raw_bars), params, blocks
    )


def attach_symbol_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each score with its symbol's parameters and flag the first missing required one."""
    scores = _read_model_scores(spark, data_dir).select("score_id", "symbol")
    scores_with_params = with_validated_params(
        scores, _read_symbol_params(spark, data_dir)
    )
    return scores_with_params.selectExpr("score_id", "* EXCEPT (score_id)")


def signal_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LONG or wait decision for each score, with take-profit and stop-loss levels."""
    scores = _read_model_scores(spark, data_dir)
    params = _read_symbol_params(spark, data_dir)
    jobs.report_missing_risk_levels(scores, params)
    decisions = signals.with_signal_decision(scores, params)
    return decisions.select(
        "score_id", "symbol", "ts", "price", *signals.DECISION_COLUMNS
    )


def append_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each score's decision to the signal log with a new ID and return the log."""
    workspace = Workspace.fresh(spark, "append-signals")
    jobs.seed_signal_log(workspace, _read_signal_log(spark, data_dir))
    jobs.log_scores(
        workspace,
        _read_model_scores(spark, data_dir),
        _read_symbol_params(spark, data_dir),
    )
    signal_log = workspace.signal_log.read()
    return signal_log.selectExpr(
        "signal_id", "score_id", "* EXCEPT (signal_id, score_id)"
    )


def update_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each symbol's latest signal from its latest score and return the updated log."""
    workspace = Workspace.fresh(spark, "update-signals")
    jobs.seed_signal_log(workspace, _read_signal_log(spark, data_dir))
    updates = jobs.refresh_signals(
        workspace,
        _read_model_scores(spark, data_dir),
        _read_symbol_params(spark, data_dir),
    )
    update_flags = updates.select("signal_id", F.lit(True).alias("updated"))
    signal_log = workspace.signal_log.read().drop("score_id")
    return signal_log.join(update_flags, "signal_id", "left").fillna(False, ["updated"])


def latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest signal for each symbol."""
    latest = signals.latest_signals(_read_signal_log(spark, data_dir))
    return latest.selectExpr("symbol", "* EXCEPT (symbol)")


def signal_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's market panel."""
    return dashboard.build_signal_board(_read_signal_log(spark, data_dir))


def active_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active and idle signals by symbol and day."""
    return signals.aggregate_daily_activity(_read_signal_log(spark, data_dir))


def signal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a trade alert for each LONG signal."""
    return alerts.signal_alerts(
        _read_signal_log(spark, data_dir), _read_symbol_params(spark, data_dir)
    ).drop("symbol")


def alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue an alert for each LONG signal and news title that has not been sent yet."""
    return jobs.queue_alerts(
        Workspace.fresh(spark, "outbox"),
        _read_signal_log(spark, data_dir),
        read_input(spark, data_dir, "market_news"),
        _read_symbol_params(spark, data_dir),
        read_input(spark, data_dir, "sent_alerts"),
    )


def scan_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Write the signal log and news to a relational database, then read both back.

    If ``database`` is omitted, an embedded database is created, which only works in local mode.
    """
    database = database or Database.embedded(
        spark, Workspace.fresh(spark, "database").root
    )
    database.write(_read_signal_log(spark, data_dir), "signal_log")
    database.write(read_input(spark, data_dir, "market_news"), "market_news")
    stored_signals = database.read(spark, "signal_log", "signal_id").selectExpr(
        "'signal' AS kind",
        "signal_id AS ref_id",
        "symbol AS subject",
        "status AS verdict",
        "price",
        "STRING(NULL) AS description",
        "created_at",
    )
    stored_news = database.read(spark, "market_news", "news_id").selectExpr(
        "'news'",
        "news_id",
        "title",
        "sentiment",
        "DOUBLE(NULL)",
        "description",
        "created_at",
    )
    return stored_signals.union(stored_news)


def confirmed_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged signal with the majority vote of its symbol's last three signals."""
    signal_log = _read_signal_log(spark, data_dir).select(
        "signal_id", "symbol", "created_at", "status"
    )
    return signals.with_confirmed_status(signal_log)


def signal_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the log, collapsing a signal repeated across scans into a single episode."""
    return signals.sessionize_signals(_read_signal_log(spark, data_dir))


def signal_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged signals that violate the decision rule or the current risk parameters."""
    return signals.audit_signal_log(
        _read_signal_log(spark, data_dir), _read_symbol_params(spark, data_dir)
    )


def signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each LONG signal hit its take-profit or its stop-loss first."""
    bars = clean_bars(read_input(spark, data_dir, "price_bars"))
    return trades.compute_signal_outcomes(_read_signal_log(spark, data_dir), bars)


def signal_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate LONG signal performance by symbol and month."""
    return trades.aggregate_monthly_performance(signal_outcomes(spark, data_dir))


def sequential_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate trades and equity with at most one open position per symbol."""
    return trades.simulate_sequential_trades(signal_outcomes(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group historical scores into ten bins and return each bin's observed large-move rate."""
    return evaluation.calibration(_load_labelled_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the signals and true positives at each candidate confidence threshold."""
    return evaluation.sweep_thresholds(_load_labelled_scores(spark, data_dir))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well historical scores ranked and predicted large moves."""
    return evaluation.compute_score_metrics(_load_labelled_scores(spark, data_dir))
