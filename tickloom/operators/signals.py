"""Derive signal decisions and risk levels from model scores, and analyse the signal log.

The score is the probability of a large move in either direction; only LONG trades are generated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.cells import finite_or_null
from tickloom.functions.labels import is_active
from tickloom.operators.blocks import IS_OWN_ROW_COL, Blocks, accumulate
from tickloom.operators.frames import get_last_per_key
from tickloom.operators.params import with_params
from tickloom.operators.running import running_sum
from tickloom.settings import LONG, WAIT

LOG_ORDER = ("created_at", "signal_id")
DECISION_COLUMNS = ("probability", "status", "take_profit", "stop_loss")

# Logged probabilities are rounded to two decimals, so allow for the maximum rounding error.
PROBABILITY_TOLERANCE = 0.005
# Tolerance for logged take-profit and stop-loss levels, as a fraction of the price.
LEVEL_TOLERANCE = 1e-6
# Number of recent signals per symbol, including the current one, in the majority vote.
CONFIRMATION_WINDOW_ROWS = 3


def with_signal_decision(scores: DataFrame, params: DataFrame) -> DataFrame:
    """Add :data:`DECISION_COLUMNS` to rows with ``symbol``, ``price`` and a score ``p``.

    A row is LONG if its unrounded score meets the symbol's confidence threshold; a missing score
    is treated as 0. Take-profit and stop-loss levels are set only for LONG rows.
    """
    enriched = with_params(
        scores, params, "confidence", "tp_pct", "sl_pct"
    ).withColumns(
        {
            "_p": F.coalesce(finite_or_null("p"), F.lit(0.0)),
            "_entry": finite_or_null("price"),
        }
    )
    return enriched.selectExpr(
        *scores.columns,
        "round(100 * _p, 2) AS probability",
        f"IF(_p >= confidence, '{LONG}', '{WAIT}') AS status",
        "IF(_p >= confidence, _entry * (1 + tp_pct), NULL) AS take_profit",
        "IF(_p >= confidence, _entry * (1 - sl_pct), NULL) AS stop_loss",
    )


def latest_signals(log: DataFrame) -> DataFrame:
    """Return the latest signal per symbol. On a stream, this keeps one state row per symbol."""
    return get_last_per_key(log, ["symbol"], LOG_ORDER)


def recompute_latest_decisions(
    log: DataFrame, scores: DataFrame, params: DataFrame
) -> DataFrame:
    """Recompute each symbol's latest decision from its logged price and the latest score."""
    latest_scores = get_last_per_key(scores, ["symbol"], ["ts", "score_id"]).select(
        "symbol", "p"
    )
    return with_signal_decision(
        latest_signals(log.drop(*DECISION_COLUMNS)).join(latest_scores, "symbol"),
        params,
    )


def apply_decision_updates(log: DataFrame, updates: DataFrame) -> DataFrame:
    """Update decisions by ``signal_id``. Nulls in an update also overwrite existing values."""
    changes = updates.select("signal_id", F.struct(*DECISION_COLUMNS).alias("_new"))
    merged_cols = {
        name: F.expr(f"IF(_new IS NULL, {name}, _new.{name})")
        for name in DECISION_COLUMNS
    }
    return log.join(changes, "signal_id", "left").withColumns(merged_cols).drop("_new")


def aggregate_daily_activity(log: DataFrame) -> DataFrame:
    """Count active and idle signals per symbol and day, and average the active probabilities."""
    dated_log = log.withColumns(
        {"log_date": F.expr("CAST(created_at AS DATE)"), "active": is_active()}
    )
    return dated_log.groupBy("symbol", "log_date").agg(
        F.expr("count_if(active) AS n_active"),
        F.expr("count_if(NOT active) AS n_idle"),
        F.expr("avg(IF(active, probability, NULL)) AS mean_probability"),
    )


def with_confirmed_status(
    log: DataFrame, window_size: int = CONFIRMATION_WINDOW_ROWS
) -> DataFrame:
    """Add ``n_votes``, ``n_long`` and ``confirmed_status`` from a trailing-window majority vote.

    LONG requires a majority of the full ``window_size``, even when a symbol has fewer rows. Any
    status that is not exactly LONG counts against it.
    """
    blocks = Blocks.plan(log, ["symbol"], LOG_ORDER, before=window_size - 1)
    trailing_window = blocks.window.rowsBetween(1 - window_size, 0)
    vote_counts = {
        "n_votes": F.count("*"),
        "n_long": F.count_if(F.col("status") == LONG),
    }
    counted = blocks.overlapping(log).withColumns(
        {
            name: count.over(trailing_window).cast("int")
            for name, count in vote_counts.items()
        }
    )
    status_expr = (
        f"IF(2 * n_long > {window_size}, '{LONG}', '{WAIT}') AS confirmed_status"
    )
    return counted.filter(IS_OWN_ROW_COL).selectExpr(
        *log.columns, *vote_counts, status_expr
    )


def sessionize_signals(log: DataFrame) -> DataFrame:
    """Return one row per session of consecutive LONG signals for a symbol."""
    flagged = log.selectExpr(
        "symbol", *LOG_ORDER, "price", f"IF(status = '{LONG}', 0, 1) AS is_break"
    )
    counted = accumulate(flagged, ["symbol"], LOG_ORDER, breaks=running_sum("is_break"))
    # Gaps and islands: a run of LONGs and the row that ends it share a count of preceding breaks.
    sessions = counted.groupBy("symbol", F.expr("breaks - is_break")).agg(
        F.expr("min(struct(created_at, signal_id, price)) AS opening"),
        F.expr("max(IF(is_break = 0, created_at, NULL)) AS last_at"),
        F.expr("max(IF(is_break = 1, created_at, NULL)) AS ended_at"),
        F.expr("count_if(is_break = 0) AS n_signals"),
    )
    return sessions.filter("n_signals > 0").selectExpr(
        "opening.signal_id AS first_id",
        "symbol",
        "opening.created_at AS started_at",
        "last_at",
        "ended_at",
        "opening.price AS entry_price",
        "n_signals",
    )


def audit_signal_log(log: DataFrame, params: DataFrame) -> DataFrame:
    """Validate the log against the current settings, returning one row per rule violation."""
    is_long = f"status = '{LONG}'"
    is_wait = f"status = '{WAIT}'"
    tolerance = f"{LEVEL_TOLERANCE}D * abs(price)"
    rules = {
        "unscored": "probability IS NULL OR status IS NULL",
        "unknown_status": f"NOT ({is_long} OR {is_wait})",
        "wrong_status": f"""
            ({is_long} AND probability < 100 * confidence - {PROBABILITY_TOLERANCE}D)
            OR ({is_wait} AND probability > 100 * confidence + {PROBABILITY_TOLERANCE}D)""",
        "missing_level": f"{is_long} AND (take_profit IS NULL OR stop_loss IS NULL)",
        "wrong_level": f"""
            {is_long} AND (abs(take_profit - price * (1 + tp_pct)) > {tolerance}
                           OR abs(stop_loss - price * (1 - sl_pct)) > {tolerance})""",
        "duplicate": "previous_at = created_at",
    }
    blocks = Blocks.plan(log, ["symbol"], LOG_ORDER, before=1)
    lagged = blocks.overlapping(log).withColumn(
        "previous_at", F.lag("created_at").over(blocks.window)
    )
    finite_cols = {
        name: finite_or_null(name)
        for name in ("price", "probability", "take_profit", "stop_loss")
    }
    enriched = with_params(
        lagged.filter(IS_OWN_ROW_COL).withColumns(finite_cols),
        params,
        "confidence",
        "tp_pct",
        "sl_pct",
    )
    issue_exprs = ", ".join(
        f"IF({condition}, '{issue}', NULL)" for issue, condition in rules.items()
    )
    exploded = enriched.selectExpr(
        "signal_id", f"explode(array({issue_exprs})) AS issue", "symbol"
    )
    return exploded.filter("issue IS NOT NULL")
