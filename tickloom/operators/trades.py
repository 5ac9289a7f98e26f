"""Compute trade outcomes and performance for logged LONG signals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.cells import finite_or_null
from tickloom.functions.times import hours_between, month_start
from tickloom.operators.asof import asof_join
from tickloom.operators.blocks import Blocks, with_row_number
from tickloom.operators.chains import traverse_chains
from tickloom.operators.first_touch import find_first_touch
from tickloom.operators.running import running_max, running_product, running_sum
from tickloom.operators.signals import LOG_ORDER, latest_signals
from tickloom.settings import LONG
from tickloom.sources.scratch import materialize

_TRADE_COLUMNS = (
    "signal_id",
    "symbol",
    "created_at",
    "price",
    "take_profit",
    "stop_loss",
)


def compute_signal_outcomes(log: DataFrame, bars: DataFrame) -> DataFrame:
    """Classify each LONG signal independently as ``take_profit``, ``stop_loss`` or ``open``.

    A bar does not record whether its high or its low came first, so one that reaches both levels
    counts as a loss.
    """
    is_tradable = F.col("status") == LONG
    for name in ("price", "take_profit", "stop_loss"):
        is_tradable &= finite_or_null(name) > 0
    first_touches = find_first_touch(
        log.filter(is_tradable).select(*_TRADE_COLUMNS), bars
    )
    return first_touches.selectExpr(
        "signal_id",
        "symbol",
        "created_at",
        """CASE WHEN exit_ts IS NULL THEN 'open'
                WHEN exit_low <= stop_loss THEN 'stop_loss'
                ELSE 'take_profit' END AS outcome""",
        "exit_ts",
        """CASE WHEN exit_low <= stop_loss THEN stop_loss
                WHEN exit_ts IS NOT NULL THEN take_profit END / price - 1 AS trade_return""",
    )


def aggregate_monthly_performance(outcomes: DataFrame) -> DataFrame:
    """Aggregate wins, losses, returns and holding time by symbol and signal month."""
    enriched = outcomes.withColumns(
        {
            "month_start": month_start("created_at"),
            "hours": hours_between("created_at", "exit_ts"),
        }
    )
    is_win = "outcome = 'take_profit'"
    is_loss = "outcome = 'stop_loss'"
    metrics = (
        f"count_if({is_win}) AS n_wins",
        f"count_if({is_loss}) AS n_losses",
        "count_if(outcome = 'open') AS n_open",
        f"try_divide(count_if({is_win}), count(exit_ts)) AS win_rate",
        "avg(hours) AS mean_hours",
        f"sum(IF({is_win}, trade_return, 0D)) AS gross_gain",
        f"sum(IF({is_loss}, trade_return, 0D)) AS gross_loss",
    )
    return enriched.groupBy("symbol", "month_start").agg(*map(F.expr, metrics))


def simulate_sequential_trades(outcomes: DataFrame) -> DataFrame:
    """Simulate trading with at most one open position per symbol and compounded equity.

    The next trade is the first signal at or after the previous exit. Signals raised while a
    position is open are skipped.
    """
    numbered = materialize(
        with_row_number(materialize(outcomes), ["symbol"], LOG_ORDER, "position")
    )
    with_successors = asof_join(
        numbered,
        numbered.selectExpr("symbol", "created_at AS next_at", "position AS successor"),
        ("exit_ts", "signal_id"),
        ("next_at", "successor"),
        by=["symbol"],
        direction="forward",
    )
    trades = materialize(
        traverse_chains(materialize(with_successors), "symbol")
    ).selectExpr("*", "1 AS one", "1 + coalesce(trade_return, 0D) AS growth")
    blocks = Blocks.plan(trades, ["symbol"], ["position"])
    equity_curve = blocks.accumulate(
        blocks.assign(trades),
        trade_no=running_sum("one"),
        equity=running_product("growth"),
    )
    return blocks.accumulate(equity_curve, peak=running_max("equity")).selectExpr(
        "symbol",
        "trade_no",
        "signal_id",
        "outcome",
        "exit_ts",
        "equity",
        "greatest(peak, 1D) AS peak_equity",
    )


def get_active_signals(log: DataFrame) -> DataFrame:
    """Return each symbol's latest signal if it is LONG and has both exit levels."""
    has_levels = (
        finite_or_null("take_profit").isNotNull()
        & finite_or_null("stop_loss").isNotNull()
    )
    return (
        latest_signals(log)
        .filter((F.col("status") == LONG) & has_levels)
        .select(*_TRADE_COLUMNS)
    )


def find_first_exit_ticks(
    quotes: DataFrame, active_signals: DataFrame, previous_exits: DataFrame
) -> DataFrame:
    """Find the first tick after each active signal that reaches one of its exit levels, if any.

    ``previous_exits`` is an earlier result of :func:`with_exits`; a late-arriving tick may replace
    one of its exits.
    """
    joined = quotes.join(active_signals.drop("price"), "symbol")
    exit_ticks = joined.filter(
        "ts > created_at AND (price <= stop_loss OR price >= take_profit)"
    )
    outcome_expr = "IF(price <= stop_loss, 'stop_loss', 'take_profit') AS outcome"
    new_exits = exit_ticks.selectExpr(
        "symbol", "signal_id", "ts", "tick_id", "price", outcome_expr
    )
    closed = previous_exits.filter("outcome != 'open'")
    existing_exits = closed.select(
        "symbol", "signal_id", "exit_ts", "tick_id", "exit_price", "outcome"
    )
    first_exit = F.expr("min(struct(ts, tick_id, price, outcome)) AS exit")
    return (
        new_exits.union(existing_exits).groupBy("symbol", "signal_id").agg(first_exit)
    )


def with_exits(active_signals: DataFrame, exits: DataFrame) -> DataFrame:
    """Join active signals to exits from :func:`find_first_exit_ticks`, defaulting to ``open``."""
    return active_signals.join(exits, ["symbol", "signal_id"], "left").selectExpr(
        "symbol",
        "signal_id",
        "coalesce(exit.outcome, 'open') AS outcome",
        "exit.tick_id",
        "exit.ts AS exit_ts",
        "exit.price AS exit_price",
    )
