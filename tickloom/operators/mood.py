"""Aggregate news sentiment over time and join it to signals and prices."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.labels import LABEL_COUNTS, label_counts
from tickloom.functions.times import hour_start
from tickloom.operators.asof import asof_join
from tickloom.operators.blocks import IS_OWN_ROW_COL, Blocks
from tickloom.operators.dashboard import NEWS_FEED_LIMIT, STORAGE_ORDER
from tickloom.operators.signals import LOG_ORDER
from tickloom.settings import ANCHOR_SYMBOL
from tickloom.sources.scratch import materialize

WINDOW_HOURS = 24
REACTION_HORIZON = timedelta(hours=3)

_COUNT_COLUMNS = ("n_articles", *LABEL_COUNTS)


def aggregate_hourly_sentiment(news: DataFrame) -> DataFrame:
    """Count sentiment labels per publication hour. On a stream, this keeps one state row per hour."""
    with_event_time = news.withColumn("time", F.coalesce("published_at", "created_at"))
    return with_event_time.groupBy(hour_start("time").alias("hour")).agg(
        *label_counts()
    )


def aggregate_sliding_sentiment(
    hourly_counts: DataFrame, window_hours: int = WINDOW_HOURS
) -> DataFrame:
    """Sum :func:`aggregate_hourly_sentiment` into windows of ``window_hours`` that slide hourly."""
    window_starts_sql = (
        f"sequence(hour - INTERVAL {window_hours - 1} HOURS, hour, INTERVAL 1 HOUR)"
    )
    return sum_window_counts(
        hourly_counts.selectExpr(
            f"explode({window_starts_sql}) AS window_start", *_COUNT_COLUMNS
        )
    )


def sum_window_counts(window_counts: DataFrame) -> DataFrame:
    """Sum the label counts per ``window_start``."""
    return window_counts.groupBy("window_start").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )


def join_signal_news_context(
    signal_log: DataFrame, news: DataFrame, limit: int = NEWS_FEED_LIMIT
) -> DataFrame:
    """Join each signal to the label counts of the latest ``limit`` articles stored as of its time."""
    blocks = Blocks.plan(news, [], STORAGE_ORDER, before=limit - 1)
    trailing_window = blocks.window.rowsBetween(1 - limit, 0)
    count_exprs = {
        name: F.count_if(F.col("sentiment") == label)
        for name, label in LABEL_COUNTS.items()
    }
    count_exprs["n_articles"] = F.count("*")
    rolling_counts = (
        blocks.overlapping(news)
        .withColumns(
            {name: expr.over(trailing_window) for name, expr in count_exprs.items()}
        )
        .filter(IS_OWN_ROW_COL)
        .selectExpr(
            "created_at AS stored_at", "news_id AS newest_news_id", *_COUNT_COLUMNS
        )
    )
    signals = signal_log.select("symbol", *LOG_ORDER)
    joined = asof_join(
        signals, materialize(rolling_counts), LOG_ORDER, ("stored_at", "newest_news_id")
    )
    return joined.select(
        "signal_id", "symbol", "newest_news_id", *_COUNT_COLUMNS
    ).fillna(0, _COUNT_COLUMNS)


def compute_price_reaction(
    news: DataFrame,
    bars: DataFrame,
    symbol: str = ANCHOR_SYMBOL,
    horizon: timedelta = REACTION_HORIZON,
) -> DataFrame:
    """Compute a symbol's price as of each article's publication, and its return over ``horizon``."""
    closes = bars.filter(F.col("symbol") == symbol).select("ts", "seq", "close_price")
    lookup_times = F.array("published_at", F.col("published_at") + horizon)
    probes = news.filter("published_at IS NOT NULL").select(
        "news_id", "sentiment", F.posexplode(lookup_times).alias("step", "moment")
    )
    with_prices = asof_join(
        probes, materialize(closes), ("moment", "news_id"), ("ts", "seq")
    )
    price_pairs = with_prices.groupBy("news_id", "sentiment").agg(
        F.expr("min_by(close_price, step) AS price_before"),
        F.expr("max_by(close_price, step) AS price_after"),
        F.expr("min(seq) != max(seq) AS new_bar"),
    )
    reaction = F.expr("IF(new_bar, try_divide(price_after, price_before) - 1, NULL)")
    return price_pairs.withColumn("reaction", reaction).drop("new_bar")
