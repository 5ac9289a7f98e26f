"""Build the dashboard panels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.labels import LABEL_COUNTS, is_active, label_counts
from tickloom.functions.text import number_text
from tickloom.functions.times import format_time_of_day
from tickloom.operators.frames import get_top_n
from tickloom.operators.signals import latest_signals
from tickloom.settings import NEGATIVE, NEUTRAL, POSITIVE

STORAGE_ORDER = ("created_at", "news_id")
NEWS_FEED_LIMIT = 10
MAX_HEADLINE_LENGTH = 55

_HEADLINE_SQL = f"concat(left(title, {MAX_HEADLINE_LENGTH}), '...') AS headline"
_DISPLAY_SENTIMENT_SQL = f"IF(sentiment IN ('{POSITIVE}', '{NEGATIVE}'), sentiment, '{NEUTRAL}') AS sentiment"


def build_signal_board(signal_log: DataFrame) -> DataFrame:
    """Format each symbol's latest signal for display; exit levels are shown only if it is active."""
    active = F.col("active")
    return (
        latest_signals(signal_log)
        .withColumn("active", is_active())
        .select(
            "symbol",
            format_time_of_day("created_at").alias("sync_time"),
            number_text("$%,.4f", "price").alias("price_text"),
            active,
            F.when(active, F.col("status")).otherwise("Idle").alias("status"),
            F.when(active, F.col("probability")).alias("probability"),
            F.when(active, number_text("$%,.2f", "take_profit")).alias("tp_text"),
            F.when(active, number_text("$%,.2f", "stop_loss")).alias("sl_text"),
        )
    )


def get_latest_news(news: DataFrame, limit: int = NEWS_FEED_LIMIT) -> DataFrame:
    """Return the most recently stored articles, ranked newest first in ``feed_no``."""
    return get_top_n(news, STORAGE_ORDER, limit, "feed_no")


def news_feed(news: DataFrame, limit: int = NEWS_FEED_LIMIT) -> DataFrame:
    """Return the latest articles with truncated headlines; unknown sentiment defaults to neutral."""
    return get_latest_news(news, limit).selectExpr(
        "feed_no",
        "news_id",
        "source_name",
        _HEADLINE_SQL,
        _DISPLAY_SENTIMENT_SQL,
        "published_at",
        "description",
        "url",
    )


def count_sentiments(news: DataFrame, limit: int = NEWS_FEED_LIMIT) -> DataFrame:
    """Return a single row with the sentiment label counts of the latest articles."""
    return get_latest_news(news.select(*STORAGE_ORDER, "sentiment"), limit).agg(
        *label_counts()
    )


def panels(
    signal_board: DataFrame, news: DataFrame, limit: int = NEWS_FEED_LIMIT
) -> DataFrame:
    """Union all dashboard panels into one table. Both inputs must have an ``origin`` column.

    The ``signal`` panel has one ``item`` per symbol, ``news`` one per feed position, and ``mood``
    one per sentiment label, even with no articles. Columns that belong to other panels are null.
    """
    signal_panel = signal_board.selectExpr(
        "'signal' AS panel", "symbol AS item", "* EXCEPT (symbol)"
    )
    news_panel = get_latest_news(news, limit).selectExpr(
        "'news' AS panel",
        "STRING(feed_no) item",
        "origin",
        "created_at",
        _HEADLINE_SQL,
        _DISPLAY_SENTIMENT_SQL,
    )
    count_entries = ", ".join(
        f"'{label}', {count_col}" for count_col, label in LABEL_COUNTS.items()
    )
    sentiment_panel = count_sentiments(news, limit).selectExpr(
        "'mood' AS panel", f"explode(map({count_entries})) AS (item, n_articles)"
    )
    combined_df = signal_panel.drop("signal_id").unionByName(
        news_panel, allowMissingColumns=True
    )
    return combined_df.unionByName(sentiment_panel, allowMissingColumns=True)


def get_latest_articles_by_id(news: DataFrame, limit: int = 1) -> DataFrame:
    """Return the articles with the highest ids; null or empty sentiment defaults to neutral."""
    sentiment_sql = f"coalesce(nullif(sentiment, ''), '{NEUTRAL}') AS sentiment"
    articles_df = news.selectExpr(
        "news_id", "source_name", "title", "description", "url", sentiment_sql
    )
    return articles_df.orderBy(F.desc("news_id")).limit(limit)
