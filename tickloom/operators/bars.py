"""Clean the stored price bar history and reconcile it with the provider's feed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.cells import (
    finite_or_null,
    parse_bar_time,
    parse_number,
    parse_ticker_symbol,
)
from tickloom.functions.times import hour_start, hours_between, time_literal
from tickloom.operators.blocks import Blocks
from tickloom.operators.frames import with_columns_evaluated_once, get_last_per_key
from tickloom.operators.running import running_max
from tickloom.schemas import BAR_VALUE_COLUMNS, HISTORY
from tickloom.sources.scratch import materialize

BAR_KEY = ("symbol", "ts")

# History is stale after two hours. Reload the last week if stale, or backfill four years if missing.
STALE_AFTER = "INTERVAL 2 HOURS"
RELOAD_PERIOD = "INTERVAL 7 DAYS"
FULL_PERIOD = "INTERVAL 4 YEARS"

# Relative tolerance within which two close prices are considered equal.
REVISION_TOLERANCE = 1e-9


def parse_bars(raw: DataFrame) -> DataFrame:
    """Parse the string columns of the raw history; unparseable values become null."""
    parsed_df = with_columns_evaluated_once(
        raw, ts=parse_bar_time("bar_time"), close_price=parse_number("close_price")
    )
    value_cols = [
        c if c == "close_price" else parse_number(c).alias(c) for c in BAR_VALUE_COLUMNS
    ]
    return parsed_df.select("seq", "symbol", "ts", *value_cols)


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Drop bars with a null timestamp or close. Duplicate timestamps and zero closes are kept."""
    return bars.filter("ts IS NOT NULL AND close_price IS NOT NULL")


def clean_bars(raw: DataFrame) -> DataFrame:
    """Parse the raw history and return its valid bars."""
    return filter_valid_bars(parse_bars(raw))


def materialize_clean_series(raw: DataFrame) -> DataFrame:
    """Materialize the cleaned closes and volumes so that repeated reads do not parse them again."""
    return materialize(
        clean_bars(raw).select("seq", "symbol", "ts", "close_price", "volume")
    )


def with_origin(bars: DataFrame, origin: str) -> DataFrame:
    """Tag bars with their ``origin`` and project them to the history schema."""
    return bars.withColumn("origin", F.lit(origin)).selectExpr(*HISTORY.names)


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Normalize hourly and daily feed bars to one schema, keyed by symbol. No rows are dropped."""
    return feed.select(
        "seq",
        parse_ticker_symbol("ticker").alias("symbol"),
        F.expr("coalesce(ts, CAST(bar_date AS TIMESTAMP_NTZ)) AS ts"),
        F.expr("ts IS NULL AND bar_date IS NOT NULL AS daily"),
        *[finite_or_null(name).alias(name) for name in BAR_VALUE_COLUMNS],
    )


def get_fresh_bars(feed: DataFrame) -> DataFrame:
    """Return the feed's valid hourly bars in the history schema."""
    return with_origin(
        _clean_hourly_bars(feed).withColumn("symbol", parse_ticker_symbol("ticker")),
        "feed",
    )


def _clean_hourly_bars(feed: DataFrame) -> DataFrame:
    return filter_valid_bars(
        feed.withColumns({name: finite_or_null(name) for name in BAR_VALUE_COLUMNS})
    )


def bar_precedence() -> list[Column]:
    """Return the sort keys for deduplicating bars: prefer feed bars, then the latest arrival."""
    return [F.col("origin") == "feed", F.col("seq")]


def upserted(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert bars by symbol and timestamp, resolving conflicts with :func:`bar_precedence`."""
    return get_last_per_key(
        stored_df.unionByName(updates_df), BAR_KEY, bar_precedence()
    )


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Keep the last bar to arrive for each symbol and timestamp."""
    return get_last_per_key(bars, BAR_KEY, ["seq"])


def classify_freshness(
    bars: DataFrame, params: DataFrame, as_of: datetime
) -> DataFrame:
    """Classify each configured symbol as missing, stale or current, and compute its load start time."""
    stats_df = bars.groupBy("symbol").agg(
        F.expr("count(*) AS n_bars"), F.expr("max(ts) AS last_ts")
    )
    symbols_df = params.select("symbol", "ticker", time_literal(as_of).alias("now"))
    classified_df = symbols_df.join(stats_df, "symbol", "left").selectExpr(
        "*",
        f"""CASE WHEN last_ts IS NULL THEN 'missing'
                 WHEN last_ts < now - {STALE_AFTER} THEN 'stale'
                 ELSE 'current' END AS state""",
    )
    return classified_df.selectExpr(
        "symbol",
        "ticker",
        "coalesce(n_bars, 0) AS n_bars",
        "last_ts",
        "state",
        f"""CASE state WHEN 'missing' THEN now - {FULL_PERIOD}
                       WHEN 'stale' THEN now - {RELOAD_PERIOD} END AS load_from""",
    )


def select_bars_to_sync(
    feed: DataFrame, freshness_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Select the feed bars to load for each symbol, based on :func:`classify_freshness`."""
    symbols_to_load = freshness_df.filter("load_from IS NOT NULL").select(
        "symbol", "ticker", "load_from"
    )
    available_bars = _clean_hourly_bars(feed).filter(F.col("ts") <= time_literal(as_of))
    return with_origin(
        available_bars.join(symbols_to_load, "ticker").filter("ts >= load_from"), "feed"
    )


def find_feed_revisions(bars: DataFrame, feed: DataFrame) -> DataFrame:
    """Find stored closes that differ from the provider's latest values."""

    def get_latest_closes(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(*BAR_KEY).agg(
            F.max_by("close_price", "seq").alias(output_col)
        )

    joined_df = get_latest_closes(bars, "stored_close").join(
        get_latest_closes(get_fresh_bars(feed), "feed_close"), list(BAR_KEY)
    )
    return joined_df.filter(
        f"abs(feed_close - stored_close) > {REVISION_TOLERANCE} * abs(stored_close)"
    ).selectExpr("*", "try_divide(feed_close, stored_close) - 1 AS revision")


def compact_hourly(bars: DataFrame) -> DataFrame:
    """Return one bar per symbol and hour: the hourly bar if present, else one aggregated from quotes."""
    quote_aggs = {
        "open_price": "min_by(close_price, ts)",
        "high_price": "max(close_price)",
        "low_price": "min(close_price)",
        "close_price": "max_by(close_price, ts)",
        "volume": "coalesce(sum(volume), 0D)",
    }
    value_exprs = [
        f"IF(min(ts) > hour, {quote_agg}, min_by({name}, ts)) AS {name}"
        for name, quote_agg in quote_aggs.items()
    ]
    hourly_groups = (
        deduplicate_bars(bars)
        .withColumn("hour", hour_start("ts"))
        .groupBy("symbol", "hour")
    )
    compacted_df = hourly_groups.agg(
        *map(
            F.expr,
            [*value_exprs, "count(*) AS n_bars", "min(ts) > hour AS from_quotes"],
        )
    )
    return compacted_df.withColumnRenamed("hour", "ts")


def find_history_gaps(bars: DataFrame) -> DataFrame:
    """Find the ranges of missing hours between each symbol's first and last bar."""
    # Deduplicating to one row per hour bounds each symbol's window partition by its time span.
    hours_df = bars.select("symbol", hour_start("ts").alias("gap_end")).distinct()
    previous_hour = F.lag("gap_end").over(
        Window.partitionBy("symbol").orderBy("gap_end")
    )
    return (
        hours_df.withColumn("gap_start", previous_hour + F.expr("INTERVAL 1 HOUR"))
        .filter("gap_start < gap_end")
        .select(
            "symbol",
            "gap_start",
            "gap_end",
            hours_between("gap_start", "gap_end").cast("bigint").alias("hours_missing"),
        )
    )


def compute_bar_quality(raw: DataFrame) -> DataFrame:
    """Count the data quality issues in each symbol's raw history."""
    flags_df = parse_bars(raw).selectExpr(
        "symbol",
        "seq",
        "IF(close_price IS NULL, NULL, ts) AS clean_ts",
        "ts IS NULL AS bad_time",
        "close_price IS NULL AS bad_close",
        "volume IS NULL AS no_volume",
        """open_price = close_price AND high_price = close_price AND low_price = close_price
           AND volume = 0 AS flat""",
        "high_price < low_price AS crossed",
        "close_price <= 0 AS nonpositive",
    )
    blocks = Blocks.plan(raw, ["symbol"], ["seq"])
    running_max_df = blocks.accumulate(
        blocks.assign(flags_df), newest_ts=running_max("clean_ts")
    )
    is_clean = "clean_ts IS NOT NULL"
    count_exprs = (
        "count(*) AS n_rows",
        "count_if(bad_time) AS n_bad_time",
        "count_if(bad_close) AS n_bad_close",
        "count(clean_ts) AS n_clean",
        f"count_if({is_clean} AND no_volume) AS n_no_volume",
        "count(clean_ts) - count(DISTINCT clean_ts) AS n_repeats",
        "count_if(clean_ts < newest_ts) AS n_late",
        f"count_if({is_clean} AND flat) AS n_flat",
        f"count_if({is_clean} AND crossed) AS n_crossed",
        f"count_if({is_clean} AND nonpositive) AS n_nonpositive",
    )
    return running_max_df.groupBy("symbol").agg(*map(F.expr, count_exprs))
