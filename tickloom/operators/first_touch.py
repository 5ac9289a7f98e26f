"""Find the first bar after each signal that reaches its stop-loss or its take-profit.

Joining every signal with all later bars of its symbol would be quadratic. Instead each series gets
a multi-level min/max index: bars are grouped into pages, those into parent pages, and so on, with
each entry storing the minimum low and maximum high of its subtree. The search ascends from the
signal's page until a later entry reaches either price, then descends into that entry. Each step is
an equi-join with a single page, and a series of a trillion bars needs five index levels.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.blocks import Blocks
from tickloom.operators.running import running_sum
from tickloom.settings import PAGE_ROWS
from tickloom.sources.scratch import materialize

# Most signals exit early, so this many entries are searched before the rest of the page.
_NEAR_SEARCH_ENTRIES = 16


def find_first_touch(signals: DataFrame, bars: DataFrame) -> DataFrame:
    """Add ``exit_ts`` and ``exit_low`` of the first touching bar after ``created_at``, or nulls.

    A null high or low falls back to the bar's close. The search has no time limit.
    """
    page_rows = PAGE_ROWS.get(signals.sparkSession)
    timeline, max_series_length = _build_indexed_timeline(signals, bars)
    leaf_entries = timeline.filter("_is_bar = 1").selectExpr(
        "symbol",
        "_bars_passed - 1 AS slot",
        "_low AS low",
        "_high AS high",
        "_time AS ts",
    )
    index_levels = [_build_pages(leaf_entries, page_rows)]
    while page_rows ** len(index_levels) < max_series_length:
        index_levels.append(
            _build_pages(index_levels[-1].withColumnRenamed("_page", "slot"), page_rows)
        )

    def start_slot_sql(level: int) -> str:
        """Return SQL for the slot at ``level`` that contains the first bar after the signal."""
        return f"_bars_passed DIV {page_rows**level}"

    search_state = timeline.filter("_is_bar = 0").selectExpr(
        *signals.columns, "_bars_passed", "NULL AS _hit", "INT(NULL) AS _level"
    )
    for level, pages in enumerate(index_levels):
        # Above the leaf level, skip the signal's own entry: it covers the page just searched.
        from_slot_sql = f"{start_slot_sql(level)} + {min(level, 1)}"
        search_state = _search_page(
            search_state,
            pages,
            level,
            "_hit IS NULL",
            start_slot_sql(level + 1),
            from_slot_sql,
        )
    for level in reversed(range(len(index_levels) - 1)):
        should_descend_sql = f"_level = {level + 1}"
        # Signals that are not descending use their own page as the join key, to avoid skew.
        page_sql = f"IF({should_descend_sql}, _hit.slot, {start_slot_sql(level + 1)})"
        search_state = _search_page(
            search_state, index_levels[level], level, should_descend_sql, page_sql, "0"
        )
    return search_state.selectExpr(
        *signals.columns, "_hit.ts AS exit_ts", "_hit.low AS exit_low"
    )


def _build_indexed_timeline(
    signals: DataFrame, bars: DataFrame
) -> tuple[DataFrame, int]:
    """Return the union of bars and signals with a running bar count, and the max series length."""
    candidate_bars = bars.filter(
        F.col("ts") > signals.agg(F.min("created_at")).scalar()
    ).selectExpr(
        "symbol",
        "ts AS _time",
        "0 AS _side",
        "seq AS _id",
        "1 AS _is_bar",
        "coalesce(low_price, close_price) AS _low",
        "coalesce(high_price, close_price) AS _high",
    )
    signal_rows = signals.selectExpr(
        "*", "created_at AS _time", "1 AS _side", "signal_id AS _id", "0 AS _is_bar"
    )
    timeline = signal_rows.unionByName(
        materialize(candidate_bars), allowMissingColumns=True
    )
    blocks = Blocks.plan(timeline, ["symbol"], ["_time", "_side", "_id"])
    indexed = blocks.accumulate(
        blocks.assign(timeline), _bars_passed=running_sum("_is_bar")
    )
    return materialize(indexed), blocks.largest_group


def _build_pages(entries: DataFrame, page_rows: int) -> DataFrame:
    grouped = entries.groupBy("symbol", F.expr(f"slot DIV {page_rows} AS _page"))
    return materialize(
        grouped.agg(
            F.expr("sort_array(collect_list(struct(slot, low, high, ts))) AS _entries"),
            F.expr("min(low) AS low"),
            F.expr("max(high) AS high"),
            F.expr("min(ts) AS ts"),
        )
    )


def _search_page(
    search_state: DataFrame,
    pages: DataFrame,
    level: int,
    filter_sql: str,
    page_sql: str,
    from_slot_sql: str,
) -> DataFrame:
    """For signals matching ``filter_sql``, find the first touching entry in page ``page_sql``."""
    page_lookup = pages.selectExpr(
        "symbol AS _symbol", "_page", "_entries", "low", "high"
    )
    join_condition = f"symbol = _symbol AND {page_sql} = _page"
    joined = search_state.join(
        page_lookup,
        F.expr(f"{join_condition} AND {filter_sql} AND {_touch_condition_sql('')}"),
        "left",
    )
    # Slots within a page are consecutive, so earlier entries can be skipped by offset.
    start_pos = f"INT(greatest({from_slot_sql} - get(_entries, 0).slot, 0)) + 1"
    slice_ranges = (
        f"{start_pos}, {_NEAR_SEARCH_ENTRIES}",
        f"{start_pos} + {_NEAR_SEARCH_ENTRIES}, array_size(_entries)",
    )
    match_exprs = (
        f"get(filter(slice(_entries, {slice_range}), e -> {_touch_condition_sql('e.')}), 0)"
        for slice_range in slice_ranges
    )
    first_match_sql = f"coalesce({', '.join(match_exprs)})"
    return joined.withColumn("_found", F.expr(first_match_sql)).selectExpr(
        *search_state.drop("_hit", "_level").columns,
        "coalesce(_found, _hit) AS _hit",
        f"IF(_found IS NULL, _level, {level}) AS _level",
    )


def _touch_condition_sql(prefix: str) -> str:
    return f"({prefix}low <= stop_loss OR {prefix}high >= take_profit)"
