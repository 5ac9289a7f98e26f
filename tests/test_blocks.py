"""Test that splitting groups into blocks preserves window results and distributes the work."""

from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import TINY_LIMITS, column, create_df, override_limits, to_records
from tickloom.operators import blocks, running
from tickloom.operators.blocks import BLOCK_COL, IS_OWN_ROW_COL, Blocks
from tickloom.settings import MAX_UNSPLIT_GROUP_ROWS

SCHEMA = "id BIGINT, key STRING, value BIGINT"
# The most frequent key contains characters that need escaping in SQL or JSON.
HOT_KEY = 'it\'s \\ "${hot}"'
keyed_values = st.lists(
    st.tuples(
        st.sampled_from([HOT_KEY, HOT_KEY, HOT_KEY, "a", "z", None]),
        st.none() | st.integers(-9, 9),
    ),
    min_size=60,
    max_size=120,
)


def running_aggregate(values, combine):
    def step(acc, value):
        return acc if value is None else value if acc is None else combine(acc, value)

    return list(accumulate(values, step))


@given(keyed_values)
def test_running_aggregates_carry_across_block_boundaries(spark, pairs):
    df = create_df(spark, [(i, *pair) for i, pair in enumerate(pairs)], SCHEMA)
    with override_limits(spark, TINY_LIMITS):
        result_df = blocks.accumulate(
            df,
            ["key"],
            ["id"],
            total=running.running_sum("value"),
            peak=running.running_max("value"),
            earlier=running.last_known("value"),
            later=running.next_known("value"),
        )
    records = sorted(to_records(result_df), key=lambda row: row["id"])
    assert len(records) == len(pairs)
    for key in {key for key, _ in pairs}:
        group = [row for row in records if row["key"] == key]
        values = [row["value"] for row in group]
        assert [row["total"] for row in group] == running_aggregate(
            values, lambda a, b: a + b
        )
        assert [row["peak"] for row in group] == running_aggregate(values, max)
        assert [row["earlier"] for row in group] == running_aggregate(
            values, lambda _, b: b
        )
        assert [row["later"] for row in group] == running_aggregate(
            values[::-1], lambda _, b: b
        )[::-1]


@pytest.mark.parametrize("keys", [["key"], []])
def test_skewed_group_is_split_with_sufficient_overlap(spark, keys):
    # A third of the rows share the same key and time, so id is the only tiebreaker.
    df = spark.range(240_000).selectExpr(
        "id", "IF(id < 80000, 0, id DIV 100) AS key", "IF(id < 80000, 0, id) AS time"
    )
    with override_limits(spark, {MAX_UNSPLIT_GROUP_ROWS: 1000}):
        plan = Blocks.plan(df, keys, ["time", "id"], before=7, after=2)
    padded_df = plan.overlapping(df)
    block_sizes = column(padded_df.groupBy(*keys, BLOCK_COL).count(), "count")
    assert max(block_sizes) < 16_000
    assert sum(block_sizes) < 1.2 * 240_000

    windowed_df = padded_df.withColumns(
        {
            "back": F.lag("id", 7).over(plan.window),
            "ahead": F.lead("id", 2).over(plan.window),
        }
    ).filter(IS_OWN_ROW_COL)
    interior_df = windowed_df.filter("id BETWEEN 7 AND 79997")
    assert interior_df.filter("back = id - 7 AND ahead = id + 2").count() == 79_991
    assert windowed_df.count() == 240_000


def test_small_groups_are_not_split(spark):
    df = spark.range(1000).selectExpr("id", "id % 7 AS key")
    assert not Blocks.plan(df, ["key"], ["id"]).cuts


def test_new_ids_continue_from_max_existing_id(spark, tiny_limits):
    new_df = spark.range(50).selectExpr("-id * 1000000000000 AS arrival")
    existing_df = create_df(spark, [(2**40,), (7,)], "id BIGINT")
    numbered_df = blocks.with_next_ids(new_df, existing_df, "id", ["arrival"])
    assert column(numbered_df, "id", "arrival") == list(range(2**40 + 1, 2**40 + 51))
