"""Test that only rows in split groups need a block lookup."""

from tests.support import override_limits
from tickloom.operators.blocks import BLOCK_COL, IS_OWN_ROW_COL, Blocks
from tickloom.settings import MAX_UNSPLIT_GROUP_ROWS


def test_unsplit_groups_skip_block_lookup(spark):
    symbol_expr = (
        "CASE id % 500 WHEN 0 THEN 'A' WHEN 1 THEN 'Z' WHEN 2 THEN NULL ELSE 'LONG' END"
    )
    df = spark.range(5000).selectExpr(f"{symbol_expr} AS symbol", "id")
    with override_limits(spark, {MAX_UNSPLIT_GROUP_ROWS: 100}):
        blocks_df = Blocks.plan(df, ["symbol"], ["id"], before=2, after=2).overlapping(
            df
        )
    assert blocks_df.filter("symbol = 'LONG'").select(BLOCK_COL).distinct().count() > 1
    unsplit_df = blocks_df.filter("symbol IS DISTINCT FROM 'LONG'")
    assert unsplit_df.select(BLOCK_COL, IS_OWN_ROW_COL).collect() == [(0, True)] * 30
