"""Test that file listing does not launch one task per partition directory."""

from tickloom.operators.bars import with_origin
from tickloom.schemas import BAR_VALUE_COLUMNS


def test_listing_task_count_does_not_grow_with_symbol_count(spark, workspace):
    sc = spark.sparkContext
    n_symbols = 40 + 2 * sc.defaultParallelism
    null_exprs = [f"NULL AS {name}" for name in ("ts", *BAR_VALUE_COLUMNS)]
    bars_df = spark.range(n_symbols).selectExpr(
        "id AS seq", "'S' || id AS symbol", *null_exprs
    )
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        stored_df = workspace.history.append(with_origin(bars_df, "stored"))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    last_job = tracker.getJobInfo(max(tracker.getJobIdsForGroup("listing")))
    assert tracker.getStageInfo(last_job.stageIds[0]).numTasks == sc.defaultParallelism
    assert stored_df.count() == n_symbols
    assert (
        spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism", None)
        is None
    )
