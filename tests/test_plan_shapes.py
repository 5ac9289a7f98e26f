"""Test the physical plan properties that scalability depends on."""

import re

import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    at_hour,
    override_limits,
    session_settings,
)
from tickloom.operators.incremental import extend_series, get_series_tails
from tickloom.operators.indicators import apply_indicator_steps
from tickloom.plans.catalog import discover_queries
from tickloom.schemas import SERIES_TAILS
from tickloom.session import get_shuffle_parallelism
from tickloom.settings import TASK_MEMORY_ROWS
from tickloom.sources.scratch import materialize

QUERIES = discover_queries()


@pytest.fixture
def explained(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("sentiment_scores", 0),
        ("full_rule_sentiment", 0),
        ("relevant_news", 0),
        ("signal_decision", 0),
        ("news_feed", 0),
        ("latest_signals", 1),
        ("ema_trend", 1),
        ("training_set", 1),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    spark, sample_dir, explained, name, shuffles
):
    operators = parse_operators(explained(QUERIES[name](spark, sample_dir)))
    assert operators.count("Exchange") == shuffles
    assert not [
        op for op in operators if re.search("Python|Pandas|Arrow|Cartesian|Nested", op)
    ]


def test_anchor_filter_and_projection_are_pushed_down(spark, sample_dir, explained):
    plan = explained(QUERIES["anchor_volatility"](spark, sample_dir))
    assert re.search(r"PushedFilters: .*EqualTo\(symbol,BTC\)", plan)
    assert "struct<seq:bigint,symbol:string,bar_time:string,close_price:string>" in plan


def test_tokeniser_and_lexicon_are_not_duplicated_in_plan(spark, sample_dir, explained):
    positive_df = QUERIES["sentiment_scores"](spark, sample_dir).where(
        "sentiment = 'POSITIVE'"
    )
    plan = explained(positive_df)
    assert len(re.findall(r"regexp_extract_all\(_text#\d+, \[\^", plan)) == 1
    assert plan.count("bullish") == 1


def test_series_tails_apply_group_limit_before_shuffle(spark, explained):
    df = materialize(create_df(spark, [{"symbol": "BTC"}], SERIES_TAILS.toDDL()))
    operators = parse_operators(explained(get_series_tails(df)))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_window_partitions_of_large_table_are_not_coalesced(spark, explained):
    records = [
        {"symbol": f"S{n % 50}", "seq": n, "ts": at_hour(n), "close_price": 1.0 + n % 7}
        for n in range(2000)
    ]
    bars_df = materialize(create_df(spark, records, SERIES_TAILS.toDDL()))
    with override_limits(spark, {TASK_MEMORY_ROWS: 10}):
        extended_df = extend_series(bars_df.where("false"), bars_df)
    actual = extended_df.selectExpr("*", "spark_partition_id() AS task").toArrow()
    assert actual["task"].to_pandas().value_counts().max() < len(records) / 3
    assert parse_operators(explained(extended_df)).count("Exchange") == 1
    assert_same_rows(
        actual.drop_columns("task"), extend_series(bars_df.where("false"), bars_df)
    )


def test_window_partition_size_stays_bounded_as_table_grows(spark):
    def get_max_partition_size(n_rows: int) -> int:
        bars_df = spark.range(n_rows).selectExpr(
            "STRING(id DIV 100) symbol", "id ts", "id seq"
        )
        with override_limits(spark, {TASK_MEMORY_ROWS: 40_000}):
            partition_ids_df = apply_indicator_steps(bars_df).selectExpr(
                "spark_partition_id() AS task"
            )
        return (
            partition_ids_df.groupBy("task").count().selectExpr("max(count)").first()[0]
        )

    n_rows = 20_000 * get_shuffle_parallelism(spark)
    assert get_max_partition_size(4 * n_rows) < 1.5 * get_max_partition_size(n_rows)


def test_upsert_scans_only_affected_partitions(spark, workspace, explained):
    history = workspace.history
    history.append(
        create_df(spark, [{"symbol": "A"}, {"symbol": "B"}], history.schema.toDDL())
    )
    pruned_df = history.read_partitions_of(create_df(spark, [("A",)], "symbol STRING"))
    assert re.search(r"PartitionFilters: .*symbol", explained(pruned_df))


def test_title_lookup_scans_only_matching_bucket(spark, workspace, explained):
    news = workspace.news
    news.append(
        create_df(spark, [{"title": str(n)} for n in range(200)], news.schema.toDDL())
    )
    pruned_df = news.read_partitions_of(create_df(spark, [("7",)], "title STRING"))
    assert re.search(r"PartitionFilters: .*title_bucket", explained(pruned_df))
    assert pruned_df.count() < 20 and pruned_df.where("title = '7'").count() == 1


def test_training_set_plan_with_auto_broadcast_disabled(spark, sample_dir, explained):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        operators = parse_operators(
            explained(QUERIES["training_set"](spark, sample_dir))
        )
    assert operators.count("Exchange") <= 5
    assert not [
        op for op in operators if re.search("Python|Arrow|Cartesian|Nested", op)
    ]
