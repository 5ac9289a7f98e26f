"""Compare approximate queries with exact counts and ranks."""

import math
from collections import defaultdict

from pytest import approx

from tests.support import run_reference_sql, to_records
from tickloom.plans import features, news

RANK_ERROR = 0.005


def group_values(rows, key_cols, value_col):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in key_cols)].append(row[value_col])
    return groups


def assert_within_rank_error(row, values):
    sorted_values = sorted(values)
    quantile = row["pct"] / 100
    min_rank = max(math.floor((quantile - RANK_ERROR) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + RANK_ERROR) * len(sorted_values)) + 1, len(sorted_values)
    )
    assert (
        sorted_values[min_rank - 1] - 1e-9
        <= row["estimate"]
        <= sorted_values[max_rank - 1] + 1e-9
    )


def test_feature_quantiles(spark, sample_dir):
    values = group_values(
        to_records(run_reference_sql("feature_values", sample_dir)),
        ["symbol", "feature"],
        "x",
    )
    actual = to_records(features.feature_quantiles(spark, sample_dir))
    assert len(actual) == 7 * len(values)
    for row in actual:
        assert row["n_rows"] == len(values[row["symbol"], row["feature"]])
        assert_within_rank_error(row, values[row["symbol"], row["feature"]])


def test_move_size_quantiles(spark, sample_dir):
    rows_with_move = [
        r
        for r in to_records(run_reference_sql("move_label", sample_dir))
        if r["future_move"] is not None
    ]
    moves, labels = (
        group_values(rows_with_move, ["symbol"], name)
        for name in ("future_move", "label")
    )
    actual = to_records(features.move_size_quantiles(spark, sample_dir))
    assert len(actual) == 5 * len(moves)
    for row in actual:
        key = (row["symbol"],)
        assert row["n_moves"] == len(moves[key])
        assert row["positive_share"] == approx(sum(labels[key]) / len(labels[key]))
        assert_within_rank_error(row, moves[key])


def test_distinct_titles(spark, sample_dir):
    articles = [
        row
        | {"day": row["fetched_at"].date(), "source": row["source_name"] or "unknown"}
        for row in to_records(run_reference_sql("timed_articles", sample_dir))
        if row["is_valid"]
    ]
    titles = group_values(articles, ["source", "day"], "title")
    actual = to_records(news.distinct_titles_daily(spark, sample_dir))
    assert len(actual) == len(titles)
    for row in actual:
        source, day = row["source_name"], row["poll_date"]
        cumulative_titles = {
            t
            for (s, d), day_titles in titles.items()
            if s == source and d <= day
            for t in day_titles
        }
        assert row["n_articles"] == len(titles[source, day])
        assert row["titles_day"] == approx(
            len(set(titles[source, day])), rel=0.05, abs=2
        )
        assert row["titles_so_far"] == approx(len(cumulative_titles), rel=0.05, abs=2)
