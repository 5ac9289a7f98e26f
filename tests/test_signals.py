"""Test signal decisions, the signal log, the alert outbox and trades."""

import random

from pytest import approx

from tests.support import column, create_df, at_hour, to_records
from tickloom.operators import signals, trades
from tickloom.operators.chains import traverse_chains

SYMBOL_PARAMS = [("BTC", "BTC-USD", 0.01, 0.51, 0.03, 0.012)]
BARS_SCHEMA = (
    "seq BIGINT, symbol STRING, ts TIMESTAMP_NTZ, high_price DOUBLE, low_price DOUBLE"
)


def test_signal_decision_uses_unrounded_score(spark):
    probabilities = [
        ("BTC", 0.51),
        ("BTC", 0.50999),
        ("ETH", 0.51),
        ("ETH", 0.52),
        ("BTC", None),
    ]
    rows = [
        (n, symbol, at_hour(0), 100.0, p) for n, (symbol, p) in enumerate(probabilities)
    ]
    params_df = create_df(spark, SYMBOL_PARAMS, "symbol_params")
    decisions_df = signals.with_signal_decision(
        create_df(spark, rows, "model_scores"), params_df
    )
    assert list(
        map(
            tuple,
            decisions_df.orderBy("score_id")
            .select(*signals.DECISION_COLUMNS)
            .collect(),
        )
    ) == [
        (51.0, "LONG", approx(103), approx(98.8)),
        (51.0, "Wait & See", None, None),
        (51.0, "Wait & See", None, None),
        (52.0, "LONG", None, None),
        (0.0, "Wait & See", None, None),
    ]


def test_stop_loss_takes_precedence_when_bar_hits_both_exit_levels(spark):
    signal_rows = [
        (n, "BTC", 100.0, 60.0, "LONG", 110.0, 95.0, at_hour(n)) for n in range(3)
    ]
    high_low_pairs = [(120, 99), (110, 95), (110, 96)]
    bar_rows = [
        (n, "BTC", at_hour(n), high, low)
        for n, (high, low) in enumerate(high_low_pairs)
    ]
    bars_df = create_df(spark, bar_rows, BARS_SCHEMA).selectExpr(
        "*", "100D AS close_price"
    )
    outcomes_df = trades.compute_signal_outcomes(
        create_df(spark, signal_rows, "signal_log"), bars_df
    ).orderBy("signal_id")
    assert [
        (row.outcome, row.exit_ts, row.trade_return) for row in outcomes_df.collect()
    ] == [
        ("stop_loss", at_hour(1), approx(-0.05)),
        ("take_profit", at_hour(2), approx(0.1)),
        ("open", None, None),
    ]


def test_chain_traversal_crosses_and_skips_segments(spark, tiny_limits):
    rng = random.Random(5)
    step_sizes_by_key = {"every row": [1], "mixed": [1, 1, 2, 3, 25], "one row": [999]}
    successors = {
        (key, position): (
            target if (target := position + rng.choice(step_sizes)) <= 230 else None
        )
        for key, step_sizes in step_sizes_by_key.items()
        for position in range(1, 231)
    }
    expected = []
    for key in step_sizes_by_key:
        position = 1
        while position:
            expected.append((key, position))
            position = successors[key, position]
    rows = [(*node, successor) for node, successor in successors.items()]
    pointers_df = create_df(
        spark, rows, "key STRING, position BIGINT, successor BIGINT"
    )
    visited_df = traverse_chains(pointers_df, "key")
    assert (
        sorted((row["key"], row["position"]) for row in to_records(visited_df))
        == expected
    )
