"""Test that rolling means collect each window frame once and exactly match Spark's ``avg``."""

import re

from tickloom.operators.indicators import (
    EPSILON,
    bollinger,
    measured_volume_ratio,
    apply_indicator_steps,
    volatility_regime,
)


def moving_average_sql(col_name: str, window_size: int) -> str:
    frame = f"OVER (PARTITION BY symbol ORDER BY ts ROWS {window_size - 1} PRECEDING)"
    return (
        f"IF(count({col_name}) {frame} = {window_size}, avg({col_name}) {frame}, NULL)"
    )


def test_list_based_rolling_means_exactly_match_window_avg(spark, capsys):
    bars_df = spark.range(600).selectExpr(
        "STRING(id % 2) AS symbol",
        "id AS ts",
        "id AS seq",
        "exp(9 * sin(id)) AS close_price",
        "IF(id % 97 = 0, NULL, sqrt(id)) AS volume",
    )
    indicators_df = apply_indicator_steps(
        bars_df, measured_volume_ratio, bollinger, volatility_regime
    )
    indicators_df.explain("formatted")
    assert not re.search(r"\b(avg|count)\(", capsys.readouterr().out)
    comparison_df = indicators_df.selectExpr(
        f"mean_12 <=> {moving_average_sql('close_price', 12)}",
        f"volume_ratio <=> volume / ({moving_average_sql('volume', 12)} + {EPSILON})",
        f"vol_regime <=> bandwidth / ({moving_average_sql('bandwidth', 24)} + {EPSILON})",
        "isnull(std_12) = isnull(mean_12)",
    )
    assert comparison_df.distinct().collect() == [(True, True, True, True)]
