"""Test the models for exact split counts, holdout quality and consistency across data sizes."""

import math
from collections import Counter
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pytest import approx
from tests.support import assert_same_rows, column, create_df, at_hour, override_limits
from tickloom.models import linear, training
from tickloom.models.news_labeller import fit_predict_sentiment
from tickloom.plans import models as queries
from tickloom.plans.news import sentiment_classifier
from tickloom.settings import FEATURES, MAX_UNSPLIT_GROUP_ROWS
from tickloom.sources.scratch import materialize

TRAINING_SCHEMA = (
    "seq BIGINT, symbol STRING, ts TIMESTAMP_NTZ, label INT, "
    + ", ".join(f"{name} DOUBLE" for name in FEATURES)
)


def make_training_rows(symbol, n_rows, seed, positive_prob=None):
    """Generate rows labelled mostly by the first feature's magnitude, with a constant last feature."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n_rows, len(FEATURES)))
    x[:, -1] = 0.1
    positive_prob = (
        np.where(np.abs(x[:, 0] + 0.3) > 1, 0.9, 0.05)
        if positive_prob is None
        else positive_prob
    )
    labels = rng.random(n_rows) < positive_prob
    return [
        (seed * 10_000 + n, symbol, at_hour(n), int(labels[n]), *x[n])
        for n in range(n_rows)
    ]


@pytest.fixture(scope="module")
def rows(spark):
    groups = [
        ("BIG", 1203, 1),
        ("SMALL", 100, 2),
        ("SHORT", 99, 3),
        ("CALM", 150, 4, 0.0),
    ]
    return materialize(
        create_df(
            spark,
            [row for group in groups for row in make_training_rows(*group)],
            TRAINING_SCHEMA,
        )
    )


def compute_auc(scores_pdf: pd.DataFrame) -> float:
    positives, negatives = (
        scores_pdf.p[scores_pdf.label == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def compute_mean_auc(scores_pdf: pd.DataFrame, group_keys) -> float:
    groups = [
        group
        for _, group in scores_pdf.groupby(group_keys)
        if group.label.nunique() == 2
    ]
    return np.average(
        [compute_auc(group) for group in groups],
        weights=[len(group) for group in groups],
    )


def spy_on_parquet_writes():
    original_write = DataFrameWriter.parquet
    return patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_write
    )


def test_stratified_split_is_exact_uniform_and_independent_of_partitioning(spark, rows):
    split = training.stratified_split(rows).toArrow()
    for _, group in split.to_pandas().groupby(["symbol", "label"]):
        assert group.held_out.sum() == math.floor(0.25 * len(group) + 0.5)
    big_symbol_pdf = split.to_pandas().query("symbol == 'BIG'").sort_values("seq")
    assert big_symbol_pdf.held_out[:600].mean() == approx(0.25, abs=0.05)
    with override_limits(spark, {MAX_UNSPLIT_GROUP_ROWS: 10}):
        assert_same_rows(training.stratified_split(rows.repartition(5)), split)


@pytest.mark.parametrize("separable", [False, True])
def test_logistic_coefficients_minimize_regularized_loss(rows, separable):
    if separable:
        heavy_tailed_cols = {name: F.pow(name, 7) for name in FEATURES[1:-1]}
        label = F.expr(f"INT(symbol != 'CALM' AND {FEATURES[0]} > 1.5)")
        rows = rows.withColumns(heavy_tailed_cols | {"label": label})
    coefficients = (
        linear.fit_logistic_baseline(rows)
        .toPandas()
        .set_index(["symbol", "term"])
        .coefficient
    )
    assert len(coefficients) == 20
    for symbol, group in (
        rows.where("symbol IN ('BIG', 'SMALL')").toPandas().groupby("symbol")
    ):
        x = group[list(FEATURES[:-1])]
        design = ((x - x.mean()) / x.std(ddof=0)).assign(vol_regime=0.0, intercept=1.0)
        beta = coefficients[symbol][design.columns]
        weights = np.where(group.label, (group.label == 0).sum() / group.label.sum(), 1)
        residuals = (
            weights * (1 / (1 + np.exp(-design @ beta)) - group.label) / weights.sum()
        )
        gradient = design.T @ residuals + 0.01 * beta.where(
            beta.index != "intercept", 0
        )
        assert gradient.abs().max() < 1e-6


def test_empty_model_store_uses_default_feature_order(workspace):
    assert workspace.models.feature_order() == list(FEATURES)


def test_holdout_auc_on_sample_data_beats_chance(spark, sample_dir):
    scores_pdf = queries.holdout_scores(spark, sample_dir).toPandas()
    assert scores_pdf.p.between(0, 1).all()
    assert compute_mean_auc(scores_pdf.query("held_out"), "symbol") > 0.56


def test_walk_forward_auc_on_sample_data_beats_chance(spark, sample_dir):
    scores_pdf = queries.walk_forward_scores(spark, sample_dir).toPandas()
    assert compute_mean_auc(scores_pdf.query("has_model"), ["symbol", "fold"]) > 0.53


def test_sentiment_classifier_beats_majority_class_baseline(spark, sample_dir):
    predictions_pdf = sentiment_classifier(spark, sample_dir).toPandas()
    for label, group in predictions_pdf.groupby("label", dropna=False):
        expected_holdout_count = (
            0 if pd.isna(label) else math.floor(0.25 * len(group) + 0.5)
        )
        assert group.held_out.sum() == expected_holdout_count
    holdout_pdf = predictions_pdf.query("held_out")
    baseline_accuracy = max(Counter(holdout_pdf.label).values()) / len(holdout_pdf)
    assert (holdout_pdf.predicted == holdout_pdf.label).mean() > baseline_accuracy + 0.1
    assert set(predictions_pdf.predicted) == {"POSITIVE", "NEGATIVE", "NEUTRAL"}


@pytest.mark.parametrize(
    ("stored", "wanted"), [("POSITIVE", "POSITIVE"), ("odd", "NEUTRAL")]
)
def test_sentiment_classifier_handles_single_class_or_no_valid_labels(
    spark, stored, wanted
):
    articles = [
        {"news_id": n, "title": "word " * n, "sentiment": stored} for n in range(4)
    ]
    predictions_df = fit_predict_sentiment(create_df(spark, articles, "market_news"))
    assert column(predictions_df, "predicted") == [wanted] * 4
