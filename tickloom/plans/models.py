"""Queries that train, store, validate and apply the models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs import market
from tickloom.jobs.history import seed_history
from tickloom.jobs.workspace import Workspace
from tickloom.models import forecast, linear, training, validation
from tickloom.models.scoring import score
from tickloom.operators.bars import clean_bars, materialize_clean_series
from tickloom.operators.features import bar_features, get_latest_features
from tickloom.operators.features import training_set as training_set_of
from tickloom.operators.indicators import plan_series_blocks
from tickloom.operators.trades import aggregate_monthly_performance
from tickloom.plans.features import training_set
from tickloom.reporting import report_invalid_rows
from tickloom.settings import BATCH_AS_OF
from tickloom.sources.inputs import read_input
from tickloom.sources.scratch import materialize

SCAN_RESULT_COLUMNS = (
    "ts",
    "price",
    "p",
    "probability",
    "status",
    "take_profit",
    "stop_loss",
)


def _materialize_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(training_set(spark, data_dir))


def _train_and_publish_models(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_bars = read_input(spark, data_dir, "price_bars")
    params = read_input(spark, data_dir, "symbol_params")
    return market.train(
        Workspace.fresh(spark, "train"),
        materialize_clean_series(raw_bars),
        params,
        symbols=raw_bars,
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which symbols have enough training rows and compute positive-class weights."""
    return training.compute_class_weights(training_set(spark, data_dir))


def ensure_positive_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, forcing one positive label for each symbol that has none."""
    relabelled = training.force_positive_label(
        _materialize_training_set(spark, data_dir)
    )
    return relabelled.select("seq", "symbol", "ts", "label")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a reproducible random 75/25 train/test split per symbol, stratified by label."""
    labels = materialize(training_set(spark, data_dir).select("seq", "symbol", "label"))
    return training.stratified_split(labels)


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a boosted-tree classifier per symbol, and return the training summary."""
    return _train_and_publish_models(spark, data_dir).drop("model_version", "forest")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances for each symbol's model."""
    return training.compute_feature_importance(
        _train_and_publish_models(spark, data_dir)
    )


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the models, returning each symbol's score before and after the round trip."""
    features = materialize(
        bar_features(
            materialize_clean_series(read_input(spark, data_dir, "price_bars"))
        )
    )
    params = read_input(spark, data_dir, "symbol_params")
    workspace = Workspace.fresh(spark, "model-store")
    fitted_models = materialize(market.fit_models(features, params))
    workspace.models.publish(fitted_models)

    reopened_store = Workspace(spark, workspace.root).models
    original_scores = materialize(
        score(get_latest_features(features), fitted_models, into="p_saved")
    )
    scored = materialize(score(original_scores, reopened_store.read(), into="p_loaded"))
    model_states = scored.join(params.select("symbol"), "symbol", "full").select(
        "symbol",
        F.expr("IF(p_loaded IS NULL, 'Missing', 'Ready') AS state"),
        F.lit(",".join(reopened_store.feature_order())).alias("feature_order"),
        "p_saved",
        "p_loaded",
    )
    missing_symbols = model_states.filter("state = 'Missing'").select("symbol")
    report_invalid_rows(missing_symbols, "Symbols without a model", workspace.root)
    return model_states.fillna(0.0)


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each training row with its symbol's model, flagging the 25% held out for evaluation."""
    scored = validation.compute_holdout_scores(
        _materialize_training_set(spark, data_dir)
    )
    return scored.select("seq", "symbol", "label", "held_out", "p")


def walk_forward_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each later fold (25% of a symbol's history) with a model fit only on earlier data."""
    scored = validation.compute_walk_forward_scores(
        _materialize_training_set(spark, data_dir)
    )
    return scored.select("seq", "symbol", "fold", "label", "n_past", "has_model", "p")


def backtest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest and return the monthly performance of its signals."""
    bars = materialize(
        clean_bars(read_input(spark, data_dir, "price_bars")).drop("open_price")
    )
    params = read_input(spark, data_dir, "symbol_params")
    scores = validation.compute_walk_forward_scores(
        materialize(training_set_of(bars, params))
    )
    return aggregate_monthly_performance(validation.run_backtest(scores, bars, params))


def tune_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tree hyperparameters on each symbol's latest rows, then retrain and save the best."""
    training_df = _materialize_training_set(spark, data_dir)
    tuning_results = materialize(validation.compare_settings(training_df))
    best_models = validation.train_with_best_settings(training_df, tuning_results)
    Workspace.fresh(spark, "tune").models.publish(best_models)
    return tuning_results


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression per symbol; its coefficients show each feature's signed effect."""
    return linear.fit_logistic_baseline(_materialize_training_set(spark, data_dir))


def price_forecast(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Forecast each symbol's next close with a linear model and store the ranked coefficients."""
    workspace = workspace or Workspace.fresh(spark, "forecast")
    raw_bars = read_input(spark, data_dir, "price_bars")
    blocks = plan_series_blocks(raw_bars, prepare=clean_bars)
    features = materialize(
        forecast.build_forecast_features(clean_bars(raw_bars), blocks)
    )
    models = materialize(forecast.fit_forecast_models(features))
    workspace.forecast_coefficients.replace(forecast.rank_coefficients(models))
    return forecast.predict_next_close(features, models)


def scan_signals(
    spark: SparkSession, data_dir: str, as_of: datetime = BATCH_AS_OF
) -> DataFrame:
    """Generate each symbol's current signal from its saved model; log all and enqueue the LONGs."""
    series = materialize_clean_series(read_input(spark, data_dir, "price_bars"))
    params = read_input(spark, data_dir, "symbol_params")
    workspace = Workspace.fresh(spark, "scan")
    return market.train_and_scan(workspace, series, params, as_of)


def sync_train_scan(
    spark: SparkSession, data_dir: str, as_of: datetime = BATCH_AS_OF
) -> DataFrame:
    """Run the batch pipeline and return bar counts, training status and the signal per symbol."""
    workspace = Workspace.fresh(spark, "batch-run")
    seed_history(workspace, read_input(spark, data_dir, "price_bars"))
    feed = read_input(spark, data_dir, "feed_bars")
    params = read_input(spark, data_dir, "symbol_params")
    signals = market.sync_train_scan(workspace, feed, params, as_of)

    count_exprs = (
        F.expr("count(*) AS n_bars"),
        F.expr("count_if(origin = 'feed') AS n_feed"),
    )
    bar_counts = workspace.history.read().groupBy("symbol").agg(*count_exprs)
    summary = bar_counts.join(workspace.models.read(), "symbol").join(signals, "symbol")
    return summary.select(
        "symbol", "n_bars", "n_feed", "n_rows", "has_model", *SCAN_RESULT_COLUMNS
    )
