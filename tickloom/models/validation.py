"""Out-of-sample model evaluation and hyperparameter selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.models.boosting import fit_candidates, fit_forests
from tickloom.models.scoring import score
from tickloom.models.training import (
    DEFAULT_TREE_SETTINGS,
    compute_class_balance,
    stratified_split,
    train_models,
    get_trainable_groups,
)
from tickloom.models.trees import TreeSettings
from tickloom.operators.blocks import with_row_number
from tickloom.operators.indicators import MOVE_HORIZON_BARS, SERIES_ORDER
from tickloom.operators.signals import with_signal_decision
from tickloom.operators.trades import compute_signal_outcomes
from tickloom.settings import FEATURES
from tickloom.sources.scratch import materialize

NUM_FOLDS = 4

CANDIDATE_SETTINGS = (
    DEFAULT_TREE_SETTINGS,
    TreeSettings(depth=2),
    TreeSettings(n_trees=60, depth=3, learning_rate=0.05, min_leaf_weight=10.0),
    TreeSettings(n_trees=60, depth=6, learning_rate=0.05),
)
# Lower bound on probabilities, to keep the log loss finite.
_MIN_PROBABILITY = 1e-15


def compute_holdout_scores(
    training: DataFrame, settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Return all rows of trainable symbols with ``held_out``, and ``p`` from a train-split model."""
    split_df = materialize(stratified_split(training))
    return score(split_df, materialize(train_models(split_df, settings))).filter(
        "p IS NOT NULL"
    )


def assign_time_folds(training: DataFrame, n_folds: int = NUM_FOLDS) -> DataFrame:
    """Split each symbol's rows into ``n_folds`` chronological folds, numbered from 0.

    ``n_past`` is the number of training rows available for the row's fold: those of earlier folds,
    excluding the last few, whose look-ahead labels would leak data from the fold.
    """
    row_counts = materialize(
        training.groupBy("symbol").agg(F.count("*").alias("n_rows"))
    )
    numbered_df = with_row_number(training, ["symbol"], SERIES_ORDER, "row_no").join(
        row_counts, "symbol"
    )
    folds_df = numbered_df.withColumn(
        "fold", F.expr(f"INT({n_folds} * (row_no - 1) DIV n_rows)")
    )
    return materialize(folds_df.withColumn("n_past", F.expr(_train_size_sql(n_folds))))


def _train_size_sql(n_folds: int) -> str:
    return f"greatest((fold * n_rows + {n_folds - 1}) DIV {n_folds} - {MOVE_HORIZON_BARS}, 0)"


def _expand_training_folds(
    folds_df: DataFrame, first_fold: int, n_folds: int
) -> DataFrame:
    """Replicate each row for every fold, from ``first_fold`` on, whose training set includes it."""
    exploded_df = folds_df.withColumn(
        "fold", F.expr(f"explode(sequence({first_fold}, {n_folds - 1}))")
    )
    return exploded_df.filter(f"row_no <= {_train_size_sql(n_folds)}")


def compute_walk_forward_scores(
    training: DataFrame,
    n_folds: int = NUM_FOLDS,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Score each fold but the first with a model fit on earlier rows; ``p`` is null without one."""
    keys = ["symbol", "fold"]
    folds_df = assign_time_folds(training, n_folds)
    train_df = _expand_training_folds(folds_df, 1, n_folds)
    models = materialize(
        fit_forests(train_df, get_trainable_groups(train_df, keys), keys, settings)
    )
    return score(folds_df.filter("fold > 0"), models, keys).withColumn(
        "has_model", F.isnotnull("p")
    )


def run_backtest(scores: DataFrame, bars: DataFrame, params: DataFrame) -> DataFrame:
    """Return the outcome of each LONG signal implied by :func:`compute_walk_forward_scores`.

    A signal is entered at the close of its bar and evaluated on the subsequent bars.
    """
    scored_df = scores.filter("has_model").selectExpr(
        "seq AS signal_id", "symbol", "ts AS created_at", "close_price AS price", "p"
    )
    return compute_signal_outcomes(
        materialize(with_signal_decision(scored_df, params)), bars
    )


def compare_settings(
    training: DataFrame,
    candidates: Sequence[TreeSettings] = CANDIDATE_SETTINGS,
    n_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Fit every candidate on each symbol's earlier folds and validate it on the last fold.

    ``validation_loss`` is the class-weighted mean log loss; ``is_best`` flags a symbol's lowest.
    A symbol that is trainable overall but not on its earlier folds alone has null losses and falls
    back to the first candidate.
    """
    keys = ["symbol", "candidate"]
    candidate_col = F.expr(f"explode(sequence(0, {len(candidates) - 1})) AS candidate")
    folds_df = assign_time_folds(training, n_folds)
    train_df = _expand_training_folds(folds_df, n_folds - 1, n_folds)
    candidate_groups = get_trainable_groups(train_df).select("*", candidate_col)
    models = materialize(
        fit_candidates(train_df, candidate_groups, ["symbol"], candidates)
    )
    validation_df = folds_df.filter(f"fold = {n_folds - 1}").select(
        "symbol", "seq", "label", *FEATURES
    )
    scored_df = score(validation_df.join(candidate_groups, "symbol"), models, keys)

    weight = "IF(label = 1, pos_weight, 1D)"
    log_loss = f"-ln(greatest(IF(label = 1, p, 1 - p), {_MIN_PROBABILITY}))"
    losses = scored_df.groupBy(*keys, "n_train").agg(
        F.expr("count(*) AS n_validation"),
        F.expr(f"sum({weight} * {log_loss}) / sum({weight}) AS validation_loss"),
    )
    comparison = (
        get_trainable_groups(folds_df)
        .select("symbol", candidate_col)
        .join(losses, keys, "left")
    )
    setting_columns = {
        name: F.lit([getattr(candidate, name) for candidate in candidates])[
            F.col("candidate")
        ]
        for name in ("n_trees", "depth", "learning_rate", "min_leaf_weight")
    }
    rank_window = Window.partitionBy("symbol").orderBy("validation_loss", "candidate")
    return comparison.withColumns(setting_columns).withColumn(
        "is_best", F.row_number().over(rank_window) == 1
    )


def train_with_best_settings(
    training: DataFrame,
    comparison: DataFrame,
    candidates: Sequence[TreeSettings] = CANDIDATE_SETTINGS,
) -> DataFrame:
    """Fit each trainable symbol on all its rows with its best candidate, defaulting to the first."""
    keys = ["symbol", "candidate"]
    best_candidates = comparison.filter("is_best").select(*keys)
    symbol_stats = materialize(
        compute_class_balance(training)
        .join(best_candidates, "symbol", "left")
        .fillna(0, ["candidate"])
        .selectExpr("*", "IF(outcome = 'trained', n_rows, NULL) AS n_train")
    )
    forests = fit_candidates(
        training, symbol_stats.filter("outcome = 'trained'"), ["symbol"], candidates
    )
    return symbol_stats.join(forests, keys, "left").drop("candidate")
