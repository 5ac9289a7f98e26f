"""Train one classifier per symbol to predict large price moves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.models.boosting import fit_forests
from tickloom.models.trees import TreeSettings
from tickloom.operators.blocks import with_row_number
from tickloom.settings import SEED
from tickloom.sources.scratch import materialize

MIN_TRAINING_ROWS = 100
HOLDOUT_FRACTION = 0.25
DEFAULT_TREE_SETTINGS = TreeSettings()


def compute_class_balance(
    training: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Compute ``n_rows``, ``n_pos``, the training ``outcome`` and ``pos_weight`` per group."""
    counts = training.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), F.sum("label").alias("n_pos")
    )
    return counts.selectExpr(
        "*",
        f"""CASE WHEN n_rows < {MIN_TRAINING_ROWS} THEN 'too_few_rows'
                 WHEN n_pos IN (0, n_rows) THEN 'one_class'
                 ELSE 'trained' END AS outcome""",
    ).selectExpr(
        "*", "IF(outcome = 'trained', (n_rows - n_pos) / n_pos, NULL) AS pos_weight"
    )


def get_trainable_groups(
    training: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Materialize the groups with enough rows and both classes, for fitting without a holdout."""
    trainable = compute_class_balance(training, keys).filter("outcome = 'trained'")
    return materialize(trainable.selectExpr(*keys, "n_rows AS n_train", "pos_weight"))


def compute_class_weights(training: DataFrame) -> DataFrame:
    """Compute per-symbol class counts and weight, assuming :func:`force_positive_label` is applied.

    ``forced_seq`` identifies the row whose label would be forced to 1.
    """
    counts = training.groupBy("symbol").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("sum(label) AS n_pos"),
        F.expr("sum(1 - label) AS n_neg"),
        F.expr(f"count(*) >= {MIN_TRAINING_ROWS} AS trainable"),
        F.expr("max(struct(ts, seq)).seq AS last_seq"),
    )
    return counts.selectExpr(
        "* EXCEPT (last_seq)",
        "IF(trainable AND n_pos = 0, last_seq, NULL) AS forced_seq",
        "IF(trainable, n_neg / greatest(n_pos, 1), NULL) AS pos_weight",
    )


def force_positive_label(training: DataFrame) -> DataFrame:
    """Set the last row's label to 1 for each symbol with enough rows but no positive labels.

    This makes the symbol trainable at the cost of one incorrect label, so it is not the default.
    """
    forced_rows = (
        compute_class_weights(training)
        .filter("forced_seq IS NOT NULL")
        .select("symbol", "forced_seq")
    )
    joined_df = training.join(materialize(forced_rows), "symbol", "left")
    label = F.expr("IF(seq = forced_seq, 1, label)")
    return joined_df.withColumn("label", label).select(*training.columns)


def stratified_split(
    df: DataFrame,
    strata: Sequence[str] = ("symbol", "label"),
    id_column: str = "seq",
    fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Flag exactly ``fraction`` of each stratum, rounded to the nearest row, as ``held_out``.

    Rows are ranked by a hash of their id, so the split is independent of partitioning. A row is
    held out when the rounded holdout size increases at its rank, which avoids counting each stratum.
    """
    hashed_df = df.withColumn("_draw", F.xxhash64(id_column, F.lit(seed)))
    ranked_df = with_row_number(hashed_df, strata, ["_draw", id_column], "_rank")
    is_held_out = f"{_holdout_size_sql('_rank', fraction)} > {_holdout_size_sql('_rank - 1', fraction)}"
    return ranked_df.selectExpr(*df.columns, f"{is_held_out} AS held_out")


def _holdout_size_sql(n_rows: str, fraction: float = HOLDOUT_FRACTION) -> str:
    return f"floor({fraction}D * ({n_rows}) + 0.5D)"


def train_models(
    split_df: DataFrame, settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Train on a :func:`stratified_split` and return each symbol's counts and model, if any.

    If the split's input is materialized, the split itself need not be, because the counts do not
    read ``held_out``.
    """
    n_train_sql = (
        f"n_rows - {_holdout_size_sql('n_pos')} - {_holdout_size_sql('n_rows - n_pos')}"
    )
    symbol_stats = materialize(
        compute_class_balance(split_df).selectExpr(
            "*", f"IF(outcome = 'trained', {n_train_sql}, NULL) AS n_train"
        )
    )
    trainable = symbol_stats.filter("outcome = 'trained'")
    forests = fit_forests(
        split_df.filter("NOT held_out"), trainable, ["symbol"], settings
    )
    return symbol_stats.join(forests, "symbol", "left")


def add_missing_symbols(models: DataFrame, symbols: DataFrame) -> DataFrame:
    """Add the ``symbols`` that have no training rows to the output of :func:`train_models`."""
    all_symbols = symbols.select("symbol").distinct().join(models, "symbol", "full")
    return all_symbols.fillna({"n_rows": 0, "n_pos": 0, "outcome": "too_few_rows"})


def compute_feature_importance(models: DataFrame) -> DataFrame:
    """Compute and rank each feature's fraction of the total split gain in a symbol's model."""
    gains = models.filter("forest IS NOT NULL").selectExpr(
        "symbol",
        "explode(map_from_arrays(forest.features, forest.gain)) AS (feature, gain)",
    )
    symbol_window = Window.partitionBy("symbol")
    importance = F.coalesce(
        F.try_divide("gain", F.sum("gain").over(symbol_window)), F.lit(0.0)
    )
    rank = F.row_number().over(symbol_window.orderBy(F.desc("importance"), "feature"))
    return (
        gains.withColumn("importance", importance)
        .drop("gain")
        .withColumn("rank_no", rank)
    )
