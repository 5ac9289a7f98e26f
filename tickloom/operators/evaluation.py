"""Evaluate how well historical scores predicted subsequent large price moves."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.asof import asof_join
from tickloom.operators.blocks import Blocks, accumulate
from tickloom.operators.features import with_label, drop_superseded_bars
from tickloom.operators.indicators import future_move, next_bar, apply_indicator_steps
from tickloom.operators.running import running_sum
from tickloom.sources.scratch import materialize

CALIBRATION_BUCKETS = 10


def join_scores_with_labels(
    scores: DataFrame, bars: DataFrame, params: DataFrame, blocks: Blocks | None = None
) -> DataFrame:
    """As-of join valid scores to the ``label`` of the last bar at or before them; drop null labels."""
    series_df = apply_indicator_steps(bars, next_bar, future_move, blocks=blocks)
    labels_df = with_label(drop_superseded_bars(series_df, scores), params).selectExpr(
        "symbol", "ts AS bar_ts", "seq", "IF(future_move IS NULL, NULL, label) AS label"
    )
    valid_scores = scores.filter("p BETWEEN 0 AND 1").select(
        "score_id", "symbol", "ts", "p"
    )
    sort_keys = (("ts", "score_id"), ("bar_ts", "seq"))
    joined_df = asof_join(
        valid_scores, materialize(labels_df), *sort_keys, by=["symbol"]
    )
    return joined_df.filter("label IS NOT NULL").select("symbol", "p", "label")


def calibration(
    labeled_scores: DataFrame, n_buckets: int = CALIBRATION_BUCKETS
) -> DataFrame:
    """Compute the mean score and observed rate of large moves per symbol and score bucket."""
    bucket = F.expr(f"INT(least(floor({n_buckets} * p), {n_buckets - 1})) AS bucket_no")
    return labeled_scores.groupBy("symbol", bucket).agg(
        F.count("*").alias("n_scores"),
        F.avg("p").alias("mean_p"),
        F.avg("label").alias("hit_rate"),
    )


def sweep_thresholds(labeled_scores: DataFrame) -> DataFrame:
    """Compute signal counts, precision and recall per symbol at each threshold from 1% to 99%."""
    # 100 * p can land on either side of an integer in floating point, so compare against p to correct it.
    max_threshold_met = F.expr(
        "INT(rint(100 * p)) - INT(p < rint(100 * p) / 100) AS threshold_pct"
    )
    histogram_df = labeled_scores.groupBy("symbol", max_threshold_met).agg(
        F.expr("struct(count(*) AS n, sum(label) AS hits) AS counts")
    )
    # The histogram has at most 101 rows per symbol, so collecting it into a map is safe.
    per_symbol_df = histogram_df.groupBy("symbol").agg(
        F.expr(
            "map_from_entries(collect_list(struct(threshold_pct, counts))) AS counts"
        ),
        F.expr("sum(counts.hits) AS n_moves"),
    )
    descending_window = Window.partitionBy("symbol").orderBy(F.desc("threshold_pct"))
    cumulative_counts = {
        name: F.expr(f"sum(coalesce(counts[threshold_pct].{field}, 0))").over(
            descending_window
        )
        for name, field in {"n_long": "n", "n_hits": "hits"}.items()
    }
    return (
        per_symbol_df.withColumn("threshold_pct", F.expr("explode(sequence(1, 100))"))
        .withColumns(cumulative_counts)
        .filter("threshold_pct < 100")
        .selectExpr(
            "symbol",
            "threshold_pct",
            "n_long",
            "n_hits",
            "try_divide(n_hits, n_long) AS hit_rate",
            "try_divide(n_hits, n_moves) AS recall",
        )
    )


def compute_score_metrics(labeled_scores: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC and the Brier score for each symbol.

    The AUC uses a running count of the negatives below each score, avoiding pairwise comparisons.
    """
    counts_by_score = materialize(
        labeled_scores.groupBy("symbol", "p").agg(
            F.expr("sum(label) AS positives"), F.expr("sum(1 - label) AS negatives")
        )
    )
    cumulative_df = accumulate(
        counts_by_score, ["symbol"], ["p"], negatives_so_far=running_sum("negatives")
    )
    return cumulative_df.groupBy("symbol").agg(
        F.expr("sum(positives + negatives) AS n_scores"),
        F.expr("sum(positives) AS n_pos"),
        F.expr("""try_divide(sum(positives * (negatives_so_far - negatives / 2)),
                          DOUBLE(sum(positives)) * sum(negatives)) AS auc"""),
        F.expr("""sum(positives * (1 - p) * (1 - p) + negatives * p * p)
               / sum(positives + negatives) AS brier"""),
    )
