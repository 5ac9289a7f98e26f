"""Per-symbol L2-regularised logistic regression, used as an interpretable baseline.

Each Newton iteration is one aggregation over all symbols, so the job count is independent of the
symbol count, and a series of any length is reduced to one row of 66 sums for the solver.
"""

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.models.training import get_trainable_groups
from tickloom.settings import FEATURES
from tickloom.sources.scratch import materialize

TERMS = (*FEATURES, "intercept")
# Weight of the sum of squared coefficients added to the mean loss; the intercept is not penalised.
L2_PENALTY = 0.005

# A fit converges once its step is below this; the remaining error is roughly the step squared.
_TOLERANCE = 1e-6
_L2_PENALTY_VECTOR = np.append(np.full(len(FEATURES), L2_PENALTY), 0.0)
# Solver state: the best coefficients so far, their objective, and the coefficients to try next.
_FIT_STATE_SCHEMA = "symbol STRING, best ARRAY<DOUBLE>, objective DOUBLE, trial ARRAY<DOUBLE>, moving BOOLEAN"


def fit_logistic_baseline(training: DataFrame) -> DataFrame:
    """Fit a class-weighted model per trainable symbol and return each ``term``'s ``coefficient``.

    Features are standardised within each symbol, so the coefficients are comparable.
    """
    group_stats = materialize(
        get_trainable_groups(training).join(_compute_scaling_stats(training), "symbol")
    )
    scaled_df = materialize(_standardise_features(training, group_stats))
    zeros = F.lit([0.0] * len(TERMS))
    fit_state = group_stats.select("symbol").withColumns(
        {
            "best": zeros,
            "objective": F.lit(math.inf),
            "trial": zeros,
            "moving": F.lit(True),
        }
    )
    while not (unconverged := fit_state.where("moving")).isEmpty():
        updated = (
            _compute_loss_derivatives(scaled_df, unconverged)
            .join(unconverged, "symbol")
            .mapInPandas(_take_newton_step, _FIT_STATE_SCHEMA)
        )
        fit_state = materialize(fit_state.where("NOT moving").unionByName(updated))
    coefficient_map = f"map_from_arrays(array{TERMS}, trial)"
    return fit_state.selectExpr(
        "symbol", f"explode({coefficient_map}) AS (term, coefficient)"
    )


def _compute_scaling_stats(training: DataFrame) -> DataFrame:
    mean_exprs = [f"avg({f}) AS {f}_centre" for f in FEATURES]
    stddev_exprs = [
        f"IF(min({f}) < max({f}), stddev_pop({f}), 0) AS {f}_deviation"
        for f in FEATURES
    ]
    return training.groupBy("symbol").agg(*map(F.expr, mean_exprs + stddev_exprs))


def _standardise_features(training: DataFrame, group_stats: DataFrame) -> DataFrame:
    return training.join(group_stats, "symbol").selectExpr(
        "symbol",
        *[
            f"coalesce(try_divide({f} - {f}_centre, {f}_deviation), 0D) AS {f}"
            for f in FEATURES
        ],
        "1D AS intercept",
        "label",
        "IF(label = 1, pos_weight, 1D) AS weight",
    )


def _compute_loss_derivatives(scaled_df: DataFrame, fit_state: DataFrame) -> DataFrame:
    """Compute each symbol's loss, gradient and upper-triangular Hessian at ``trial``."""

    def weighted_mean_sql(value: str) -> str:
        return f"sum(weight * {value}) / sum(weight)"

    margin = " + ".join(f"trial[{index}] * {term}" for index, term in enumerate(TERMS))
    scored_df = scaled_df.join(
        fit_state.select("symbol", "trial"), "symbol"
    ).withColumn("margin", F.expr(margin))
    scored_df = scored_df.withColumn("p", F.expr("1 / (1 + exp(-margin))"))
    loss = weighted_mean_sql(
        "(greatest(margin, 0) + log1p(exp(-abs(margin))) - label * margin)"
    )
    gradient_exprs = [weighted_mean_sql(f"(p - label) * {term}") for term in TERMS]
    term_pairs = combinations_with_replacement(TERMS, 2)
    hessian_exprs = [
        weighted_mean_sql(f"p * (1 - p) * {a} * {b}") for a, b in term_pairs
    ]
    return scored_df.groupBy("symbol").agg(
        F.expr(f"{loss} AS loss"),
        F.expr(f"array({', '.join(gradient_exprs)}) AS slopes"),
        F.expr(f"array({', '.join(hessian_exprs)}) AS curvatures"),
    )


def _take_newton_step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Take a Newton step where the trial lowered the objective; otherwise backtrack by half."""
    row_idx, col_idx = np.triu_indices(len(TERMS))
    for batch in filter(len, batches):
        best = np.stack(batch["best"])
        trial = np.stack(batch["trial"])
        best_objective = batch["objective"].to_numpy()
        trial_objective = batch["loss"].to_numpy() + trial**2 @ _L2_PENALTY_VECTOR
        accepted = trial_objective <= best_objective + _TOLERANCE**2
        hessian = np.empty((len(batch), len(TERMS), len(TERMS)))
        hessian[:, row_idx, col_idx] = hessian[:, col_idx, row_idx] = np.stack(
            batch["curvatures"]
        )
        hessian += np.diag(2 * _L2_PENALTY_VECTOR)
        gradient = np.stack(batch["slopes"]) + 2 * _L2_PENALTY_VECTOR * trial

        step = (trial - best) / 2
        step[accepted] = -np.linalg.solve(
            hessian[accepted], gradient[accepted, :, None]
        )[:, :, 0]
        best[accepted] = trial[accepted]
        yield batch[["symbol"]].assign(
            best=list(best),
            objective=np.where(accepted, trial_objective, best_objective),
            trial=list(best + step),
            moving=np.abs(step).max(axis=1) >= _TOLERANCE,
        )
