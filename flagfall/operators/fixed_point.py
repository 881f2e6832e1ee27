"""Fixed-point iteration for one value per row, with all vectors kept distributed."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from flagfall.functions.numeric import array_sum
from flagfall.sources.scratch import checkpoint_iteration

MAX_PASSES = 1000
ROUNDING_TOLERANCE = 1e-12
_LOSS_WINDOW = 4


class ConvergenceError(RuntimeError):
    """An iterative fit did not reach its tolerance."""


def solve_fixed_point(
    initial_df: DataFrame,
    step_fn: Callable[[DataFrame], DataFrame],
    tolerance: float,
    *,
    memory: int = 16,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Return `initial_df` with `value` updated until no row's residual exceeds `tolerance`.

    `step_fn(df)` returns its input with three more columns: the `step` to add to `value`, the
    `residual`, which is zero at the solution, and the row's contribution to a `loss` that
    decreases for any sufficiently small step.

    Plain iteration converges slowly on sparse graphs, so this uses Anderson acceleration (Anderson
    1965): each iteration starts from the combination of the last `memory` iterates that minimises
    the residual. This needs only the residuals' inner products, which are aggregated during
    checkpointing. If the combination has a higher loss than all recent iterations, it is rejected
    and the solver backtracks with successively smaller plain steps.
    """
    if initial_df.isEmpty():
        return initial_df
    state_cols = [*initial_df.columns, *_history_columns(memory)]
    metric_exprs = _convergence_metrics(memory)
    accelerated = array_sum(
        F.zip_with("_targets", "_weights", lambda target, weight: target * weight)
    )
    zeros = F.array_repeat(F.lit(0.0), memory)

    state = trial = initial_df.withColumns(
        {"_targets": zeros, "_residuals": zeros.cast("array<float>")}
    )
    gram, losses, step_size = np.empty((0, 0)), deque(maxlen=_LOSS_WINDOW), 1.0
    for iteration in range(max_passes):
        observation = Observation()
        updated = (
            step_fn(trial)
            .select(*state_cols, "loss")
            .observe(observation, *metric_exprs)
        )
        checkpoint, metrics = (
            checkpoint_iteration(updated.drop("loss"), iteration),
            observation.get,
        )
        if metrics["largest"] <= tolerance:
            return checkpoint.select(*initial_df.columns)
        if metrics["loss"] <= max(losses, default=np.inf) * (1 + ROUNDING_TOLERANCE):
            state, step_size = checkpoint, 1.0
            losses.append(metrics["loss"])
            gram = np.pad(gram, (1, 0))[:memory, :memory]
            gram[0] = gram[:, 0] = [metrics[f"with_{lag}"] for lag in range(len(gram))]
            weights = F.lit(_anderson_weights(gram).tolist())
            trial = state.withColumn("_weights", weights).withColumn(
                "value", accelerated
            )
        else:
            gram, step_size = gram[:1, :1], step_size / 2
            trial = state.withColumn(
                "value", F.col("value") + step_size * F.col("_step")
            )
    raise ConvergenceError(f"no solution within {tolerance} after {max_passes} passes")


def _history_columns(memory: int) -> list[Column]:
    """Return the per-row iteration history columns, with the newest entries first.

    Residuals only guide the search, so single precision is sufficient.
    """

    def prepend_history(history_col: str, latest: Column) -> Column:
        return F.array_prepend(F.slice(history_col, 1, memory - 1), latest).alias(
            history_col
        )

    return [
        F.col("step").alias("_step"),
        prepend_history("_targets", F.col("value") + F.col("step")),
        prepend_history("_residuals", F.col("residual").cast("float")),
    ]


def _convergence_metrics(memory: int) -> list[Column]:
    """Return aggregates for loss, max absolute residual and inner products with past residuals."""
    residuals = F.col("_residuals")
    latest = residuals[0].cast("double")
    return [
        F.sum("loss").alias("loss"),
        F.max(F.abs(latest)).alias("largest"),
        *(F.sum(latest * residuals[lag]).alias(f"with_{lag}") for lag in range(memory)),
    ]


def _anderson_weights(gram: np.ndarray) -> np.ndarray:
    """Return weights summing to 1 that minimise the combined residual norm for this Gram matrix."""
    scale = 1 / np.sqrt(gram.diagonal())
    cosines = gram * np.outer(scale, scale) + ROUNDING_TOLERANCE * np.eye(len(scale))
    weights = scale * np.linalg.solve(cosines, scale)
    return weights / weights.sum()
