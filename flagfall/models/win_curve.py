"""Refit the evaluation-to-win-probability curve on actual game results."""

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.numeric import log_loss, logistic
from flagfall.functions.ratings import LEVEL_NAMES
from flagfall.functions.scoring import WIN_SLOPE, capped_eval
from flagfall.operators.fixed_point import ROUNDING_TOLERANCE, ConvergenceError
from flagfall.plans.quality.results import evals_with_results
from flagfall.sources.scratch import materialize
from flagfall.sources.tables import load_games


@dataclass
class _NewtonSolver:
    """Newton's method with step halving for one rating level's intercept and slope."""

    best: np.ndarray = field(default_factory=lambda: np.array([0.0, WIN_SLOPE / 2]))
    step: np.ndarray = field(default_factory=lambda: np.zeros(2))
    lowest_loss: float = np.inf

    @property
    def trial(self) -> np.ndarray:
        return self.best + self.step

    def advance(self, stats: Row) -> None:
        trial = self.trial
        loss = stats.loss + trial @ trial / 2
        if loss > self.lowest_loss * (1 + ROUNDING_TOLERANCE):
            self.step = self.step / 2
            return
        hessian = np.array([stats.curvature[:2], stats.curvature[1:]]) + np.eye(2)
        self.best, self.lowest_loss = trial, loss
        self.step = -np.linalg.solve(hessian, stats.gradient + trial)


def fit_win_curve(
    games: DataFrame, tolerance: float = 1e-6, max_passes: int = 200
) -> DataFrame:
    """Fit a ridge logistic regression of White's score on the eval for each rating level.

    The result includes the standard curve's log loss for comparison. Plies are scanned once into a
    histogram by level and eval, and each iteration aggregates it for all levels together.
    """
    x = F.col("x")
    n = F.col("n")
    score = F.col("score")
    histogram = materialize(
        evals_with_results(games)
        .groupBy("rating_level", capped_eval(F.col("eval_pawns")).alias("x"))
        .agg(F.count("*").alias("n"), F.avg("white_score").alias("score"))
    )
    solvers = {level: _NewtonSolver() for level in LEVEL_NAMES}

    def with_trial_params() -> DataFrame:
        trials = F.lit([solver.trial.tolist() for solver in solvers.values()])
        trial = F.map_from_arrays(F.lit(list(solvers)), trials)[F.col("rating_level")]
        return histogram.withColumns({"intercept": trial[0], "slope": trial[1]})

    def mean_loss(log_odds: Column) -> Column:
        return F.sum(n * log_loss(log_odds, score)) / F.sum(n)

    logit = F.col("intercept") + F.col("slope") * x
    prob = logistic(logit)
    agg_exprs = [
        F.sum(n * log_loss(logit, score)).alias("loss"),
        F.array([F.sum(n * (prob - score) * x**k) for k in range(2)]).alias("gradient"),
        F.array([F.sum(n * prob * (1 - prob) * x**k) for k in range(3)]).alias(
            "curvature"
        ),
    ]
    for _ in range(max_passes):
        for stats in (
            with_trial_params().groupBy("rating_level").agg(*agg_exprs).collect()
        ):
            solvers[stats.rating_level].advance(stats)
        if all(abs(solver.step).max() <= tolerance for solver in solvers.values()):
            break
    else:
        raise ConvergenceError(f"the win curve did not settle in {max_passes} passes")

    return (
        with_trial_params()
        .groupBy("rating_level")
        .agg(
            F.sum(n).alias("n_plies"),
            F.max("slope").alias("slope"),
            F.max("intercept").alias("intercept"),
            mean_loss(logit).alias("log_loss"),
            mean_loss(WIN_SLOPE * x).alias("standard_log_loss"),
        )
    )


def run_win_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each rating level's eval-to-win-probability curve to actual game results."""
    return fit_win_curve(load_games(spark, data_dir))
