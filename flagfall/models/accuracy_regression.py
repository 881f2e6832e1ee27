"""Estimate the separate effects of thinking time and remaining clock time on move accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.operators.games import filter_analysed_games, filter_timed_games
from flagfall.operators.plies import build_rated_ply_facts, filter_scored_plies
from flagfall.sources.tables import load_games

# Tolerances below which a variance or an unexplained variance fraction counts as rounding error.
_NO_VARIANCE, _COLLINEAR = 1e-24, 1e-12


def accuracy_regression(games: DataFrame) -> DataFrame:
    """Regress move accuracy on ln(1 + thinking time) and ln(1 + clock) for each rating level.

    The least-squares fit is computed from means and covariances in a single pass. It is null when
    there is no unique solution, that is, when a predictor is constant or the two are collinear.
    """
    plies = (
        filter_scored_plies(
            build_rated_ply_facts(filter_timed_games(filter_analysed_games(games)))
        )
        .filter(F.col("time_spent") >= 0)
        .select(
            "rating_level",
            F.log1p("time_spent").alias("t"),
            F.log1p("clock_before").alias("c"),
            F.col("accuracy").alias("y"),
        )
    )
    var_t, var_c, var_y = (F.var_pop(name) for name in "tcy")
    cov_tc = F.covar_pop("t", "c")
    cov_ty = F.covar_pop("t", "y")
    cov_cy = F.covar_pop("c", "y")
    determinant = var_t * var_c - cov_tc * cov_tc
    is_full_rank = (F.least(var_t, var_c) > _NO_VARIANCE) & (
        determinant > _COLLINEAR * var_t * var_c
    )
    think_coef = F.try_divide(
        cov_ty * var_c - cov_cy * cov_tc, F.when(is_full_rank, determinant)
    )
    clock_coef = F.try_divide(
        cov_cy * var_t - cov_ty * cov_tc, F.when(is_full_rank, determinant)
    )
    residual_var = var_y - think_coef * cov_ty - clock_coef * cov_cy
    return plies.groupBy("rating_level").agg(
        F.count("*").alias("n_moves"),
        (F.avg("y") - think_coef * F.avg("t") - clock_coef * F.avg("c")).alias(
            "intercept"
        ),
        think_coef.alias("think_coef"),
        clock_coef.alias("clock_coef"),
        F.when(residual_var <= _COLLINEAR * var_y, 0.0)
        .otherwise(F.sqrt(residual_var))
        .alias("rmse"),
    )


def run_accuracy_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load games and regress accuracy on thinking time and remaining time per rating level."""
    return accuracy_regression(load_games(spark, data_dir))
