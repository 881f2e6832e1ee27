"""Estimate mean accuracy from a sample of games, with confidence intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.operators.games import filter_analysed_games
from flagfall.operators.plies import build_rated_ply_facts, filter_scored_plies
from flagfall.sources.tables import load_games

# The Parquet file name and row index distinguish duplicate games, however the scan is partitioned.
ROW_ID_COLUMNS = ("_metadata.file_name", "_metadata.row_index", "archive_month", "site")
_Z_95 = 1.959964
_HASH_BUCKETS = 2**32


def sampled_accuracy_estimate(
    games: DataFrame,
    fraction: float = 0.1,
    seed: int = 0,
    identity: Sequence[str] = ROW_ID_COLUMNS,
) -> DataFrame:
    """Estimate the mover's mean accuracy per rating level from a `fraction` of the games.

    Games are sampled before parsing, by a hash of the `identity` columns, so the sample is
    deterministic across reruns and task retries. The default suits games read directly from Parquet.

    Plies within a game are correlated, so the 95% confidence interval treats the mean as a ratio of
    two sums over games (a ratio estimator) rather than as a mean of independent plies.
    """
    sample = games.withColumn("draw", F.xxhash64(F.lit(seed), *identity)).filter(
        F.pmod("draw", F.lit(_HASH_BUCKETS)) < fraction * _HASH_BUCKETS
    )
    per_game = (
        filter_scored_plies(build_rated_ply_facts(filter_analysed_games(sample)))
        .groupBy("rating_level", "draw")
        .agg(F.sum("accuracy").alias("total"), F.count("*").cast("double").alias("n"))
    )
    total = F.col("total")
    n = F.col("n")
    n_games = F.count("*")
    mean = F.sum(total) / F.sum(n)
    sum_squared_residuals = (
        F.sum(total**2) - 2 * mean * F.sum(total * n) + mean**2 * F.sum(n**2)
    )
    variance = F.greatest(sum_squared_residuals, F.lit(0.0)) * F.try_divide(
        n_games, n_games - 1
    )
    margin = _Z_95 * F.sqrt((1 - fraction) * variance) / F.sum(n)
    return per_game.groupBy("rating_level").agg(
        n_games.alias("n_sampled"),
        mean.alias("est_accuracy"),
        (mean - margin).alias("ci_low"),
        (mean + margin).alias("ci_high"),
    )


def run_sampled_accuracy_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean accuracy per rating level from 10% of games, with a 95% confidence interval."""
    return sampled_accuracy_estimate(load_games(spark, data_dir))
