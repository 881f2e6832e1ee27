"""Cluster players by clock usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.time_controls import base_seconds, in_time_trouble
from flagfall.operators.aggregates import rate
from flagfall.operators.games import normalize_player_names, with_time_control
from flagfall.operators.plies import build_ply_facts, with_mover
from flagfall.sources.scratch import materialize
from flagfall.sources.tables import load_games


def build_clock_features(
    games: DataFrame, min_base: int = 60, min_plies: int = 100
) -> DataFrame:
    """Compute each player's share of quick moves, long thinks and moves made in time trouble.

    A quick move takes at most 1/200 of the game's typical duration, and a long think at least 1/20.
    Games with a base time under `min_base` seconds are excluded because whole-second clocks are
    too coarse for them.
    """
    time_spent = F.col("time_spent")
    games = games.filter(base_seconds(F.col("timecontrol")) >= min_base)
    return (
        with_mover(
            build_ply_facts(
                normalize_player_names(with_time_control(games)), add_increment=True
            )
        )
        .filter((time_spent >= 0) & F.col("player").isNotNull())
        .groupBy("player")
        .agg(
            F.count("*").alias("n_plies"),
            rate(time_spent * 200 <= F.col("duration")).alias("quick_share"),
            rate(time_spent * 20 >= F.col("duration")).alias("long_share"),
            rate(in_time_trouble(F.col("clock_seconds"), F.col("base"))).alias(
                "trouble_share"
            ),
        )
        .filter(F.col("n_plies") >= min_plies)
        .drop("n_plies")
    )


def cluster_clock_styles(
    games: DataFrame, n_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add a `style_id` to `build_clock_features` by running k-means on its three unscaled shares."""
    clock_features = materialize(build_clock_features(games))
    if clock_features.isEmpty():
        return clock_features.withColumn("style_id", F.lit(None).cast("int"))
    vectors = clock_features.withColumn(
        "features", array_to_vector(F.array(*clock_features.drop("player").columns))
    )
    # The default block solver fails when there are fewer distinct points than clusters.
    estimator = KMeans(
        k=n_clusters,
        seed=seed,
        maxIter=100,
        tol=1e-5,
        solver="row",
        predictionCol="style_id",
    )
    return estimator.fit(vectors).transform(vectors).drop("features")


def run_clock_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each player with enough plies to one of four clock usage clusters."""
    return cluster_clock_styles(load_games(spark, data_dir))
