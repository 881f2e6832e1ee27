"""Pools (connected components) of players linked by games. Ratings compare only within a pool."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.operators.components import EDGES_PER_CHUNK, connected_components
from flagfall.operators.games import filter_valid_pairings, with_time_control, with_year
from flagfall.operators.skew import lookup_join
from flagfall.sources.scratch import materialize
from flagfall.sources.tables import load_games


def rating_pools(games: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK) -> DataFrame:
    """Return each player's pool (its minimum player name) and pool size, per year and speed."""
    nodes = [
        F.concat_ws(" ", "year", "speed", side).alias(side)
        for side in ("white", "black")
    ]
    edges = filter_valid_pairings(with_time_control(with_year(games))).select(nodes)
    parts = F.split("node", " ", 3)
    members = connected_components(edges, edges_per_chunk).select(
        parts[0].cast("int").alias("year"),
        parts[1].alias("speed"),
        parts[2].alias("player"),
        "component",
    )
    pools = materialize(
        members.groupBy("component").agg(
            F.min("player").alias("pool"), F.count("*").alias("pool_size")
        )
    )
    return lookup_join(members, pools, ["component"], "player").drop("component")


def run_rating_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pools of players connected by games, per year and speed."""
    return rating_pools(load_games(spark, data_dir))
