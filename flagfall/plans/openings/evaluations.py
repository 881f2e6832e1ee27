"""Enrich unanalysed games with evals from analysed games that reach the same positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.movetext import is_analysed
from flagfall.operators.aggregates import histogram_percentiles
from flagfall.operators.frames import filter_without_pushdown, ensure_parallelism
from flagfall.operators.games import filter_analysed_games
from flagfall.operators.plies import with_ply_arrays
from flagfall.operators.replay import (
    POSITION_KEY,
    explode_boards,
    position_columns,
    with_boards,
)
from flagfall.operators.skew import lookup_join
from flagfall.sources.scratch import scratch_folder
from flagfall.sources.tables import load_games


def position_evals(games: DataFrame) -> DataFrame:
    """Return `n_observations` and the lower median `eval_pawns` for each evaluated position.

    Only games with one comment per move are used, since evals and moves are otherwise misaligned.
    Identical evals of a position are pre-aggregated before the shuffle, so even an opening position
    that most games reach is reduced to its few hundred distinct evals.
    """
    replayed = with_boards(
        with_ply_arrays(filter_analysed_games(games)).select("moves", "evals")
    )
    aligned = filter_without_pushdown(
        replayed, F.array_size("evals") == F.array_size("move_list")
    )
    observations = explode_boards(aligned).select(
        *position_columns(), F.get("evals", "move_index").alias("pawns")
    )
    histogram = (
        filter_without_pushdown(observations, F.isnotnull("pawns"))
        .groupBy(*POSITION_KEY, "pawns")
        .count()
    )
    total = F.sum("count").alias("n_observations")
    return histogram_percentiles(
        histogram, POSITION_KEY, "pawns", "count", {"eval_pawns": 50}, total
    )


def transfer_evals(games: DataFrame, evals: DataFrame) -> DataFrame:
    """Inner-join the valid moves of unanalysed games to the stored `evals` on position.

    Positions that are common in analysed games are also common in unanalysed ones, so
    `n_observations` identifies the hot keys to salt and the games are replayed only once.
    """
    positions = explode_boards(
        with_boards(games.filter(~is_analysed(F.col("moves"))))
    ).select("site", "archive_month", "move_index", *position_columns())
    return lookup_join(
        positions, evals, POSITION_KEY, "site", "inner", "n_observations"
    ).select(
        "site",
        "archive_month",
        "move_index",
        "n_observations",
        F.col("eval_pawns").alias("borrowed_eval"),
    )


def run_position_eval_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lookup table of evals per analysed position, and join it to unanalysed games."""
    games = ensure_parallelism(load_games(spark, data_dir))
    path = scratch_folder(spark, "position-evals")
    position_evals(games).write.parquet(path)
    return transfer_evals(games, spark.read.parquet(path))
