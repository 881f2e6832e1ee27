"""Length and material statistics for the game stages assigned by a stage rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.boards import count_pieces
from flagfall.functions.numeric import indexes_where
from flagfall.functions.plies import is_capture, is_king_move
from flagfall.functions.stages import STAGES, STANDARD_STAGES, StageRule, stage_at
from flagfall.operators.aggregates import group_share, histogram_percentiles
from flagfall.operators.frames import ensure_parallelism
from flagfall.operators.games import with_time_control, with_year
from flagfall.operators.plies import with_ply_arrays
from flagfall.operators.replay import explode_boards, with_boards
from flagfall.sources.tables import load_games


def stage_lengths(games: DataFrame, rule: StageRule = STANDARD_STAGES) -> DataFrame:
    """Count games reaching and ending in each stage, with its mean start index and median length.

    A game's stages are derived from two boundary indexes, so its plies are never exploded.
    """
    n_plies = F.col("n_plies")
    start = F.col("first_index")
    stop = F.col("stop_index")
    boundaries = (
        F.lit(0),
        F.least("middle_from", "end_from", n_plies),
        F.least("end_from", n_plies),
    )
    stage_ranges = [
        F.struct(
            F.lit(name).alias("game_stage"),
            low.alias("first_index"),
            high.alias("stop_index"),
        )
        for name, low, high in zip(STAGES, boundaries, (*boundaries[1:], n_plies))
    ]
    group_cols = ("year", "speed", "game_stage")
    histogram = (
        with_ply_arrays(with_time_control(with_year(games)), rule)
        .select("year", "speed", n_plies, F.inline(F.array(stage_ranges)))
        .filter(stop > start)
        .groupBy(*group_cols, (stop - start).alias("length"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(stop == n_plies).alias("n_ended"),
            F.sum(start).alias("first_index_sum"),
        )
    )
    return histogram_percentiles(
        histogram,
        group_cols,
        "length",
        "n",
        {"median_plies": 50},
        F.sum("n").alias("n_games"),
        F.sum("n_ended").alias("n_ended"),
        (F.sum("first_index_sum") / F.sum("n")).alias("avg_first_index"),
    )


def stage_vs_material(games: DataFrame, rule: StageRule = STANDARD_STAGES) -> DataFrame:
    """Count moves by stage and the number of knights, bishops, rooks and queens left after them.

    Games are replayed from their move lists, so games without comments are included.
    """
    moves, board = F.col("move_list"), F.col("board")
    games = (
        with_boards(games)
        .withColumn("captures", indexes_where(moves, lambda move, _: is_capture(move)))
        .withColumn(
            "king_moves", indexes_where(moves, lambda move, _: is_king_move(move))
        )
        .withColumn("middle_from", rule.middle_from(F.col("captures")))
        .withColumn("end_from", rule.end_from(F.col("king_moves")))
    )
    stage = stage_at(F.col("move_index"), F.col("middle_from"), F.col("end_from"))
    return (
        explode_boards(games)
        .groupBy(
            stage.alias("game_stage"), count_pieces(board, "nbrq").alias("n_pieces")
        )
        .agg(
            F.count("*").alias("n_moves"),
            F.avg(count_pieces(board, "p")).alias("avg_pawns"),
        )
        .select(
            "game_stage",
            "n_pieces",
            "n_moves",
            group_share("n_moves", "game_stage").alias("stage_share"),
            "avg_pawns",
        )
    )


def run_stage_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's mean start, median length and counts of games reaching or ending in it."""
    return stage_lengths(load_games(spark, data_dir))


def run_stage_vs_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the piece count distribution and mean pawn counts for each stage."""
    return stage_vs_material(ensure_parallelism(load_games(spark, data_dir)))
