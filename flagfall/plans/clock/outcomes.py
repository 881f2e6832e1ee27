"""The effect of time trouble on game results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.games import (
    BLACK_WINS,
    TIME_FORFEIT,
    WHITE_WINS,
    by_side,
    side_sign,
)
from flagfall.functions.movetext import ply_texts
from flagfall.functions.plies import EVAL_PATTERN, MATE_PATTERN, eval_pawns, mate_sign
from flagfall.functions.ratings import rating_level
from flagfall.functions.time_controls import in_time_trouble
from flagfall.operators.aggregates import group_share
from flagfall.operators.frames import filter_without_pushdown
from flagfall.operators.games import (
    filter_analysed_games,
    filter_finished_games,
    rated_appearances,
    filter_timed_games,
    with_time_control,
)
from flagfall.operators.plies import with_ply_arrays
from flagfall.operators.sides import opponent_entries, own
from flagfall.sources.tables import load_games


def time_trouble_outcomes(games: DataFrame) -> DataFrame:
    """Aggregate results by whether a side, and its opponent, ever fell below 10% of the base time.

    Only finished, timed games with clock data for both sides are included.
    """
    min_clocks = {
        "in_trouble": F.array_min(own("clocks")),
        "opponent_in_trouble": F.array_min(opponent_entries("clocks")),
    }
    games = with_ply_arrays(
        with_time_control(filter_timed_games(filter_finished_games(games)))
    )
    sides = rated_appearances(games).withColumns(
        {
            name: in_time_trouble(clock, F.col("base"))
            for name, clock in min_clocks.items()
        }
    )
    has_both_clocks = (
        F.col("in_trouble").isNotNull() & F.col("opponent_in_trouble").isNotNull()
    )
    lost_on_time = (F.col("score") == 0) & (F.col("termination") == TIME_FORFEIT)
    return (
        filter_without_pushdown(sides, has_both_clocks)
        .groupBy("rating_level", "speed", *min_clocks)
        .agg(
            F.count("*").alias("n_sides"),
            F.avg("score").alias("avg_score"),
            F.count_if(lost_on_time).alias("n_lost_on_time"),
        )
    )


def time_forfeits_by_eval(games: DataFrame, margin: float = 2.0) -> DataFrame:
    """Count losses on time by the loser's standing at the last engine evaluation.

    `standing` is `winning` or `losing` when at least `margin` pawns ahead or behind or with a mate
    score, otherwise `level`. It is `unknown` if no ply has a parseable evaluation.
    """
    result = F.col("result")
    last_evaluated_ply = F.col("last_judged")
    loser = (result == WHITE_WINS).cast("int")
    rating = by_side(loser, F.col("whiteelo"), F.col("blackelo"))
    forfeits = games.filter(
        (F.col("termination") == TIME_FORFEIT)
        & result.isin(WHITE_WINS, BLACK_WINS)
        & rating.isNotNull()
    )
    score_pattern = f"{EVAL_PATTERN}|{MATE_PATTERN}"
    evaluated_plies = F.filter(
        ply_texts(F.col("moves")), lambda text: text.rlike(score_pattern)
    )
    white_lead = F.coalesce(
        eval_pawns(last_evaluated_ply), mate_sign(last_evaluated_ply) * margin
    )
    lead = F.col("lead")
    standing = (
        F.when(lead >= margin, "winning")
        .when(lead <= -margin, "losing")
        .when(lead.isNotNull(), "level")
        .otherwise("unknown")
    )
    return (
        with_time_control(filter_analysed_games(forfeits))
        .withColumn("last_judged", F.try_element_at(evaluated_plies, F.lit(-1)))
        .withColumn("lead", side_sign(loser) * white_lead)
        .groupBy(
            rating_level(rating).alias("rating_level"),
            "speed",
            standing.alias("standing"),
        )
        .agg(F.count("*").alias("n_games"))
        .withColumn("forfeit_share", group_share("n_games", "rating_level", "speed"))
    )


def run_time_trouble_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores and losses on time by which of the two sides got into time trouble."""
    return time_trouble_outcomes(load_games(spark, data_dir))


def run_time_forfeits_by_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count losses on time by whether the loser's position was winning, level or losing."""
    return time_forfeits_by_eval(load_games(spark, data_dir))
