"""Move quality under time pressure. Accuracy here is always from the mover's perspective."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.numeric import classify, count_where, indexes_where, lag_array
from flagfall.functions.plies import is_blunder
from flagfall.operators.aggregates import rate
from flagfall.operators.games import (
    filter_analysed_games,
    player_appearances,
    filter_timed_games,
)
from flagfall.operators.plies import build_rated_ply_facts, with_ply_arrays
from flagfall.operators.sides import own
from flagfall.sources.tables import load_games

CLOCK_BIN_EDGES = (0, 5, 10, 20, 30, 60, 120, 300)


def blunders_by_clock_left(games: DataFrame) -> DataFrame:
    """Compute blunder rate and accuracy by the mover's remaining time at the start of the turn."""
    clock = F.col("clock_before")
    return (
        build_rated_ply_facts(filter_timed_games(filter_analysed_games(games)))
        .filter(clock.isNotNull())
        .withColumn("clock_from", classify(clock, CLOCK_BIN_EDGES[1:], CLOCK_BIN_EDGES))
        .groupBy("rating_level", "speed", "clock_from")
        .agg(
            F.count("*").alias("n_moves"),
            F.count_if("is_blunder").alias("n_blunders"),
            rate("is_blunder").alias("blunder_rate"),
            F.avg("accuracy").alias("avg_accuracy"),
        )
    )


def increment_effect(games: DataFrame) -> DataFrame:
    """Compare blunder rates with and without an increment, by base time, rating level and stage.

    Only groups that have moves of both kinds are returned.
    """
    has_increment = F.col("increment") > 0
    blunder = F.col("is_blunder").cast("int")
    return (
        build_rated_ply_facts(filter_timed_games(filter_analysed_games(games)))
        .groupBy(F.col("base").alias("base_seconds"), "rating_level", "game_stage")
        .agg(
            F.count_if(~has_increment).alias("n_without"),
            F.count_if(has_increment).alias("n_with"),
            F.avg(F.when(~has_increment, blunder)).alias("rate_without"),
            F.avg(F.when(has_increment, blunder)).alias("rate_with"),
        )
        .filter((F.col("n_without") > 0) & (F.col("n_with") > 0))
        .withColumn("rate_ratio", F.try_divide("rate_with", "rate_without"))
    )


def blunder_replies(games: DataFrame, max_quick_seconds: int = 2) -> DataFrame:
    """Compute how often the reply to a blunder is also a blunder, for quick and slow replies."""
    time_spent = F.col("time_spent")
    pace = F.when(time_spent <= max_quick_seconds, "quick").when(
        time_spent > max_quick_seconds, "slow"
    )
    return (
        build_rated_ply_facts(filter_timed_games(filter_analysed_games(games)))
        .filter("follows_blunder")
        .groupBy("rating_level", "speed", pace.otherwise("unknown").alias("pace"))
        .agg(
            F.count("*").alias("n_replies"),
            F.count_if("is_blunder").alias("n_returned"),
            rate("is_blunder").alias("return_rate"),
        )
    )


def time_scrambles(
    games: DataFrame, threshold_seconds: int = 10, min_moves: int = 3
) -> DataFrame:
    """Find runs of at least `min_moves` moves by one side with under `threshold_seconds` left.

    Runs are detected with array functions within each row: they start where the clock drops below
    the threshold and stop where it recovers. A move without a clock value ends a run.
    """

    def detect_transition(prev_clock: Column, clock: Column) -> Column:
        was_low, is_low = (
            F.when(x < threshold_seconds, 1).otherwise(0) for x in (prev_clock, clock)
        )
        return is_low - was_low

    transitions = F.col("switches")
    start = F.col("start")
    length = F.col("stop") - F.col("start")
    runs = F.zip_with(
        indexes_where(transitions, lambda change, _: change > 0),
        indexes_where(transitions, lambda change, _: change < 0),
        lambda start_idx, stop_idx: F.struct(
            start_idx.alias("start"), stop_idx.alias("stop")
        ),
    )
    return (
        player_appearances(with_ply_arrays(filter_analysed_games(games)))
        .withColumn("own_clocks", own("clocks"))
        .withColumn(
            "switches",
            F.zip_with(lag_array(F.col("own_clocks")), "own_clocks", detect_transition),
        )
        .select("*", F.inline(runs))
        .filter(length >= min_moves)
        .select(
            "site",
            "side",
            (2 * start + F.col("side_index")).alias("first_index"),
            length.alias("n_moves"),
            F.array_min(F.slice("own_clocks", start + 1, length)).alias("min_clock"),
            count_where(F.slice(own("ply_texts"), start + 1, length), is_blunder).alias(
                "n_blunders"
            ),
            "score",
        )
    )


def run_blunders_by_clock_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute blunder rate and accuracy by the mover's remaining time."""
    return blunders_by_clock_left(load_games(spark, data_dir))


def run_increment_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare blunder rates with and without an increment at equal base time, level and stage."""
    return increment_effect(load_games(spark, data_dir))


def run_blunder_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the reply to a blunder is also a blunder, for quick and slow replies."""
    return blunder_replies(load_games(spark, data_dir))


def run_time_scrambles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every run of three or more moves that a side made with under ten seconds left."""
    return time_scrambles(load_games(spark, data_dir))
