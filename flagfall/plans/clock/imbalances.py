"""Clock anomalies (halved starts, unexpected gains) and the effect of a time lead on results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.games import TIME_FORFEIT, side_sign
from flagfall.functions.movetext import ply_texts
from flagfall.functions.numeric import classify, lag_array
from flagfall.functions.plies import clock_text, eval_pawns, to_seconds
from flagfall.functions.ratings import expected_score
from flagfall.operators.frames import filter_without_pushdown
from flagfall.operators.games import (
    filter_analysed_games,
    filter_finished_games,
    filter_plausibly_rated_games,
    player_appearances,
    filter_timed_games,
    with_time_control,
)
from flagfall.operators.plies import with_ply_arrays
from flagfall.operators.sides import own
from flagfall.sources.tables import load_games

TIME_SHARE_BIN_EDGES = (0, 35, 45, 55, 65)


def _is_clock_halved(first_clock: Column) -> Column:
    return (F.col("base") > 0) & (first_clock <= F.ceil(F.col("base") / 2))


def _sides_at_move(games: DataFrame, move: int) -> DataFrame:
    """Return each side of finished, timed, rated games with both clocks and the eval after `move`."""
    side = F.col("side_index")
    games = with_time_control(
        filter_timed_games(filter_finished_games(filter_plausibly_rated_games(games)))
    )
    clocks = F.transform(F.transform("both_plies", clock_text), to_seconds)
    parsed = games.withColumn(
        "both_plies", F.slice(ply_texts(F.col("moves")), 2 * move - 1, 2)
    ).withColumns(
        {"clocks": F.array_compact(clocks), "pawns": eval_pawns(F.get("both_plies", 1))}
    )
    return player_appearances(
        filter_without_pushdown(parsed, F.array_size("clocks") == 2)
    ).withColumns(
        {
            "own_clock": F.get("clocks", side),
            "other_clock": F.get("clocks", 1 - side),
            "expected": expected_score(
                side_sign(side) * (F.col("whiteelo") - F.col("blackelo"))
            ),
        }
    )


def _outcome_aggregates() -> list[Column]:
    lost_on_time = (F.col("score") == 0) & (F.col("termination") == TIME_FORFEIT)
    return [
        F.count("*").alias("n_sides"),
        F.avg("score").alias("avg_score"),
        F.avg("expected").alias("expected_score"),
        F.count_if(lost_on_time).alias("n_lost_on_time"),
    ]


def halved_clock_outcomes(games: DataFrame) -> DataFrame:
    """Compare actual and Elo-expected scores by who started with at most half the base time."""
    return (
        _sides_at_move(games, 1)
        .groupBy(
            "speed",
            _is_clock_halved(F.col("own_clock")).alias("halved"),
            _is_clock_halved(F.col("other_clock")).alias("opponent_halved"),
        )
        .agg(*_outcome_aggregates())
    )


def time_lead_value(games: DataFrame, move: int = 20, margin: float = 1.0) -> DataFrame:
    """Aggregate results by standing and a side's percentage of the total time left after `move`.

    `standing` is `better` or `worse` when at least `margin` pawns ahead or behind, else `level`.
    """
    clock = F.col("own_clock").cast("long")
    lead = side_sign(F.col("side_index")) * F.col("pawns")
    time_share_pct = F.try_divide(100 * clock, clock + F.col("other_clock"))
    standing = (
        F.when(lead >= margin, "better")
        .when(lead <= -margin, "worse")
        .otherwise("level")
    )
    time_share_bin = classify(
        time_share_pct, TIME_SHARE_BIN_EDGES[1:], TIME_SHARE_BIN_EDGES
    )
    sides = _sides_at_move(filter_analysed_games(games), move)
    return (
        filter_without_pushdown(sides, lead.isNotNull() & time_share_pct.isNotNull())
        .groupBy(
            "speed", standing.alias("standing"), time_share_bin.alias("time_share_from")
        )
        .agg(*_outcome_aggregates())
    )


def clock_anomaly_audit(games: DataFrame, tolerance_seconds: int = 1) -> DataFrame:
    """Find sides of timed games whose clocks distort thinking times and time-trouble thresholds.

    A clock is anomalous if it starts at half the base time or less, or ever increases by more than
    the increment plus `tolerance_seconds`, which allows for clocks truncated to whole seconds.
    """

    def compute_excess_gain(prev_clock: Column, clock: Column) -> Column:
        return clock.cast("long") - prev_clock - F.col("increment")

    clocks = F.col("own_clocks")
    sides = (
        player_appearances(
            with_ply_arrays(with_time_control(filter_timed_games(games)))
        )
        .withColumn("own_clocks", own("clocks"))
        .withColumns(
            {
                "starts_halved": _is_clock_halved(F.get(clocks, 0)).eqNullSafe(True),
                "gains": F.filter(
                    F.zip_with(lag_array(clocks), clocks, compute_excess_gain),
                    lambda x: x > tolerance_seconds,
                ),
            }
        )
    )
    return filter_without_pushdown(
        sides, F.col("starts_halved") | (F.array_size("gains") > 0)
    ).select(
        "site",
        "archive_month",
        "side",
        "starts_halved",
        F.array_size("gains").alias("n_gains"),
        F.array_max("gains").alias("largest_gain"),
    )


def run_halved_clock_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how starting with half the time affects scores relative to the Elo expectation."""
    return halved_clock_outcomes(load_games(spark, data_dir))


def run_time_lead_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how a time lead after move 20 affects results in better, level and worse positions."""
    return time_lead_value(load_games(spark, data_dir))


def run_clock_anomaly_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sides whose clock starts halved or gains more than the increment."""
    return clock_anomaly_audit(load_games(spark, data_dir))
