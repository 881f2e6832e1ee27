"""Features shared across models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.numeric import lag_array
from flagfall.functions.ratings import ELO_SCALE, STARTING_RATING, is_plausible_rating
from flagfall.functions.time_controls import TYPICAL_MOVES
from flagfall.operators.games import filter_analysed_games, with_time_control
from flagfall.operators.plies import with_ply_arrays


def strength(rating: Column) -> Column:
    """Normalize a rating to a scale around 0, returning null for missing-rating placeholders."""
    return F.when(is_plausible_rating(rating), (rating - STARTING_RATING) / ELO_SCALE)


def with_pace_features(games: DataFrame) -> DataFrame:
    """Return analysed games with time control, ply arrays and `paces` (normalized thinking times).

    A pace of 1 is 1/40 of `duration`. Unknown or negative paces are null.
    """

    def compute_pace(clock_before: Column, clock_after: Column) -> Column:
        time_spent = clock_before.cast("long") - clock_after + F.col("increment")
        return F.when(
            time_spent >= 0, F.try_divide(TYPICAL_MOVES * time_spent, F.col("duration"))
        )

    parsed_games = with_ply_arrays(with_time_control(filter_analysed_games(games)))
    return parsed_games.withColumn(
        "paces", F.zip_with(lag_array(F.col("clocks"), 2), "clocks", compute_pace)
    )
