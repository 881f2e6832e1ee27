"""Filter games, add time control columns and explode games into per-player rows."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions import time_controls
from flagfall.functions.games import (
    by_side,
    is_finished,
    is_known,
    player_name,
    side_name,
    start_seconds,
    white_score,
)
from flagfall.functions.movetext import EVAL_TAG
from flagfall.functions.periods import extract_year
from flagfall.functions.ratings import is_plausible_rating, rating_level
from flagfall.functions.time_controls import STANDARD_SPEEDS, SpeedScheme


def filter_analysed_games(games: DataFrame, marker: str = EVAL_TAG) -> DataFrame:
    """Keep games whose movetext contains `marker`, by default the engine evaluation tag."""
    return games.filter(F.col("moves").contains(marker))


def filter_timed_games(games: DataFrame) -> DataFrame:
    """Keep games with a parseable `base+increment` time control."""
    return games.filter(time_controls.is_timed(F.col("timecontrol")))


def drop_clockless_games(games: DataFrame) -> DataFrame:
    """Drop games whose time control is null or contains `-`. Other unparseable values are kept."""
    return games.filter(~F.col("timecontrol").contains(time_controls.NO_CLOCK))


def filter_finished_games(games: DataFrame) -> DataFrame:
    """Keep games that ended in a win or a draw."""
    return games.filter(is_finished(F.col("result")))


def filter_rated_games(games: DataFrame) -> DataFrame:
    """Keep games in which both sides have a rating."""
    return games.filter(F.col("whiteelo").isNotNull() & F.col("blackelo").isNotNull())


def filter_plausibly_rated_games(games: DataFrame) -> DataFrame:
    """Keep games in which both ratings are within the plausible range."""
    return games.filter(
        is_plausible_rating(F.col("whiteelo")) & is_plausible_rating(F.col("blackelo"))
    )


def with_year(games: DataFrame) -> DataFrame:
    """Derive `year` from `archive_month`, or keep the existing `year` if that column is absent."""
    if "archive_month" not in games.columns and "year" in games.columns:
        return games
    return games.withColumn("year", extract_year(F.col("archive_month")))


def with_time_control(
    df: DataFrame, scheme: SpeedScheme = STANDARD_SPEEDS
) -> DataFrame:
    """Add `base`, `increment` and estimated `duration` (all null if untimed), plus `speed`."""
    return df.withColumns(_time_control_columns()).withColumn(
        "speed", scheme.speed(F.col("duration"))
    )


@cache
def _time_control_columns() -> dict[str, Column]:
    time_control = F.col("timecontrol")
    return {
        "base": time_controls.base_seconds(time_control),
        "increment": time_controls.increment_seconds(time_control),
        "duration": time_controls.estimated_seconds(time_control),
    }


def player_appearances(games: DataFrame) -> DataFrame:
    """Explode each game into one row per side in a single scan, keeping the game's columns.

    Adds `side_index` (0 or 1), `side` and `rating`. If the player columns exist, also adds `player`
    and `opponent` (null if unknown). If `result` exists, also adds the side's `score`.
    """
    side = F.col("side_index")
    side_cols = {
        "side": side_name(side),
        "rating": by_side(side, F.col("whiteelo"), F.col("blackelo")),
    }
    input_cols = {name.lower() for name in games.columns}
    if {"white", "black"} <= input_cols:
        side_cols["player"] = player_name(by_side(side, F.col("white"), F.col("black")))
        side_cols["opponent"] = player_name(
            by_side(side, F.col("black"), F.col("white"))
        )
    if "result" in input_cols:
        points = white_score(F.col("result"))
        side_cols["score"] = by_side(side, points, 1 - points)
    return games.withColumn("side_index", F.explode(F.lit([0, 1]))).withColumns(
        side_cols
    )


def rated_appearances(games: DataFrame) -> DataFrame:
    """Return the `player_appearances` rows that have a rating, adding `rating_level`."""
    rated = player_appearances(games).filter(F.col("rating").isNotNull())
    return rated.withColumn("rating_level", rating_level(F.col("rating")))


def known_appearances(games: DataFrame) -> DataFrame:
    """Return the `player_appearances` rows whose player is known."""
    name = by_side(F.col("side_index"), F.col("white"), F.col("black"))
    return player_appearances(games).filter(is_known(name))


def with_valid_start_time(games: DataFrame) -> DataFrame:
    """Add `start` in epoch seconds and drop games whose date or time cannot be parsed."""
    start = start_seconds(F.col("utcdate"), F.col("utctime"))
    return games.withColumn("start", start).filter(F.col("start").isNotNull())


def normalize_player_names(games: DataFrame) -> DataFrame:
    """Lowercase `white` and `black`, replacing unknown names with null."""
    return games.withColumns(
        {name: player_name(F.col(name)) for name in ("white", "black")}
    )


def filter_valid_pairings(games: DataFrame) -> DataFrame:
    """Keep games between two distinct known players, with their names lowercased."""
    return normalize_player_names(games).filter(F.col("white") != F.col("black"))
