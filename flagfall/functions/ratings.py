"""Column functions for rating levels, rating bands and Elo expected scores."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions.numeric import classify

# Lower bounds of the second and third rating levels, and the level labels used in reports.
LEVEL_BOUNDS = (1400, 2000)
LEVEL_NAMES = ("Beginner", "Intermediate", "Expert")
LEVEL_NAMES_LOWER = ("beginner", "intermediate", "expert")
LEVEL_RANGES = ("<1400", "1400–1999", "2000+")

LOWEST_RATING, HIGHEST_RATING = 1, 4000
STARTING_RATING = 1500.0
ELO_SCALE = 400


def rating_level(
    rating: Column,
    labels: Sequence[str] = LEVEL_NAMES,
    bounds: Sequence[int] = LEVEL_BOUNDS,
) -> Column:
    """Bucket a rating into a level. Nulls map to the top level; filter them first to avoid that."""
    return classify(rating, bounds, labels)


def game_level(white_rating: Column, black_rating: Column) -> Column:
    """Return the rating level of the game's lower-rated player."""
    return rating_level(F.least(white_rating, black_rating))


def rating_band(rating: Column, width: int = 200) -> Column:
    """Truncate the rating toward zero to a multiple of `width`."""
    return (rating / width).cast("int") * width


def is_plausible_rating(rating: Column) -> Column:
    """Check whether a rating is non-null and within the valid range. Never returns null."""
    return rating.isNotNull() & rating.between(LOWEST_RATING, HIGHEST_RATING)


def expected_score(rating_diff: Column) -> Column:
    """Return the Elo expected score of a player rated `rating_diff` points above the opponent."""
    return 1 / (1 + F.pow(10.0, -rating_diff / ELO_SCALE))
