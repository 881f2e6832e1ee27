"""Column functions for game keys, players, start times and results."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE, BLACK = "White", "Black"
WHITE_WINS = "1-0"
BLACK_WINS = "0-1"
DRAW = "1/2-1/2"
TIME_FORFEIT = "Time forfeit"

_DATE_PATTERN = r"\A(?!0000)\d{4}\.\d{2}\.\d{2}\z"
_TIME_PATTERN = r"\A(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
SECONDS_PER_DAY = 86_400


def is_known(value: Column) -> Column:
    """Check that a site or name is not null, empty or the placeholder `?`."""
    return value.isNotNull() & ~value.isin("", "?")


def null_if_unknown(value: Column) -> Column:
    """Replace an empty or placeholder site or name with null."""
    return F.when(is_known(value), value)


def player_name(name: Column) -> Column:
    """Normalize an account name by lowercasing ASCII letters, or return null if it is unknown."""
    return F.translate(null_if_unknown(name), ascii_uppercase, ascii_lowercase)


def game_key(site: Column, date: Column, time: Column) -> Column:
    """Build a game's natural key. Null components and their separators are skipped."""
    return F.concat_ws("||", site, date, time)


def game_id(site: Column, date: Column, time: Column) -> Column:
    """Return the SHA-256 hash of the game's natural key as 64 hexadecimal digits."""
    return F.sha2(game_key(site, date, time), 256)


def start_seconds(date: Column, time: Column) -> Column:
    """Strictly parse a UTC `yyyy.MM.dd` and `HH:mm:ss` to epoch seconds; null if either is invalid.

    Uses epoch-day arithmetic so the result does not depend on the session time zone.
    """
    epoch_day = F.unix_date(
        F.replace(date, F.lit("."), F.lit("-")).try_cast("date")
    ).cast("long")
    hours, minutes, seconds = (
        F.substring(time, pos, 2).try_cast("int") for pos in (1, 4, 7)
    )
    return F.when(
        date.rlike(_DATE_PATTERN) & time.rlike(_TIME_PATTERN),
        epoch_day * SECONDS_PER_DAY + hours * 3600 + minutes * 60 + seconds,
    )


def utc_day(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to days since 1970-01-01."""
    return F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int")


def is_finished(result: Column) -> Column:
    """Check whether the game ended in a win or a draw. Never returns null."""
    return result.isNotNull() & result.isin(WHITE_WINS, BLACK_WINS, DRAW)


def white_score(result: Column) -> Column:
    """Return White's score (1, 0.5 or 0), or null for an unfinished game."""
    return (
        F.when(result == WHITE_WINS, 1.0)
        .when(result == BLACK_WINS, 0.0)
        .when(result == DRAW, 0.5)
    )


def by_side(
    index: Column, white: Column | str | int, black: Column | str | int
) -> Column:
    """Return `white` for an even ply or side index and `black` for an odd one."""
    return F.when(index % 2 == 0, white).otherwise(black)


def side_name(index: Column) -> Column:
    """Return `White` or `Black` for a ply or side index."""
    return by_side(index, WHITE, BLACK)


def side_sign(index: Column) -> Column:
    """Return 1 or -1 to convert a value from White's perspective to that of this ply or side."""
    return by_side(index, 1, -1)
