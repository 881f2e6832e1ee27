"""Parse time controls (`base+increment`, in seconds) and classify them into speed categories."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions.numeric import classify

NO_CLOCK = "-"
TYPICAL_MOVES = 40

_TIME_CONTROL_PATTERN = r"\A *(\d{1,7}) *\+ *(\d{1,7}) *\z"


@dataclass(frozen=True)
class SpeedScheme:
    """Speed category labels, fastest first, and their exclusive upper bounds in seconds."""

    bounds: tuple[int, ...]
    labels: tuple[str, ...]

    def speed(self, seconds: Column) -> Column:
        """Return the speed category for an estimated game duration. Null maps to the slowest."""
        return classify(seconds, self.bounds, self.labels)


# The blunder report has always used a 500-second Blitz cutoff and spelled "Ultra Bullet" with a
# space. It keeps a separate scheme so that new figures stay comparable with published ones.
STANDARD_SPEEDS = SpeedScheme(
    (30, 180, 480, 1500), ("UltraBullet", "Bullet", "Blitz", "Rapid", "Classic")
)
BLUNDER_SPEEDS = SpeedScheme(
    (30, 180, 500, 1500), ("Ultra Bullet", "Bullet", "Blitz", "Rapid", "Classic")
)


def is_timed(time_control: Column) -> Column:
    """Check whether the entire string is a valid `base+increment`. Never returns null."""
    return time_control.isNotNull() & time_control.rlike(_TIME_CONTROL_PATTERN)


def _parse_field(time_control: Column, position: int) -> Column:
    return F.substring_index(time_control, "+", position).try_cast("int")


def base_seconds(time_control: Column) -> Column:
    """Return each player's initial clock time in seconds, or null if untimed."""
    return F.when(is_timed(time_control), _parse_field(time_control, 1))


def increment_seconds(time_control: Column) -> Column:
    """Return the per-move increment in seconds, or null if untimed."""
    return F.when(is_timed(time_control), _parse_field(time_control, -1))


def parse_time_control(time_control: Column) -> Column:
    """Parse a time control into `struct<start_sec, inc_sec>`, with both fields null if untimed."""
    return F.struct(
        base_seconds(time_control).alias("start_sec"),
        increment_seconds(time_control).alias("inc_sec"),
    )


def estimated_seconds(time_control: Column) -> Column:
    """Estimate a player's total clock time in a game of typical length; null if untimed."""
    return F.when(
        is_timed(time_control),
        _parse_field(time_control, 1) + TYPICAL_MOVES * _parse_field(time_control, -1),
    )


def time_category(
    time_control: Column, scheme: SpeedScheme = STANDARD_SPEEDS
) -> Column:
    """Return the game's speed category. Untimed games map to the slowest."""
    return scheme.speed(estimated_seconds(time_control))


def in_time_trouble(clock: Column, base: Column) -> Column:
    """Check whether the remaining time is strictly less than 10% of the base time."""
    return clock.cast("long") * 10 < base
