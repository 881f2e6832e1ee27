"""Column functions that convert engine evaluations to win probability and move accuracy."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions.numeric import clamp

# Coefficients of the standard curves: log-odds of winning per pawn, and accuracy as an exponential
# function of a move's drop in win probability.
WIN_SLOPE = 0.368208
ACCURACY_SCALE = 103.1668
ACCURACY_DECAY = 0.04354
ACCURACY_OFFSET = 3.1669

DECISIVE_PAWNS = 10.0


def win_percent(pawns: Column) -> Column:
    """Convert an evaluation in pawns to White's win probability as a percentage (0..100)."""
    return 100 / (1 + F.exp(-WIN_SLOPE * pawns))


def win_drop(pawns_before: Column, pawns_after: Column) -> Column:
    """Return the percentage-point drop in White's win probability between two evaluations."""
    return win_percent(pawns_before) - win_percent(pawns_after)


def move_accuracy(win_pct_drop: Column) -> Column:
    """Compute a move's accuracy (0..100) from its percentage-point drop in win probability."""
    raw_score = ACCURACY_SCALE * F.exp(-ACCURACY_DECAY * win_pct_drop) - ACCURACY_OFFSET
    return F.when(
        win_pct_drop.isNotNull(),
        F.least(F.greatest(raw_score, F.lit(0.0)), F.lit(100.0)),
    )


def capped_eval(pawns: Column) -> Column:
    """Clamp an evaluation to +/-`DECISIVE_PAWNS`, beyond which a larger lead no longer matters."""
    return clamp(pawns, -DECISIVE_PAWNS, DECISIVE_PAWNS)
