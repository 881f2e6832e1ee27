"""Column functions for parsing one ply, such as `12... Nf6?! { [%eval 0.9] [%clk 0:01:07] }`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regexes for a ply's engine evaluation, mate score, clock, move and annotation.
EVAL_PATTERN = r"%eval\s+(-?\d+\.?\d*)"
MATE_PATTERN = r"%eval\s+#(-?\d+)"
CLOCK_PATTERN = r"%clk\s+(\d+:\d+:\d+)"
NOTATION_PATTERN = r"^\s*\d+\.+\s*([NBRQK]?[a-h]?[1-8]?x?[a-h][1-8](?:=[NBRQ])?[+#]?)"
ANNOTATION_PATTERN = r"^[^{?!]*([?!]*)"

BLUNDER, MISTAKE, INACCURACY = "??", "?", "?!"


def eval_text(ply: Column) -> Column:
    """Extract the raw numeric evaluation, or an empty string if absent (e.g. for a mate score)."""
    return F.regexp_extract(ply, EVAL_PATTERN, 1)


def to_pawns(text: Column) -> Column:
    """Cast an `eval_text` value to double, skipping empty strings because failed casts are slow."""
    return F.when(text != "", text.try_cast("double"))


def eval_pawns(ply: Column) -> Column:
    """Return the evaluation in pawns (positive when White leads), or null if absent."""
    return F.nullif(eval_text(ply), F.lit("")).try_cast("double")


def centipawns(pawns: Column) -> Column:
    """Convert an evaluation from pawns to centipawns."""
    return pawns * 100


def mate_sign(ply: Column) -> Column:
    """Return 1 if White has a forced mate, -1 if Black does, or null without a mate score."""
    score = F.regexp_extract(ply, MATE_PATTERN, 1)
    return F.when(
        ply.contains("#") & (score != ""),
        F.when(score.startswith("-"), -1).otherwise(1),
    )


def clock_text(ply: Column) -> Column:
    """Extract the mover's remaining time as `h:mm:ss` without fractions; empty if absent."""
    return F.regexp_extract(ply, CLOCK_PATTERN, 1)


def to_seconds(clock: Column) -> Column:
    """Convert a `clock_text` value to seconds, or null if it is empty or overflows a 32-bit int."""
    hours, minutes, seconds = (
        part.try_cast("int").cast("long")
        for part in (
            F.substring_index(clock, ":", 1),
            F.substring_index(F.substring_index(clock, ":", 2), ":", -1),
            F.substring_index(clock, ":", -1),
        )
    )
    return F.when(clock != "", (hours * 3600 + minutes * 60 + seconds).try_cast("int"))


def move_notation(ply: Column) -> Column:
    """Extract the move without its annotation; empty for castling or a ply with no move number."""
    return F.regexp_extract(ply, NOTATION_PATTERN, 1)


def is_capture(notation: Column) -> Column:
    """Check whether a move is a capture."""
    return notation.contains("x")


def is_king_move(notation: Column) -> Column:
    """Check whether a move is a king move, excluding castling."""
    return notation.startswith("K")


def mark(ply: Column) -> Column:
    """Extract the annotation (the first run of `?` and `!` before the comment); empty if absent."""
    return F.regexp_extract(ply, ANNOTATION_PATTERN, 1)


def is_blunder(ply: Column) -> Column:
    """Check whether the annotation contains `??`. A substring check lets most plies skip the regex."""
    return ply.contains(BLUNDER) & mark(ply).contains(BLUNDER)


def move_number(ply_index: Column) -> Column:
    """Convert a 0-based ply index to a 1-based full move number."""
    return F.shiftright(ply_index, 1) + 1
