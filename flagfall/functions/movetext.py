"""Column functions for parsing a game's full movetext.

Movetext is parsed in two ways. *Plies* are the segments terminated by a comment's `}`. They contain
evals and clocks, and exist only in commented games. The *move list* ignores comments and move
numbers, so it is available for every game.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions.games import BLACK, WHITE

EVAL_TAG, CLOCK_TAG = "%eval", "%clk"
EVAL_WORD = "eval"
RESULT_TOKEN = r"1-0|0-1|1/2-1/2|\*"

# Java regexes that match one move by Black or White, up to the opponent's next move number.
BLACK_TURN_PATTERN = r"\d+\.{3}.*?(?=\d+\.\s|\Z)"
WHITE_TURN_PATTERN = r"\d+\.\s+.*?(?=\d+\.{3}\s|\Z)"

# Each match skips comments, move numbers and results, then captures one move and its annotation.
# It is anchored to the previous match and never backtracks over skipped text, so it is linear-time.
_NEXT_MOVE_PATTERN = (
    r"\G\s*+"
    r"(?:(?:\{[^}]*\}?|(?:\d+\.+|" + RESULT_TOKEN + r")(?![^\s{]))\s*)*+"
    r"(?!\z)([^\s{]*(?<![?!])|)([?!]*)"
)


def contains_marker(moves: Column, marker: str) -> Column:
    """Check whether the movetext contains `marker`. Returns false for null movetext."""
    return moves.isNotNull() & moves.contains(marker)


def is_analysed(moves: Column) -> Column:
    """Check whether the movetext contains an engine evaluation tag."""
    return contains_marker(moves, EVAL_TAG)


def has_eval(moves: Column) -> Column:
    """Check for `eval`, the blunder report's looser analysis filter. Also matches comment text."""
    return contains_marker(moves, EVAL_WORD)


def movetext_length(moves: Column) -> Column:
    """Return the movetext length in code points, or 0 for null."""
    return F.coalesce(F.length(moves), F.lit(0))


def blunder_count(text: Column) -> Column:
    """Count non-overlapping occurrences of `??` in the text, including in comments."""
    return F.regexp_count(text, F.lit(r"\?\?"))


def side_movetext(moves: Column, side: str) -> Column:
    """Extract one side's moves and comments. The side that moved last keeps the result token."""
    opponent_pattern = {WHITE: BLACK_TURN_PATTERN, BLACK: WHITE_TURN_PATTERN}[side]
    return F.trim(F.regexp_replace(moves, opponent_pattern, ""))


def last_token(moves: Column) -> Column:
    """Return the last whitespace-delimited token, or an empty string if there is none."""
    return F.regexp_extract(moves, r"(?s)\A.*(?<!\S)(\S+)", 1)


def ply_texts(moves: Column) -> Column:
    """Split movetext into plies, dropping text after the last `}`. Null gives an empty array."""
    segments = F.split(F.coalesce(moves, F.lit("")), "}")
    return F.slice(segments, 1, F.array_size(segments) - 1)


def has_plies(moves: Column) -> Column:
    """Check whether `ply_texts` would be non-empty, without splitting the text."""
    return contains_marker(moves, "}")


def move_list(moves: Column) -> Column:
    """Extract the moves, keeping check symbols but not annotations. Null gives an empty array."""
    return F.regexp_extract_all(
        F.coalesce(moves, F.lit("")), F.lit(_NEXT_MOVE_PATTERN), 1
    )


def move_annotations(moves: Column) -> Column:
    """Extract the trailing `?` and `!` annotation for each entry of `move_list`."""
    return F.regexp_extract_all(
        F.coalesce(moves, F.lit("")), F.lit(_NEXT_MOVE_PATTERN), 2
    )


def opening_line(moves: Column, depth: Column | int) -> Column:
    """Join the first `depth` entries of a move list with single spaces."""
    return F.array_join(F.slice(moves, 1, depth), " ")
