"""Transform games into ply-level rows without a shuffle.

Each game is stored in a single row, so the context a ply needs (the previous eval, the mover's
previous clock, the stage) is parsed into arrays once and looked up by index. Each row is therefore
processed as a separate game, even if keys are duplicated. Spark prunes the arrays a job does not
use, so unused columns add no runtime cost. The many column expressions are cached so that each is
built only once.
"""

from functools import cache
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions import plies as ply
from flagfall.functions.games import by_side, side_name, side_sign
from flagfall.functions.movetext import ply_texts
from flagfall.functions.numeric import indexes_where
from flagfall.functions.ratings import rating_level
from flagfall.functions.scoring import move_accuracy, win_percent
from flagfall.functions.stages import STANDARD_STAGES, StageRule, stage_at
from flagfall.functions.time_controls import increment_seconds
from flagfall.operators.games import with_time_control

Perspective = Literal["white", "mover"]
MAX_THINK_SECONDS = 60
# Dropped after the explode to avoid duplicating the full game in every ply row.
_GAME_ONLY_COLUMNS = ("moves", "ply_texts", "evals", "clocks", "king_move_indexes")


def with_ply_arrays(games: DataFrame, stages: StageRule = STANDARD_STAGES) -> DataFrame:
    """Add `n_plies` and the arrays `ply_texts`, `evals` and `clocks`, with one entry per ply.

    Also adds `middle_from` and `end_from`, the ply indexes that meet the stage thresholds.
    """
    return (
        games.withColumn("ply_texts", ply_texts(F.col("moves")))
        .withColumns(_ply_array_columns(stages))
        .withColumn("end_from", stages.end_from(F.col("king_move_indexes")))
    )


@cache
def _ply_array_columns(stages: StageRule) -> dict[str, Column]:
    texts = F.col("ply_texts")
    return {
        "n_plies": F.array_size(texts),
        "evals": F.transform(F.transform(texts, ply.eval_text), ply.to_pawns),
        "clocks": F.transform(F.transform(texts, ply.clock_text), ply.to_seconds),
        "middle_from": stages.middle_from(indexes_where(texts, _is_capture)),
        "king_move_indexes": indexes_where(texts, _is_king_move),
    }


def _is_capture(text: Column, _index: Column) -> Column:
    return text.contains("x") & ply.is_capture(ply.move_notation(text))


def _is_king_move(text: Column, _index: Column) -> Column:
    return text.contains("K") & ply.is_king_move(ply.move_notation(text))


def explode_plies(games: DataFrame) -> DataFrame:
    """Explode to one row per ply, adding `move_index`, `move_text`, `side` and `player_elo`."""
    if "ply_texts" not in games.columns:
        games = games.withColumn("ply_texts", ply_texts(F.col("moves")))
    index = F.col("move_index")
    # An inner explode would make Catalyst add a "not empty" filter that splits the text again.
    return (
        games.select(
            "*", F.posexplode_outer("ply_texts").alias("move_index", "move_text")
        )
        .filter(index.isNotNull())
        .withColumns(
            {
                "side": side_name(index),
                "player_elo": by_side(index, F.col("whiteelo"), F.col("blackelo")),
            }
        )
    )


def annotate_plies(plies: DataFrame) -> DataFrame:
    """Parse each row's `move_text` independently, treating null as an empty string.

    Adds `move_notation`, `is_capture`, `is_king_move`, `is_blunder`, `eval_pawns`, `clock` and
    `clock_seconds`.
    """
    text = F.coalesce("move_text", F.lit(""))
    return plies.withColumns(
        {
            "move_notation": ply.move_notation(text),
            "is_blunder": ply.is_blunder(text),
            "eval_pawns": ply.eval_pawns(text),
            "clock": ply.clock_text(text),
        }
    ).withColumns(
        {
            "is_capture": ply.is_capture(F.col("move_notation")),
            "is_king_move": ply.is_king_move(F.col("move_notation")),
            "clock_seconds": ply.to_seconds(F.col("clock")),
        }
    )


def build_ply_facts(
    games: DataFrame,
    *,
    perspective: Perspective = "mover",
    add_increment: bool = False,
    stages: StageRule = STANDARD_STAGES,
) -> DataFrame:
    """Build a fact table with one row per ply and the features derived from its game.

    Includes the columns of `explode_plies` and `with_accuracy`, plus `mark`, `is_blunder`,
    `follows_blunder`, `game_stage`, `eval_pawns`, `eval_before` (after the previous ply),
    `clock_seconds`, `clock_before` (after the mover's previous ply) and `time_spent`.

    `time_spent` is the decrease in the mover's clock. Unless `add_increment` is set, it
    understates thinking time by the increment and can be negative.
    """
    increment = F.lit(0)
    if add_increment:
        increment = F.coalesce(increment_seconds(F.col("timecontrol")), increment).cast(
            "long"
        )
    plies = explode_plies(
        with_ply_arrays(games.withColumn("clock_credit", increment), stages)
    )
    return with_accuracy(
        plies.withColumns(_ply_lookup_columns()).drop(*_GAME_ONLY_COLUMNS), perspective
    )


@cache
def _ply_lookup_columns() -> dict[str, Column]:
    index = F.col("move_index")
    text = F.col("move_text")
    clock_before = F.get("clocks", index - 2)
    clock = F.get("clocks", index)
    return {
        "mark": ply.mark(text),
        "is_blunder": ply.is_blunder(text),
        "follows_blunder": (index > 0) & ply.is_blunder(F.get("ply_texts", index - 1)),
        "game_stage": stage_at(index, F.col("middle_from"), F.col("end_from")),
        "eval_before": F.get("evals", index - 1),
        "eval_pawns": F.get("evals", index),
        "clock_before": clock_before,
        "clock_seconds": clock,
        "time_spent": clock_before - clock + F.col("clock_credit"),
    }


def with_accuracy(plies: DataFrame, perspective: Perspective) -> DataFrame:
    """Add `win_percent_before`, `win_percent`, `win_drop` and `accuracy` from a ply's two evals.

    The `"mover"` perspective scores each move by the drop in the mover's win probability. The
    `"white"` perspective always uses the drop for *White*, so **Black's blunders score 100**.
    The standard accuracy reports are defined that way.
    """
    if perspective not in ("white", "mover"):
        raise ValueError(f"perspective must be 'white' or 'mover', not {perspective!r}")
    win_percent_columns, score_columns = _accuracy_columns(perspective)
    return plies.withColumns(win_percent_columns).withColumns(score_columns)


@cache
def _accuracy_columns(
    perspective: Perspective,
) -> tuple[dict[str, Column], dict[str, Column]]:
    win_percent_columns = {
        "win_percent_before": win_percent(F.col("eval_before")),
        "win_percent": win_percent(F.col("eval_pawns")),
    }
    win_drop = F.col("win_percent_before") - F.col("win_percent")
    if perspective == "mover":
        win_drop *= side_sign(F.col("move_index"))
    return win_percent_columns, {
        "win_drop": win_drop,
        "accuracy": move_accuracy(win_drop),
    }


def filter_rated_plies(plies: DataFrame) -> DataFrame:
    """Keep plies whose mover has a rating."""
    return plies.filter(F.col("player_elo").isNotNull())


def build_rated_ply_facts(games: DataFrame, add_increment: bool = True) -> DataFrame:
    """Return the `build_ply_facts` rows for rated movers, scored from the mover's perspective.

    This is the base table for most analyses. It also includes the mover's `rating_level` and the
    columns of `with_time_control`.
    """
    plies = filter_rated_plies(
        build_ply_facts(with_time_control(games), add_increment=add_increment)
    )
    return plies.withColumn("rating_level", rating_level(F.col("player_elo")))


def filter_scored_plies(plies: DataFrame) -> DataFrame:
    """Keep plies with an accuracy score, which requires an eval both before and after."""
    return plies.filter(
        F.col("eval_before").isNotNull() & F.col("eval_pawns").isNotNull()
    )


def filter_by_think_time(
    plies: DataFrame, low: int = 0, high: int = MAX_THINK_SECONDS
) -> DataFrame:
    """Keep plies that took `low..high` seconds and add the one-second bucket `time_bin`."""
    time_spent = F.col("time_spent")
    return plies.filter(time_spent.between(low, high)).withColumn(
        "time_bin", F.floor(time_spent)
    )


def with_mover(plies: DataFrame) -> DataFrame:
    """Add `player`, taken from `white` or `black` depending on which side moved."""
    return plies.withColumn(
        "player", by_side(F.col("move_index"), F.col("white"), F.col("black"))
    )
