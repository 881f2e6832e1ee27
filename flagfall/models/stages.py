"""Learn game stage boundaries instead of using fixed capture and king-move thresholds.

Each ply is encoded as a symbol combining move type, eval swing and the mover's thinking time. The
swing is used because the eval itself indicates who is winning, not how far the game has progressed.

Each stage has its own emission distribution, and a game passes through the stages in order, so this
is a left-to-right hidden Markov model. It is trained by Viterbi re-estimation (Juang and Rabiner
1990), initialised from the fixed rule so that the stages keep their meaning. Each iteration is one
aggregation, and only a table of symbol counts is collected to the driver.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.numeric import classify, lag_array
from flagfall.functions.plies import is_capture, is_king_move, move_notation
from flagfall.functions.stages import STAGES
from flagfall.models.features import with_pace_features
from flagfall.operators.fixed_point import ConvergenceError
from flagfall.operators.frames import filter_without_pushdown, ensure_parallelism
from flagfall.sources.scratch import materialize
from flagfall.sources.tables import load_games

SWING_BOUNDS = (0.1, 0.3, 1.0)
PACE_BOUNDS = (0.25, 0.75, 1.5)
# (move types, swing buckets, pace buckets). The last swing and pace buckets are for missing values.
_SYMBOL_SHAPE = (4, len(SWING_BOUNDS) + 2, len(PACE_BOUNDS) + 2)


def _bucketize(value: Column, thresholds: tuple[float, ...]) -> Column:
    buckets = range(len(thresholds) + 1)
    return F.when(value.isNull(), len(buckets)).otherwise(
        classify(value, thresholds, buckets)
    )


def with_ply_symbols(games: DataFrame) -> DataFrame:
    """Return analysed games with their ply `symbols` and initial rule-based stage `bounds`."""
    move_types = F.transform(
        F.transform("ply_texts", move_notation),
        lambda move: 2 * is_capture(move).cast("int") + is_king_move(move).cast("int"),
    )
    swings = F.zip_with(
        lag_array(F.col("evals")), "evals", lambda prev, curr: F.abs(curr - prev)
    )
    codes = F.zip_with(
        move_types,
        swings,
        lambda s, x: s * _SYMBOL_SHAPE[1] + _bucketize(x, SWING_BOUNDS),
    )
    symbols = F.zip_with(
        codes, "paces", lambda s, x: s * _SYMBOL_SHAPE[2] + _bucketize(x, PACE_BOUNDS)
    )
    return with_pace_features(games).select(
        "site",
        "n_plies",
        F.array_compact(symbols).alias("symbols"),
        F.struct(
            F.least("middle_from", "end_from", "n_plies").alias("middle_from"),
            F.least("end_from", "n_plies").alias("end_from"),
        ).alias("bounds"),
    )


def most_likely_bounds(symbols: Column, log_probs: np.ndarray) -> Column:
    """Return the `middle_from` and `end_from` that maximise the likelihood of a game's symbols.

    `log_probs` has one row per stage and one column per symbol. If a game never reaches a stage,
    that stage's boundary equals the game's ply count.
    """
    emissions = F.lit(log_probs.ravel())
    n_symbols = log_probs.shape[1]

    def make_path(score: Column, middle_from: Column, end_from: Column) -> Column:
        return F.struct(
            score.alias("score"),
            middle_from.alias("middle_from"),
            end_from.alias("end_from"),
        )

    def viterbi_step(paths: Column, symbol: Column) -> Column:
        """Return the best path ending in each stage, incrementing boundaries not yet reached."""

        def extend_path(predecessor: Column, stage: Column) -> Column:
            return make_path(
                predecessor["score"] + F.get(emissions, stage * n_symbols + symbol),
                predecessor["middle_from"] + (stage < 1).cast("int"),
                predecessor["end_from"] + (stage < 2).cast("int"),
            )

        predecessors = F.array(
            paths[0], F.greatest(paths[0], paths[1]), F.array_max(paths)
        )
        return F.transform(predecessors, extend_path)

    initial_paths = F.array_repeat(
        make_path(F.lit(0.0), F.lit(0), F.lit(0)), len(STAGES)
    )
    return F.aggregate(symbols, initial_paths, viterbi_step, F.array_max)


def _count_symbols(games: DataFrame) -> np.ndarray:
    index = F.col("index")
    stage = sum(
        (index >= F.col(f"bounds.{name}_from")).cast("int") for name in STAGES[1:]
    )
    counts_df = (
        games.select("bounds", F.posexplode("symbols").alias("index", "symbol"))
        .groupBy(stage.alias("stage"), "symbol")
        .count()
    )
    counts = np.zeros((len(STAGES), np.prod(_SYMBOL_SHAPE)))
    for row in counts_df.collect():
        counts[row.stage, row.symbol] = row["count"]
    return counts


def _estimate_log_probs(counts: np.ndarray) -> np.ndarray:
    """Estimate Laplace-smoothed emission log probabilities.

    The three features are assumed independent within a stage. Missing values contribute zero.
    """
    counts = counts.reshape(-1, *_SYMBOL_SHAPE)

    def to_log_probs(table: np.ndarray) -> np.ndarray:
        return np.log((table + 1) / (table + 1).sum(axis=1, keepdims=True))

    move_types = to_log_probs(counts.sum(axis=(2, 3)))
    swings, paces = (
        np.pad(to_log_probs(counts.sum(axis=other_axes)[:, :-1]), ((0, 0), (0, 1)))
        for other_axes in ((1, 3), (1, 2))
    )
    joint = (
        move_types[:, :, None, None]
        + swings[:, None, :, None]
        + paces[:, None, None, :]
    )
    return joint.reshape(len(STAGES), -1)


def learn_game_stages(
    games: DataFrame, tolerance: float = 1e-6, max_passes: int = 300
) -> DataFrame:
    """Return the learned and rule-based start plies of `middle` and `end` for each analysed game.

    A boundary is null if the game has no ply in that stage. Training uses every game, including
    duplicates, and stops when an iteration reassigns at most a `tolerance` fraction of the counts.
    With the default and fewer than a million plies, that means no change at all. Raises
    `ConvergenceError` if training does not converge within `max_passes`.
    """
    encoded = materialize(
        filter_without_pushdown(with_ply_symbols(games), F.col("n_plies") > 0)
    )
    counts = _count_symbols(encoded)
    for _ in range(max_passes):
        bounds = most_likely_bounds(F.col("symbols"), _estimate_log_probs(counts))
        prev_counts = counts
        counts = _count_symbols(encoded.withColumn("bounds", bounds))
        if abs(counts - prev_counts).sum() / 2 <= tolerance * counts.sum():
            break
    else:
        raise ConvergenceError(f"the stages had not settled after {max_passes} passes")

    def boundary_columns(bounds_col: str, prefix: str) -> list[Column]:
        middle = F.col(bounds_col)["middle_from"]
        end = F.col(bounds_col)["end_from"]
        return [
            F.when(middle < end, middle).alias(f"{prefix}_middle_from"),
            F.when(end < F.col("n_plies"), end).alias(f"{prefix}_end_from"),
        ]

    decoded = encoded.withColumn(
        "best", most_likely_bounds(F.col("symbols"), _estimate_log_probs(counts))
    )
    return decoded.select(
        "site",
        "n_plies",
        *boundary_columns("best", "learned"),
        *boundary_columns("bounds", "rule"),
    )


def run_learned_game_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute learned and rule-based stage boundaries for each game."""
    return learn_game_stages(ensure_parallelism(load_games(spark, data_dir)))
