"""Per-game sequence operations for tables that already have one row per ply.

Rows may be unordered and plies may be missing. The `key` column identifies the game and must not
be null.
"""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from flagfall.functions.games import by_side
from flagfall.functions.stages import STANDARD_STAGES, StageRule
from flagfall.operators.windows import (
    apply_lookback_window,
    lag_by_position,
    with_running_counts,
)

PLIES_PER_BLOCK = 4096


def get_latest_plies(messages: DataFrame, *columns: str) -> DataFrame:
    """Return the highest `message_id` and its `columns` for each `site` and `move_index`.

    Message ids are unique, so all columns come from the same message. Partial aggregation
    deduplicates resent plies before the shuffle.
    """
    return messages.groupBy("site", "move_index").agg(
        *(F.max_by(name, "message_id").alias(name) for name in columns),
        F.max("message_id").alias("message_id"),
    )


def with_previous_plies(
    plies: DataFrame, key: str = "site", block_size: int = PLIES_PER_BLOCK
) -> DataFrame:
    """Add `eval_before`, `clock_before` and `time_spent` from `eval_pawns` and `clock_seconds`.

    Values are null when the required ply is missing; gaps are not forward-filled.
    """

    def add_lag_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "eval_before": lag_by_position("eval_pawns", 1, "move_index", window),
                "clock_before": lag_by_position(
                    "clock_seconds", 2, "move_index", window
                ),
            }
        )

    lagged = apply_lookback_window(
        plies,
        add_lag_columns,
        key=key,
        position="move_index",
        reach=2,
        block_size=block_size,
    )
    return lagged.withColumn(
        "time_spent", F.col("clock_before") - F.col("clock_seconds")
    )


def with_game_stage(
    plies: DataFrame,
    key: str = "site",
    rule: StageRule = STANDARD_STAGES,
    block_size: int = PLIES_PER_BLOCK,
) -> DataFrame:
    """Add the game stage and running counts of captures and king moves, including the current ply.

    The new columns are `total_captures`, `player_king_moves` (the mover's count),
    `max_king_moves_so_far` (the maximum over both sides) and `game_stage`. They are derived from
    `is_capture` and `is_king_move`.
    """
    index = F.col("move_index")
    flags = {
        "total_captures": F.col("is_capture"),
        "white_king_moves": F.col("is_king_move") & (index % 2 == 0),
        "black_king_moves": F.col("is_king_move") & (index % 2 == 1),
    }
    white_count = F.col("white_king_moves")
    black_count = F.col("black_king_moves")
    return (
        with_running_counts(
            plies, flags, key=key, position="move_index", block_size=block_size
        )
        .withColumns(
            {
                "player_king_moves": by_side(index, white_count, black_count),
                "max_king_moves_so_far": F.greatest(white_count, black_count),
                "game_stage": rule.stage(
                    F.col("total_captures"), F.greatest(white_count, black_count)
                ),
            }
        )
        .drop("white_king_moves", "black_king_moves")
    )
