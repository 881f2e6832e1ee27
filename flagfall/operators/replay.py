"""Replay move lists to validate moves and compute board positions.

Move legality cannot be expressed with Spark built-ins, so it runs in a vectorised Arrow UDF.
Movetext tokenisation and all downstream board logic use native Spark expressions.

A move is valid if, ignoring a trailing `+` or `#`, it is the standard algebraic notation of a legal
move and includes the origin file or rank only where needed for disambiguation.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from flagfall.functions.boards import BOARD_FIELDS
from flagfall.functions.movetext import move_list
from flagfall.operators.bitboards import MOVER, replay
from flagfall.session import register_module_by_value

register_module_by_value(__name__)

POSITION_KEY = (*BOARD_FIELDS, "side_to_move")

_BOARD_ARRAY_TYPE = ArrayType(
    StructType([StructField(name, LongType()) for name in BOARD_FIELDS])
)


def _count_valid_moves(move_lists: pa.Array) -> pa.Array:
    counts = np.zeros(len(move_lists), np.int32)
    for _, game_indexes, _ in replay(move_lists):
        counts[game_indexes] += 1
    return pa.array(counts)


def _collect_boards(move_lists: pa.Array) -> pa.Array:
    counts = np.zeros(len(move_lists) + 1, np.int32)
    boards_by_ply = []
    for ply_index, game_indexes, state in replay(move_lists):
        black_moved = ply_index % 2
        white_oriented = (
            state[: MOVER + 1].byteswap() if black_moved else state[: MOVER + 1]
        )
        pawns, knights, bishops, rooks, queens, kings, mover = white_oriented
        planes = (
            pawns | bishops | queens,
            knights | bishops | kings,
            rooks | queens | kings,
        )
        white_pieces = np.bitwise_or.reduce(planes) ^ mover if black_moved else mover
        boards_by_ply.append((game_indexes, np.stack([white_pieces, *planes])))
        counts[game_indexes + 1] += 1
    offsets = np.cumsum(counts, dtype=np.int32)
    fields = np.empty((len(BOARD_FIELDS), offsets[-1]), np.uint64)
    for ply_index, (game_indexes, boards) in enumerate(boards_by_ply):
        fields[:, offsets[game_indexes] + ply_index] = boards
    boards = pa.StructArray.from_arrays(list(fields.view(np.int64)), BOARD_FIELDS)
    return pa.ListArray.from_arrays(offsets, boards)


def valid_move_count(moves: Column) -> Column:
    """Count the moves in a move list, stopping at the first invalid move."""
    return F.arrow_udf(_count_valid_moves, IntegerType())(moves)


def boards_after(moves: Column) -> Column:
    """Return the board (see `functions.boards`) after each move, until the first invalid move."""
    return F.arrow_udf(_collect_boards, _BOARD_ARRAY_TYPE)(moves)


def with_boards(games: DataFrame) -> DataFrame:
    """Replace the movetext with the arrays `move_list` and `boards`."""
    parsed_games = games.withColumn("move_list", move_list(F.col("moves"))).drop(
        "moves"
    )
    return parsed_games.withColumn("boards", boards_after(F.col("move_list")))


def explode_boards(games: DataFrame) -> DataFrame:
    """Explode `with_boards` output to one row per move, with `move_index` and resulting `board`."""
    exploded = games.select(
        "*", F.posexplode_outer("boards").alias("move_index", "board")
    )
    return exploded.filter(F.col("move_index").isNotNull())


def position_columns() -> list[Column]:
    """Return the `POSITION_KEY` columns for the output of `explode_boards`.

    The key is the board and the side to move (0 or 1). It ignores castling and en passant rights.
    """
    return [F.col("board.*"), ((F.col("move_index") + 1) % 2).alias("side_to_move")]
