"""Frequently reached board positions, regardless of move order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.boards import BOARD_FIELDS, placement, starting_board
from flagfall.functions.games import by_side, side_name, white_score
from flagfall.functions.plies import move_number
from flagfall.operators.frames import ensure_parallelism
from flagfall.operators.replay import POSITION_KEY, position_columns, with_boards
from flagfall.operators.skew import lookup_join
from flagfall.sources.scratch import materialize_as_parquet
from flagfall.sources.tables import load_games


def position_visits(games: DataFrame) -> DataFrame:
    """Return each game's position at every `depth`, with the valid `reply` played from it, if any.

    `first_visit` flags the first time a game's moves reach a position. It is false at depth 0.
    """
    index, depth = F.col("move_index"), F.col("depth")
    same_side_boards = by_side(index, F.col("after_white"), F.col("after_black"))
    first_visit = (depth > 0) & (
        F.array_position(same_side_boards, F.col("board")) == move_number(index)
    )
    reply = F.when(
        depth < F.array_size("boards"), F.rtrim(F.get("move_list", depth), F.lit("+#"))
    )
    replayed = with_boards(games).withColumns(
        {
            "score": white_score(F.col("result")),
            "after_white": F.filter("boards", lambda _, i: i % 2 == 0),
            "after_black": F.filter("boards", lambda _, i: i % 2 == 1),
        }
    )
    boards = F.posexplode_outer(F.array_prepend("boards", starting_board()))
    return (
        replayed.select("*", boards.alias("depth", "board"))
        .withColumn("move_index", depth - 1)
        .withColumns({"first_visit": first_visit, "reply": reply})
        .select(*position_columns(), depth, "first_visit", "reply", "score")
    )


def position_frequency(games: DataFrame, min_games: int = 5) -> DataFrame:
    """Return positions in at least `min_games` games, with minimum depth and continuation count.

    A position is identified by piece placement and side to move. A game that repeats a position
    is counted once, but all of its continuations are included.

    Nearly all positions occur in a single game. A count by hash filters these out first, so boards
    and continuations are aggregated only for the rest. That aggregation resolves hash collisions.
    """
    visits = materialize_as_parquet(position_visits(games), "visits").withColumns(
        {"hash": F.xxhash64(*POSITION_KEY), "row": F.col("_metadata.row_index")}
    )
    counts = visits.filter("first_visit").groupBy("hash").count()
    frequent_hashes = materialize_as_parquet(
        counts.filter(F.col("count") >= min_games), "frequent-positions"
    )
    return (
        lookup_join(
            visits, frequent_hashes, ["hash"], "row", "left_semi", popularity="count"
        )
        .groupBy(*POSITION_KEY)
        .agg(
            F.count_if("first_visit").alias("n_games"),
            F.min(F.nullif("depth", F.lit(0))).alias("min_depth"),
            F.array_size(F.collect_set("reply")).alias("n_continuations"),
            F.avg(F.when(F.col("first_visit"), F.col("score"))).alias("white_score"),
        )
        .filter(F.col("n_games") >= min_games)
        .select(
            placement(F.struct(*BOARD_FIELDS)).alias("placement"),
            side_name(F.col("side_to_move")).alias("to_move"),
            "n_games",
            "min_depth",
            "n_continuations",
            "white_score",
        )
    )


def run_position_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report positions reached in at least five games, regardless of move order."""
    return position_frequency(ensure_parallelism(load_games(spark, data_dir)))
