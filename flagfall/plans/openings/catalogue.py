"""Results and blunders per named opening."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.games import white_score
from flagfall.functions.movetext import (
    is_analysed,
    opening_line,
    move_list,
    move_annotations,
)
from flagfall.functions.numeric import count_where
from flagfall.functions.plies import BLUNDER
from flagfall.operators.frames import broadcast_if_small
from flagfall.sources.scratch import materialize
from flagfall.sources.tables import load_games, load_openings


def build_catalogue_tree(openings: DataFrame) -> DataFrame:
    """Return one row per distinct catalogue `line`, keeping the lowest `opening_id`.

    `parent_id` and `parent_name` identify its longest proper prefix in the catalogue, or are null.
    """
    moves, depth = F.col("move_list"), F.col("depth")
    lines = (
        openings.groupBy(move_list(F.col("moves")).alias("move_list"))
        .agg(F.min(F.struct("opening_id", "opening_name")).alias("opening"))
        .select(moves, F.array_size(moves).alias("depth"), "opening")
        .filter(depth > 0)
    )
    ancestors = lines.select(
        moves.alias("start"), F.struct(depth, "opening").alias("ancestor")
    )
    prefixes = F.transform(
        F.sequence(F.lit(0), depth - 1), lambda length: F.slice(moves, 1, length)
    )
    return (
        lines.withColumn("start", F.explode(prefixes))
        .join(ancestors, "start", "left")
        .groupBy(opening_line(moves, depth).alias("line"), depth, "opening")
        .agg(F.max("ancestor").alias("parent"))
        .select(
            "line",
            depth,
            "opening.*",
            F.col("parent.opening.opening_id").alias("parent_id"),
            F.col("parent.opening.opening_name").alias("parent_name"),
        )
    )


def opening_performance(games: DataFrame, openings: DataFrame) -> DataFrame:
    """Aggregate games, White's score and blunders per opening, using the longest prefix match.

    Selecting that match per game would shuffle all games. Instead, each game is first counted
    under "no opening" (the row with a null id). Each matching line then adds the game's metrics to
    itself and subtracts them from its parent. When summed, all but the longest match cancel out.
    """
    tree = materialize(build_catalogue_tree(openings))
    max_depth = tree.agg(F.max("depth")).first()[0] or 0
    movetext = F.col("moves")
    depth = F.col("depth")
    score = white_score(F.col("result"))
    blunders = count_where(
        move_annotations(movetext), lambda annotation: annotation.contains(BLUNDER)
    )
    metrics = {
        "n_games": F.lit(1),
        "n_finished": score.isNotNull().cast("int"),
        "points": score,
        "n_analysed": is_analysed(movetext).cast("int"),
        "n_blunders": F.when(
            is_analysed(movetext) & movetext.contains(BLUNDER), blunders
        ).otherwise(0),
    }
    depths = F.sequence(F.lit(0), F.least(F.array_size("move_list"), F.lit(max_depth)))
    prefix_totals = (
        games.withColumns({"move_list": move_list(movetext), **metrics})
        .withColumn("depth", F.explode(depths))
        .withColumn("line", opening_line(F.col("move_list"), depth))
        .join(broadcast_if_small(tree), ["line", "depth"], "left")
        .filter((depth == 0) | F.col("opening_id").isNotNull())
        .groupBy("opening_id", "opening_name", "parent_id", "parent_name")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    sign = F.col("sign")
    signs = F.when(F.col("opening_id").isNull(), F.lit([1])).otherwise(F.lit([1, -1]))
    group_keys = [
        F.when(sign > 0, F.col(child_col)).otherwise(F.col(parent_col)).alias(child_col)
        for child_col, parent_col in (
            ("opening_id", "parent_id"),
            ("opening_name", "parent_name"),
        )
    ]
    return (
        prefix_totals.withColumn("sign", F.explode(signs))
        .groupBy(group_keys)
        .agg(*(F.sum(sign * F.col(name)).alias(name) for name in metrics))
        .filter(F.col("n_games") > 0)
        .select(
            "opening_id",
            "opening_name",
            "n_games",
            F.try_divide("points", "n_finished").alias("white_score"),
            "n_analysed",
            F.try_divide("n_blunders", "n_analysed").alias("avg_blunders"),
        )
    )


def run_opening_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the game count, White's score and blunders for each opening in the catalogue."""
    return opening_performance(
        load_games(spark, data_dir), load_openings(spark, data_dir)
    )
