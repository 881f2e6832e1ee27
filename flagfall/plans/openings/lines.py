"""Frequently played opening lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagfall.functions.games import BLACK_WINS, DRAW, WHITE_WINS, by_side, white_score
from flagfall.functions.movetext import opening_line, move_list, move_annotations
from flagfall.functions.numeric import indexes_where
from flagfall.functions.plies import BLUNDER
from flagfall.functions.ratings import rating_level
from flagfall.operators.frames import filter_without_pushdown, union_by_name
from flagfall.operators.games import filter_analysed_games
from flagfall.operators.skew import lookup_join
from flagfall.sources.scratch import materialize, materialize_as_parquet
from flagfall.sources.tables import load_games

_RESULTS = {"n_white_wins": WHITE_WINS, "n_draws": DRAW, "n_black_wins": BLACK_WINS}


def opening_tree(
    games: DataFrame, min_games: int = 5, first_depth: int = 6
) -> DataFrame:
    """Aggregate results for opening lines of any length that occur in at least `min_games` games.

    Nearly all long lines are unique, and exploding every prefix would shuffle data quadratic in
    game length. The tree is therefore built iteratively: the first pass counts lines of up to
    `first_depth` moves, and each later pass doubles the depth for games still on a frequent line.
    Only those games are materialized. They are selected by line hash, since false positives from
    hash collisions do not affect the result.
    """
    line, depth = F.col("line"), F.col("depth")
    parsed_games = games.withColumn("move_list", move_list(F.col("moves"))).select(
        F.array_join("move_list", " ").alias("moves"),
        F.array_size("move_list").alias("n_moves"),
        F.xxhash64("site", "utctime").alias("game"),
        "result",
    )
    levels, min_depth, max_depth = [], 0, first_depth
    candidate_games = filter_without_pushdown(parsed_games, F.col("n_moves") > 0)
    while True:
        levels.append(
            materialize(_shared_lines(candidate_games, min_depth, max_depth, min_games))
        )
        frontier = (
            levels[-1]
            .filter(depth == max_depth)
            .select(F.xxhash64(line).alias("hash"), "n_games")
        )
        if frontier.isEmpty():
            break
        longer_games = filter_without_pushdown(
            candidate_games, F.col("n_moves") > max_depth
        ).withColumn("hash", F.xxhash64(F.substring_index("moves", " ", max_depth)))
        matched_games = lookup_join(
            longer_games, frontier, ["hash"], "game", "left_semi", "n_games"
        )
        candidate_games = materialize_as_parquet(
            matched_games.drop("hash"), "shared-lines"
        )
        min_depth = max_depth + 1
        max_depth = 2 * max_depth

    tree = union_by_name(levels)
    parents = tree.select(
        line.alias("parent"),
        (depth + 1).alias("depth"),
        F.col("n_games").alias("n_parent_games"),
    )
    return (
        tree.filter(depth > 0)
        .withColumn("parent", F.regexp_replace(line, r"(?:\A| )[^ ]*\z", ""))
        .join(parents, ["parent", "depth"])
        .select(
            line,
            depth,
            F.substring_index(line, " ", -1).alias("last_move"),
            "n_games",
            "n_white_wins",
            "n_draws",
            "n_black_wins",
            (F.col("n_games") / F.col("n_parent_games")).alias("parent_share"),
        )
    )


def _shared_lines(
    games: DataFrame, min_depth: int, max_depth: int, min_games: int
) -> DataFrame:
    """Aggregate frequent lines of `min_depth..max_depth` moves. The empty line is the tree root."""
    line = F.call_function(
        "substring_index", F.col("moves"), F.lit(" "), F.col("depth")
    )
    depths = F.sequence(F.lit(min_depth), F.least("n_moves", F.lit(max_depth)))
    result_counts = [
        F.count_if(F.col("result") == value).alias(name)
        for name, value in _RESULTS.items()
    ]
    return (
        games.withColumn("depth", F.explode(depths))
        .groupBy(line.alias("line"), "depth")
        .agg(F.count("*").alias("n_games"), *result_counts)
        .filter(F.col("n_games") >= min_games)
    )


def opening_traps(games: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the `top_n` lines ending in a game's first blunder, by the mover's rating level."""
    movetext = F.col("moves")
    index = F.col("blunder_index")
    blunder_indexes = indexes_where(
        move_annotations(movetext), lambda annotation, _: annotation.contains(BLUNDER)
    )
    rating = by_side(index, F.col("whiteelo"), F.col("blackelo"))
    points = white_score(F.col("result"))
    blunder_games = filter_analysed_games(games).filter(movetext.contains(BLUNDER))
    rank_window = Window.partitionBy("rating_level").orderBy(F.desc("n_games"), "line")
    # Spark also applies the row_number filter before the shuffle, so each task sends at most
    # `top_n` lines per level to the window.
    return (
        filter_without_pushdown(
            blunder_games.withColumn("blunder_index", F.get(blunder_indexes, 0)),
            index.isNotNull() & rating.isNotNull(),
        )
        .groupBy(
            rating_level(rating).alias("rating_level"),
            opening_line(move_list(movetext), index + 1).alias("line"),
        )
        .agg(
            F.count("*").alias("n_games"),
            F.avg(by_side(index, points, 1 - points)).alias("avg_score"),
        )
        .withColumn("trap_rank", F.row_number().over(rank_window))
        .filter(F.col("trap_rank") <= top_n)
        .select("rating_level", "trap_rank", "line", "n_games", "avg_score")
    )


def run_opening_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results for lines played in at least five games, for an opening explorer."""
    return opening_tree(load_games(spark, data_dir))


def run_opening_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 50 lines per rating level that most often end in a game's first blunder."""
    return opening_traps(load_games(spark, data_dir))
