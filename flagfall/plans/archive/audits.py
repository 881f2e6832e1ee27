"""Data quality checks for archive rows that violate the move tables' assumptions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.games import by_side, game_key
from flagfall.functions.movetext import is_analysed, move_list, ply_texts
from flagfall.functions.numeric import indexes_where
from flagfall.functions.plies import move_number
from flagfall.operators.frames import filter_without_pushdown, ensure_parallelism
from flagfall.operators.replay import valid_move_count
from flagfall.sources.tables import load_games

_TYPICAL_MAX_MOVES = 100


def game_key_audit(games: DataFrame) -> DataFrame:
    """Report non-unique game ids and whether their rows are duplicates or different games.

    Movetexts are compared using two independent checksums to avoid shuffling the text.
    """
    moves = F.col("moves")
    versions = games.groupBy(
        game_key(F.col("site"), F.col("utcdate"), F.col("utctime")).alias("game_key"),
        F.xxhash64(moves),
        F.crc32(moves),
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_analysed(moves)).alias("n_analysed"),
        F.min("archive_month").alias("first_month"),
        F.max("archive_month").alias("last_month"),
    )
    return (
        versions.groupBy("game_key")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_movetexts"),
            F.sum("n_analysed").alias("n_analysed"),
            F.min("first_month").alias("first_month"),
            F.max("last_month").alias("last_month"),
        )
        .filter(F.col("n_rows") > 1)
        .withColumn("game_key", F.sha2("game_key", 256))
        .withColumnRenamed("game_key", "game_id")
    )


def _has_move_number_mismatch(ply: Column, index: Column) -> Column:
    """Return whether a ply's move number is inconsistent with its index.

    Nearly all plies have a prefix like ` 12... `, which is faster to check than a regex.
    """
    prefixes = "|".join(
        f" {number}. | {number}... " for number in range(1, _TYPICAL_MAX_MOVES + 1)
    )
    matches_prefix = ply.startswith(
        F.get(F.split(F.lit(prefixes), r"\|"), index)
    ).eqNullSafe(True)
    expected = F.concat(move_number(index).cast("string"), by_side(index, ".", "..."))
    return ~matches_prefix & (F.regexp_extract(ply, r"^\s*(\d+\.+)", 1) != expected)


def movetext_audit(games: DataFrame) -> DataFrame:
    """Report games in which a ply's move number is inconsistent with its index.

    A move with zero or two comments shifts all later plies to the wrong side.
    """
    bad_indexes = F.col("stray_indexes")
    checked = games.withColumn("ply_texts", ply_texts(F.col("moves"))).select(
        "site",
        "archive_month",
        is_analysed(F.col("moves")).alias("analysed"),
        F.array_size("ply_texts").alias("n_plies"),
        indexes_where(F.col("ply_texts"), _has_move_number_mismatch).alias(
            "stray_indexes"
        ),
    )
    return (
        filter_without_pushdown(checked, F.array_size(bad_indexes) > 0)
        .withColumns(
            {
                "n_out_of_step": F.array_size(bad_indexes),
                "first_bad_index": F.get(bad_indexes, 0),
            }
        )
        .drop("stray_indexes")
    )


def move_legality_audit(games: DataFrame) -> DataFrame:
    """Report each game's first move, if any, that is illegal or not in standard notation."""
    parsed_games = games.select(
        "site", "archive_month", move_list(F.col("moves")).alias("moves")
    )
    replayed = parsed_games.withColumn("n_valid", valid_move_count(F.col("moves")))
    return filter_without_pushdown(
        replayed, F.col("n_valid") < F.array_size("moves")
    ).select(
        "site",
        "archive_month",
        F.array_size("moves").alias("n_moves"),
        F.col("n_valid").alias("first_bad_index"),
        F.get("moves", F.col("n_valid")).alias("bad_move"),
    )


def run_game_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-unique game ids and whether their rows are duplicates."""
    return game_key_audit(load_games(spark, data_dir))


def run_movetext_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report games with move number mismatches, whose plies are attributed to the wrong side."""
    return movetext_audit(load_games(spark, data_dir))


def run_move_legality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report games that fail move validation, with the first invalid move."""
    return move_legality_audit(ensure_parallelism(load_games(spark, data_dir)))
