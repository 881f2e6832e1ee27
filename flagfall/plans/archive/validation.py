"""Validate archive rows and quarantine those that the reports would silently misclassify."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.games import is_finished, is_known, start_seconds
from flagfall.functions.movetext import last_token
from flagfall.functions.ratings import is_plausible_rating
from flagfall.functions.time_controls import NO_CLOCK, is_timed
from flagfall.operators.aggregates import group_share
from flagfall.sources.archive import repartition_by_month_if_needed
from flagfall.sources.schemas import GAMES_SCHEMA, require_columns
from flagfall.sources.scratch import scratch_folder
from flagfall.sources.screened import ValidationTables
from flagfall.sources.tables import table_path

VALID_VERDICT = "ok"


def verdict() -> Column:
    """Return the name of the first validation rule that a game fails, or `ok`."""
    time_control = F.col("timecontrol")
    moves = F.col("moves")
    result = F.col("result")
    return (
        F.when(~is_known(F.col("site")), "no_site")
        .when(start_seconds(F.col("utcdate"), F.col("utctime")).isNull(), "bad_start")
        .when(
            ~(
                is_plausible_rating(F.col("whiteelo"))
                & is_plausible_rating(F.col("blackelo"))
            ),
            "bad_rating",
        )
        .when(
            ~(is_timed(time_control) | time_control.eqNullSafe(NO_CLOCK)),
            "bad_time_control",
        )
        .when(moves.isNull() | ~moves.rlike(r"\S"), "no_moves")
        .when(~is_finished(result), "unfinished")
        .when(last_token(moves) != result, "result_mismatch")
        .otherwise(VALID_VERDICT)
    )


def validate_archive(games: DataFrame, root: str) -> ValidationTables:
    """Write every game, unchanged and with its `verdict`, to the accepted or quarantine table.

    Both tables are created under the new directory `root`. A missing or mistyped column raises
    `SchemaError` before anything is written.
    """
    require_columns(games.schema, GAMES_SCHEMA, "games")
    validated = repartition_by_month_if_needed(games).select(
        *GAMES_SCHEMA.names, verdict().alias("verdict")
    )
    tables = ValidationTables(games.sparkSession, root, validated.schema)
    tables.write(validated, accept=F.col("verdict") == VALID_VERDICT)
    return tables


def count_verdicts_by_month(validated: DataFrame) -> DataFrame:
    """Count games by month and verdict, with each verdict's share of the month."""
    return (
        validated.groupBy("archive_month", "verdict")
        .agg(F.count("*").alias("n_games"))
        .withColumn("month_share", group_share("n_games", "archive_month"))
    )


def run_archive_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the games into accepted and quarantine tables, and count each month's verdicts."""
    raw_games = spark.read.parquet(table_path(data_dir, "games"))
    return count_verdicts_by_month(
        validate_archive(raw_games, scratch_folder(spark, "validated")).read()
    )
