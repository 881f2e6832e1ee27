"""Readers for job inputs: games in any supported layout, and the tables in a data directory.

A data directory contains one `<table>.parquet` dataset per table.
"""

from collections.abc import Iterable, Sequence
from fnmatch import fnmatchcase
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.periods import month_patterns
from flagfall.sources.archive import (
    DEFAULT_LAYOUT,
    REPORT_COLUMNS,
    MonthlyArchive,
    read_games,
)
from flagfall.sources.files import join_path, list_matching_names
from flagfall.sources.schemas import GAMES_SCHEMA, TABLE_SCHEMAS, require_columns
from flagfall.sources.versioned import VersionedArchive


def open_games(
    spark: SparkSession,
    source: str,
    periods: Iterable[int | str] | None = None,
    layout: str = DEFAULT_LAYOUT,
    required_columns: Sequence[str] = REPORT_COLUMNS,
) -> DataFrame:
    """Read games for the given years, quarters, months or month patterns, or all by default.

    `source` is a monthly archive, a versioned archive, or a single table with an `archive_month`
    column. For archives, only the selected months are read. Missing columns are filled with nulls
    unless they are in `required_columns`.
    """
    selected_periods = ["*"] if periods is None else periods
    patterns = [
        pattern for period in selected_periods for pattern in month_patterns(period)
    ]

    def filter_months(months: Iterable[str]) -> list[str]:
        return [
            month for month in months if any(fnmatchcase(month, p) for p in patterns)
        ]

    monthly_archive = MonthlyArchive(spark, source, layout, required_columns)
    if (months := monthly_archive.months()) or monthly_archive.is_empty():
        return monthly_archive.read_months(filter_months(months))
    versioned_archive = VersionedArchive(spark, source)
    if (manifest := versioned_archive.manifest()).version:
        return versioned_archive.read(filter_months(manifest.months())).select(
            *GAMES_SCHEMA.names
        )
    games_df = read_games(spark, source, [*required_columns, "archive_month"])
    if periods is None:
        return games_df
    predicates = (
        F.col("archive_month").like(pattern.replace("*", "%")) for pattern in patterns
    )
    return games_df.filter(reduce(or_, predicates, F.lit(False)))


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return join_path(data_dir, f"{table}.parquet")


def check_tables(spark: SparkSession, data_dir: str) -> None:
    """Raise `SchemaError` if any table present in `data_dir` fails schema validation.

    The loaders use explicit schemas, so they would silently read a missing column as null.
    """
    for table, schema in TABLE_SCHEMAS.items():
        if list_matching_names(spark, path := table_path(data_dir, table)):
            require_columns(spark.read.parquet(path).schema, schema, path)


def _load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def load_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived games, one row per game."""
    return _load(spark, data_dir, "games")


def load_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load game revisions: full-row upserts and deletes."""
    return _load(spark, data_dir, "game_revisions")


def load_live_plies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded live feed, one message per move."""
    return _load(spark, data_dir, "live_plies")


def load_pgn_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw PGN exports, each containing one or more games."""
    return _load(spark, data_dir, "pgn_dumps")


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per account, with its title and fair-play label."""
    return _load(spark, data_dir, "accounts")


def load_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue of named opening lines."""
    return _load(spark, data_dir, "openings")
