"""Bringing a saved blunder report up to date without reading the archive again.

Beside the report lie two narrow tables: what each site contributed to the unrevised report, and
what each revised site contributes according to its deciding revision so far. The current report is
the unrevised one, less the first and plus the second for the revised sites. Revisions can therefore
come in any batches, in any order and any number of times.
"""

import uuid
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.movetext import EVAL_WORD, has_eval
from flagfall.operators.frames import union_by_name
from flagfall.operators.games import filter_analysed_games
from flagfall.operators.revisions import get_latest_revisions, is_upsert
from flagfall.operators.skew import lookup_join
from flagfall.plans.reports.blunders import (
    BLUNDERS_BY_YEAR,
    with_blunder_report_columns,
    with_date,
)
from flagfall.sources.files import join_path, list_matching_names, publish
from flagfall.sources.scratch import materialize, scratch_folder
from flagfall.sources.tables import load_games, load_revisions

BASELINE_REPORT = replace(BLUNDERS_BY_YEAR, name="blunders_by_year_unrevised")

_CELL = BLUNDERS_BY_YEAR.order
_COUNTS = ("TotalGames", "TotalBlunders")
_SITES = "blunders_by_site"
_REVISED_SITES = "blunders_by_revised_site"
_CONTRIBUTION_SCHEMA = (
    "site string, Date string, PlayerElo string, TimeControlLevel string, TotalGames int, "
    "TotalBlunders int"
)


def save_refreshable_report(games: DataFrame, output_dir: str) -> None:
    """Count the unrevised archive once, and save the blunder report so that it can be refreshed.

    `output_dir` must not hold such a report yet.
    """
    spark = games.sparkSession
    path = join_path(output_dir, _SITES)
    _game_contributions(
        filter_analysed_games(games, EVAL_WORD), F.lit(True)
    ).write.parquet(path)
    totals = [F.sum(name).alias(name) for name in _COUNTS]
    cells = (
        spark.read.schema(_CONTRIBUTION_SCHEMA)
        .parquet(path)
        .groupBy(*_CELL)
        .agg(*totals)
    )
    BASELINE_REPORT.save(_with_average(cells), output_dir)
    BLUNDERS_BY_YEAR.save(BASELINE_REPORT.load(spark, output_dir), output_dir)


def refresh_blunder_report(revisions: DataFrame, output_dir: str) -> DataFrame:
    """Apply further revisions to the saved report.

    Returns each cell's counts before any revision and after all that have been applied.
    """
    spark = revisions.sparkSession
    revised = _save_revision_contributions(
        revisions, join_path(output_dir, _REVISED_SITES)
    )
    sites = spark.read.schema(_CONTRIBUTION_SCHEMA).parquet(
        join_path(output_dir, _SITES)
    )
    sites = sites.withColumn("row", F.col("_metadata.row_index"))
    replaced = lookup_join(sites, revised.select("site"), ["site"], "row", "left_semi")

    def weighted(entries: DataFrame, before: int, after: int) -> DataFrame:
        weights = F.lit(before).alias("before"), F.lit(after).alias("after")
        return entries.select(*_CELL, *_COUNTS, *weights)

    n_games, n_blunders = map(F.col, _COUNTS)
    parts = [
        weighted(BASELINE_REPORT.load(spark, output_dir), before=1, after=1),
        weighted(replaced, before=0, after=-1),
        weighted(revised.filter(n_games > 0), before=0, after=1),
    ]
    changes = (
        union_by_name(parts)
        .groupBy(*_CELL)
        .agg(
            F.sum(F.col("before") * n_games).alias("games_before"),
            F.sum(F.col("before") * n_blunders).alias("blunders_before"),
            F.sum(F.col("after") * n_games).alias("TotalGames"),
            F.sum(F.col("after") * n_blunders).alias("TotalBlunders"),
        )
    )
    changes = materialize(_with_average(changes))
    current = changes.filter(n_games > 0).drop("games_before", "blunders_before")
    BLUNDERS_BY_YEAR.save(current, output_dir)
    return changes


def _game_contributions(
    games: DataFrame, is_counted: Column, *carried: str
) -> DataFrame:
    return with_blunder_report_columns(with_date(games)).select(
        "site",
        *_CELL,
        is_counted.cast("int").alias("TotalGames"),
        F.col("n_blunders").alias("TotalBlunders"),
        *carried,
    )


def _with_average(cells: DataFrame) -> DataFrame:
    average = F.coalesce(F.try_divide("TotalBlunders", "TotalGames"), F.lit(0.0))
    return cells.withColumn("AverageBlunders", average)


def _save_revision_contributions(revisions: DataFrame, folder: str) -> DataFrame:
    """Store, as a new version, the entry of every revised site's deciding revision so far."""
    spark = revisions.sparkSession
    draft = join_path(folder, f"draft-{uuid.uuid4().hex}")
    reader = spark.read.schema(
        f"{_CONTRIBUTION_SCHEMA}, revised_at timestamp, revision_id bigint"
    )
    versions = list_matching_names(spark, join_path(folder, "version-*"))
    is_counted = is_upsert() & has_eval(F.col("moves"))
    entries = [_game_contributions(revisions, is_counted, "revised_at", "revision_id")]
    entries += [reader.parquet(join_path(folder, name)) for name in versions[-1:]]
    get_latest_revisions(union_by_name(entries)).write.parquet(draft)
    publish(spark, draft, path := join_path(folder, f"version-{len(versions):010d}"))
    return reader.parquet(path)


def run_blunder_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the blunder report, update it for the revisions, and return both sets of counts."""
    output_dir = scratch_folder(spark, "reports")
    save_refreshable_report(load_games(spark, data_dir), output_dir)
    return refresh_blunder_report(load_revisions(spark, data_dir), output_dir)
