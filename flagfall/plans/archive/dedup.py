"""Deduplicate the archive to one row per game."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flagfall.functions.games import is_known
from flagfall.functions.movetext import is_analysed, movetext_length
from flagfall.functions.periods import month_number
from flagfall.operators.frames import union_by_name
from flagfall.operators.marked_rows import RowLocationSet, with_row_locations
from flagfall.operators.skew import lookup_join
from flagfall.sources.archive import repartition_by_month
from flagfall.sources.schemas import GAMES_SCHEMA
from flagfall.sources.scratch import materialize, scratch_folder, materialize_as_parquet
from flagfall.sources.screened import ACCEPTED, ValidationTables
from flagfall.sources.tables import load_games

_DEDUPLICATED_SCHEMA = StructType(list(GAMES_SCHEMA)).add("n_copies", "long")


def deduplicate_games(games: DataFrame) -> DataFrame:
    """Keep one row per site and add the site's original row count as `n_copies`.

    Prefers analysed games, then the longest movetext, then the earliest archive month.
    """
    moves = F.col("moves")
    priority = F.struct(
        is_analysed(moves),
        movetext_length(moves),
        -month_number(F.col("archive_month")),
    )
    # Break ties on row content so the result is deterministic across task retries.
    sort_key = F.struct(
        priority.alias("richness"), F.struct(*GAMES_SCHEMA.names).alias("game")
    )
    return (
        games.groupBy("site")
        .agg(F.max(sort_key).alias("best"), F.count("*").alias("n_copies"))
        .select("best.game.*", "n_copies")
    )


def deduplicate_archive(games: DataFrame, root: str) -> ValidationTables:
    """Write the most complete row for each site to the new directory `root`.

    Rows without a known site are quarantined. A semi join on `site` alone identifies duplicates.
    Only those rows are shuffled; all others are written directly from their source files.
    """
    games = with_row_locations(games.select(*GAMES_SCHEMA.names))
    has_site = is_known(F.col("site"))
    duplicate_sites = materialize(
        games.filter(has_site).groupBy("site").count().filter(F.col("count") > 1)
    )
    duplicate_locations = RowLocationSet(
        lookup_join(games, duplicate_sites, ["site"], "row", "left_semi", "count")
    )

    tables = ValidationTables(games.sparkSession, root, _DEDUPLICATED_SCHEMA)
    duplicate_dfs = []
    for batch in duplicate_locations.flag(games):
        unique_df = (
            batch.filter(~F.col("is_marked"))
            .withColumn("n_copies", F.lit(1))
            .to(_DEDUPLICATED_SCHEMA)
        )
        tables.write(unique_df, accept=has_site, append=bool(duplicate_dfs))
        duplicate_dfs.append(
            materialize_as_parquet(
                batch.filter("is_marked").select(*GAMES_SCHEMA.names), "copies"
            )
        )
    tables.write(
        repartition_by_month(deduplicate_games(union_by_name(duplicate_dfs))),
        has_site,
        append=True,
    )
    return tables


def run_archive_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated archive and return a summary of each retained row."""
    tables = deduplicate_archive(
        load_games(spark, data_dir), scratch_folder(spark, "unique")
    )
    return tables.read(ACCEPTED).select(
        "site",
        "archive_month",
        is_analysed(F.col("moves")).alias("analysed"),
        movetext_length(F.col("moves")).alias("moves_length"),
        "n_copies",
    )
