"""Merge late-arriving analysis, corrections, missing games and deletes into the stored archive."""

from collections import Counter
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.operators.marked_rows import RowLocationSet, with_row_locations
from flagfall.operators.revisions import get_latest_revisions, is_upsert, recency
from flagfall.operators.skew import lookup_join
from flagfall.sources.archive import (
    repartition_by_month_if_needed,
    repartition_by_month,
)
from flagfall.sources.schemas import GAME_REVISIONS_SCHEMA, GAMES_SCHEMA
from flagfall.sources.scratch import (
    materialize,
    scratch_folder,
    working_tables,
    materialize_as_parquet,
)
from flagfall.sources.tables import load_games, load_revisions
from flagfall.sources.versioned import (
    DELETED,
    STORED_GAMES_SCHEMA,
    Manifest,
    VersionedArchive,
    file_name,
    month_of,
)

SMALL_FILE_BYTES = 8 * 1024 * 1024
SMALL_FILES_PER_MONTH = 16


class RevisableArchive(VersionedArchive):
    """A games table, partitioned by month, that merges revisions idempotently and in any order.

    A revised row stores its revision metadata, and a deleted site leaves a tombstone hidden from
    readers. A stale revision that arrives late can thus be detected without a log of past merges.
    """

    @classmethod
    def create(cls, games: DataFrame, root: str) -> Self:
        """Store `games` in `root`, unless an earlier run already did."""
        archive = cls(games.sparkSession, root)
        if archive.manifest().version == 0:
            initial_games = repartition_by_month_if_needed(
                games.select(*GAMES_SCHEMA.names)
            ).to(STORED_GAMES_SCHEMA)
            archive.commit(Manifest(1, archive.write_files(initial_games)))
        return archive

    def merge(self, revisions: DataFrame) -> None:
        """Apply each site's latest revision, unless one at least as recent was already applied.

        A revision deletes the site's rows from every month, and an upsert then inserts its own row.
        The rows are located by a join that reads no movetext, and only their files are rewritten,
        without a shuffle. An interrupted merge is safe to retry. The working table is cleaned up
        after each merge, so a stream of merges leaves none behind.
        """
        manifest = self.manifest()
        if manifest.version == 0:
            raise FileNotFoundError(f"no archive has been stored in {self.root}")
        latest_revisions = get_latest_revisions(
            revisions.select(*GAME_REVISIONS_SCHEMA.names)
        )
        with working_tables(self.spark):
            self._apply(manifest, materialize_as_parquet(latest_revisions, "revisions"))

    def _apply(self, manifest: Manifest, revisions: DataFrame) -> None:
        matched = materialize(self._rows_of_sites(manifest, revisions))

        outdated = RowLocationSet(matched.filter("is_outdated"))
        replaced_files = set(map(file_name, outdated.files))
        files = {
            name: size
            for name, size in manifest.files.items()
            if name not in replaced_files
        }
        for flagged in outdated.flag(
            with_row_locations(self.read_files(replaced_files))
        ):
            files |= self.write_files(flagged.filter(~F.col("is_marked")))

        new_revisions = revisions.join(
            matched.filter(~F.col("is_outdated")), "site", "left_anti"
        )
        month = F.when(is_upsert(), F.col("archive_month")).otherwise(DELETED)
        added_files = self.write_files(
            repartition_by_month(new_revisions.withColumn("archive_month", month))
        )
        if added_files:
            files = self._join_small(
                files | added_files, set(map(month_of, added_files))
            )
            self.commit(Manifest(manifest.version + 1, files))

    def _rows_of_sites(self, manifest: Manifest, revisions: DataFrame) -> DataFrame:
        """Locate the revised sites' stored rows and flag those older than the incoming revision."""
        incoming = revisions.select("site", "revised_at", "revision_id").toDF(
            "site", "at", "id"
        )
        stored = with_row_locations(self.read_files(manifest.files))
        is_outdated = F.isnull("revision_id") | (recency() < recency("at", "id"))
        return lookup_join(stored, incoming, ["site"], "row", "inner").select(
            "site", "file", "row", is_outdated.alias("is_outdated")
        )

    def _join_small(self, files: dict[str, int], months: set[str]) -> dict[str, int]:
        """Compact small files in each of `months` with more than `SMALL_FILES_PER_MONTH` of them."""
        small_files = [name for name, size in files.items() if size < SMALL_FILE_BYTES]
        counts = Counter(
            month for month in map(month_of, small_files) if month in months
        )
        to_compact = {
            name
            for name in small_files
            if counts[month_of(name)] > SMALL_FILES_PER_MONTH
        }
        if not to_compact:
            return files
        compacted = self.write_files(repartition_by_month(self.read_files(to_compact)))
        return {
            name: size for name, size in files.items() if name not in to_compact
        } | compacted


def run_archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the games by month, merge their revisions, and return the merged archive."""
    archive = RevisableArchive.create(
        load_games(spark, data_dir), scratch_folder(spark, "archive")
    )
    archive.merge(load_revisions(spark, data_dir))
    return archive.read()
