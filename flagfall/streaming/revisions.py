"""Streaming job that applies late, duplicate and out-of-order revisions to the stored archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.movetext import is_analysed
from flagfall.plans.archive.upsert import RevisableArchive
from flagfall.sources.schemas import GAME_REVISIONS_SCHEMA
from flagfall.sources.scratch import scratch_folder
from flagfall.sources.tables import load_games, load_revisions
from flagfall.streaming.job import StreamJob, arrival_by_receipt_time, replay


class RevisionStream(StreamJob):
    """Merges each batch into the `RevisableArchive` in `store_dir`, ignoring stale revisions."""

    feed_schema = GAME_REVISIONS_SCHEMA

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        self._archive = RevisableArchive(spark, store_dir)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._archive.merge(batch_df)

    def result(self) -> DataFrame:
        return self._archive.read()


def run_stream_archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the games, replay their revisions, and return a summary of each resulting game."""
    archive_dir = scratch_folder(spark, "archive")
    RevisableArchive.create(load_games(spark, data_dir), archive_dir)
    job = RevisionStream(spark, archive_dir)
    return replay(
        job, load_revisions(spark, data_dir), arrival_by_receipt_time()
    ).select(
        "site",
        "archive_month",
        "whiteelo",
        "blackelo",
        "termination",
        is_analysed(F.col("moves")).alias("analysed"),
        "revision_id",
    )
