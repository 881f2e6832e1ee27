"""Base classes and lifecycle helpers for streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flagfall.session import overridden
from flagfall.sources.files import join_path, make_folder, list_matching_names, publish
from flagfall.sources.scratch import scratch_folder

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}
_ROW_GROUP_BYTES = 4 * 1024 * 1024
# A query copies the session config when it starts, so only one job may override it at a time.
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """Streams Parquet files from a landing directory, with tables and checkpoints in `store_dir`.

    After a restart, Spark retries the unfinished batch with the same id. `store` must therefore be
    idempotent, overwriting any earlier output for that id instead of appending to it.
    """

    feed_schema: StructType
    output_mode = "append"
    settings: Mapping[str, object] = {}

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark, self.store_dir = spark, store_dir

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output is passed to `store`."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def path(self, name: str) -> str:
        """Return the directory for one of the job's tables."""
        return join_path(self.store_dir, name)

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query, reading at most `max_files` files per batch.

        With a trigger `interval` such as `1 minute` the query keeps running; otherwise it stops
        after processing all available data.
        """
        reader = self.spark.readStream.schema(self.feed_schema).option(
            "recursiveFileLookup", True
        )
        # By default, Spark skips files more than a week older than the newest file it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(reader.parquet(landing_dir))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
            .option("checkpointLocation", self.path("progress"))
            .trigger(**trigger)
        )
        with _START_LOCK, overridden(self.spark, self.settings):
            return writer.start()


class KeyedStateJob(StreamJob):
    """A stateful job with high-cardinality keys that writes results only for updated keys.

    State is kept on disk in RocksDB. `state_partitions` defaults to one per core and cannot change
    after the first run.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, store_dir: str, state_partitions: int | None = None
    ):
        super().__init__(spark, store_dir)
        num_partitions = state_partitions or spark.sparkContext.defaultParallelism
        self.settings = {**_ROCKSDB_STATE_SETTINGS, SHUFFLE_PARTITIONS: num_partitions}


def replay(
    job: StreamJob, df: DataFrame, arrival_order: Column, num_batches: int = 3
) -> DataFrame:
    """Replay a recorded table through a job by numeric `arrival_order` and return the result.

    The rows are split into `num_batches` batches of roughly equal size. The job is restarted for
    each batch, which also exercises checkpoint recovery.
    """
    spark = job.spark
    replay_dir = scratch_folder(job.spark, "replay")
    staging_dir = join_path(replay_dir, "waiting")
    landing_dir = join_path(replay_dir, "landing")
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    bounds = df.agg(F.percentile_approx(arrival_order, quantiles, 100)).first()[0] or []
    batch_index = sum(
        ((arrival_order > bound).cast("int") for bound in bounds[:-1]), F.lit(0)
    )
    writer = df.withColumn("delivery", batch_index).write.partitionBy("delivery")
    # Each batch has few files, so use small row groups to parallelize reads across all cores.
    writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(staging_dir)

    make_folder(spark, landing_dir)
    partition_names = list_matching_names(spark, join_path(staging_dir, "delivery=*"))
    for name in sorted(
        partition_names, key=lambda name: int(name.removeprefix("delivery="))
    ):
        publish(spark, join_path(staging_dir, name), join_path(landing_dir, name))
        job.start(landing_dir).awaitTermination()
    return job.result()


def arrival_by_receipt_time() -> Column:
    """Return `received_at` in epoch microseconds, for use as the `arrival_order` in `replay`."""
    return F.unix_micros("received_at")
