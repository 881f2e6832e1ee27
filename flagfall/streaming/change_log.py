"""Sink tables for streaming results."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from flagfall.sources.files import file_sizes, join_path, list_matching_names, publish


class BatchTable:
    """A Parquet table partitioned by batch id. Retrying a batch overwrites its partition."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self._spark, self._root = spark, root
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return a DataFrame backed by the written files."""
        path = join_path(self._root, f"batch={batch_id}")
        df.select(*self._schema.names).write.parquet(path, mode="overwrite")
        return self._spark.read.schema(self._schema).parquet(path)

    def read(self) -> DataFrame:
        """Read the rows from all batches."""
        return self._read(self._root, self._batches(self._root)).drop("batch")

    def _batches(self, base_path: str) -> list[int]:
        names = list_matching_names(self._spark, join_path(base_path, "batch=*"))
        return sorted(int(name.removeprefix("batch=")) for name in names)

    def _read(self, base_path: str, batch_ids: Sequence[int]) -> DataFrame:
        schema = StructType([*self._schema.fields, StructField("batch", LongType())])
        reader = self._spark.read.schema(schema).options(
            **{"basePath": base_path} if batch_ids else {}
        )
        return reader.parquet(
            *(join_path(base_path, f"batch={batch_id}") for batch_id in batch_ids)
        )


class ChangeLog(BatchTable):
    """An upsert log in which each `key` resolves to its rows from the latest batch containing it.

    Keys must not be null. Once the batches since the last snapshot exceed it in size, they are
    compacted into a new snapshot. A read therefore scans about twice the table's size, and
    compaction adds a constant factor to the write cost. Superseded directories are no longer read,
    but are not deleted.
    """

    batches_between_snapshots = 32

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        key: Sequence[str],
    ):
        super().__init__(spark, root, schema)
        self._key = list(key)
        self._snapshots = f"{root}-snapshots"

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        if batch_id and batch_id % self.batches_between_snapshots == 0:
            self._fold(batch_id)
        return super().write(df, batch_id)

    def current(self, before: float = float("inf")) -> DataFrame:
        """Return the latest rows per key, optionally using only batch ids below `before`."""
        snapshot_df, delta_df = (self._read(*part) for part in self._parts(before))
        df = snapshot_df.unionByName(delta_df)
        latest_df = df.groupBy(*self._key).agg(F.max("batch").alias("batch"))
        return df.join(latest_df, [*self._key, "batch"], "left_semi").select(
            *self._schema.names
        )

    def _parts(self, before: float) -> list[tuple[str, list[int]]]:
        """Return (directory, batch ids) pairs for the latest snapshot and the deltas after it."""
        snapshot_ids = [
            batch_id for batch_id in self._batches(self._snapshots) if batch_id < before
        ][-1:]
        snapshot_id = max(snapshot_ids, default=-1)
        delta_ids = [
            batch_id
            for batch_id in self._batches(self._root)
            if snapshot_id < batch_id < before
        ]
        return [(self._snapshots, snapshot_ids), (self._root, delta_ids)]

    def _fold(self, before: int) -> None:
        def get_size_bytes(base_path: str, batch_ids: list[int]) -> int:
            patterns = (
                join_path(base_path, f"batch={batch_id}", "part-*")
                for batch_id in batch_ids
            )
            return sum(
                sum(file_sizes(self._spark, pattern).values()) for pattern in patterns
            )

        snapshot, deltas = self._parts(before)
        if get_size_bytes(*deltas) > get_size_bytes(*snapshot):
            staging_path = join_path(self._snapshots, f"draft-{uuid.uuid4().hex}")
            self.current(before).hint("rebalance").write.parquet(staging_path)
            publish(
                self._spark,
                staging_path,
                join_path(self._snapshots, f"batch={before - 1}"),
            )
