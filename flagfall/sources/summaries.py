"""Small aggregates partitioned by month, so that each month can be recomputed independently."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.sources.archive import MonthlyArchive
from flagfall.sources.scratch import materialize

_WRITER_THREADS = 8


class MonthlySummaries:
    """One Parquet file per `archive_month` in `root`. `schema` lists the non-partition columns."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self._spark = spark
        self._root = root
        self._schema = schema

    def replace(self, summaries_df: DataFrame, months: Iterable[str]) -> None:
        """Overwrite only the partitions for `months`, clearing those that have no new rows."""
        months = set(months)
        summaries_df = materialize(
            summaries_df.filter(F.col("archive_month").isin(*months))
        )
        non_empty_months = summaries_df.agg(F.collect_set("archive_month")).first()[0]
        empty_df = summaries_df.drop("archive_month").limit(0)
        archive = MonthlyArchive(self._spark, self._root)
        for month in months.intersection(archive.months()).difference(non_empty_months):
            empty_df.write.parquet(archive.path(month), "overwrite")
        (
            summaries_df.repartition(_WRITER_THREADS, "archive_month")
            .write.partitionBy("archive_month")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self._root, mode="overwrite")
        )

    def read(self) -> DataFrame:
        """Read the summaries for all stored months."""
        return self._spark.read.schema(f"{self._schema}, archive_month string").parquet(
            self._root
        )
