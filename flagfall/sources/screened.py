"""Tables of accepted and quarantined rows, partitioned by month and written in a single pass."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from flagfall.sources.files import join_path, list_matching_names

ACCEPTED, QUARANTINED = "accepted", "quarantined"


class ValidationTables:
    """`<root>/status=accepted` and `<root>/status=quarantined`; each is a monthly archive."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self._spark, self._root = spark, root
        self._schema = StructType(list(schema.fields)).add("status", StringType())

    def path(self, status: str) -> str:
        """Return the table directory for `status`."""
        return join_path(self._root, f"status={status}")

    def exist(self) -> bool:
        """Return whether either table has been written to."""
        return bool(list_matching_names(self._spark, self.path("*")))

    def write(self, df: DataFrame, accept: Column, append: bool = False) -> None:
        """Route each row to exactly one table. Unless `append` is set, `root` must not exist."""
        routed_df = df.withColumn(
            "status", F.when(accept, ACCEPTED).otherwise(QUARANTINED)
        )
        writer = routed_df.write.partitionBy("status", "archive_month")
        writer.parquet(self._root, mode="append" if append else "errorifexists")

    def read(self, status: str | None = None) -> DataFrame:
        """Read the table for `status`, or both tables by default."""
        df = self._spark.read.schema(self._schema).parquet(self._root)
        if status:
            df = df.filter(F.col("status") == status)
        return df.select(*self._schema.names).drop("status")
