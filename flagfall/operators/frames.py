"""General DataFrame operators: unions, filters without pushdown and size-checked broadcasts."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

BROADCAST_LIMIT_KEY = "spark.flagfall.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
BYTES_PER_FIELD = 16


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def with_period(df: DataFrame, name: str, value: int | str) -> DataFrame:
    """Tag every row with the period it was read for."""
    return df.withColumn(name, F.lit(value))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, for conditions on columns that are expensive to compute.

    Catalyst pushes an ordinary filter below a projection by inlining the projected expressions,
    which would re-parse the movetext for every reference. A generator is not pushed down.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.array(F.lit(0))))).drop(
        "_kept"
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of bytes that a job may broadcast in one join."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame, times: int = 1) -> bool:
    """Check whether `df` fits the broadcast limit. Supports atomic columns and numeric arrays.

    Each broadcast collects all rows on the driver, so the measured size is multiplied by the
    number of `times` it will be broadcast.
    """
    row_bytes = F.lit(BYTES_PER_FIELD * len(df.columns)).cast("long")
    for field in df.schema:
        dtype = field.dataType
        if isinstance(dtype, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(dtype, ArrayType) and isinstance(
            dtype.elementType, NumericType
        ):
            row_bytes += (
                F.coalesce(F.array_size(field.name), F.lit(0)).cast("long")
                * BYTES_PER_FIELD
            )
        elif not isinstance(dtype, AtomicType):
            raise TypeError(f"cannot measure the nested column {field.name}")
    return times * (df.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_limit(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` fits the broadcast limit; otherwise return it unchanged."""
    return F.broadcast(df) if fits_broadcast(df) else df


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits across all cores. Large inputs are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df
