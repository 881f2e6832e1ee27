"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.operators.frames import fits_broadcast
from flagfall.session import shuffle_partitions
from flagfall.sources.scratch import materialize


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "left",
    popularity: str | None = None,
) -> DataFrame:
    """Join `df` to a materialized `lookup_df` that has at most one row per join key.

    Broadcasts `lookup_df` if its measured size is small enough, and otherwise uses `salted_join`.
    In that case `df` is scanned to find hot keys, so it should also be materialized, unless
    `popularity` names a lookup column roughly proportional to each key's row count in `df`.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    hot_keys = (
        find_hot_keys(lookup_df, keys, popularity)
        if popularity
        else find_hot_keys(df, keys)
    )
    return salted_join(df, lookup_df, keys, salt_by, hot_keys, how)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Return the hash and required task count of each key that exceeds one task's share of rows.

    There are fewer hot keys than shuffle partitions, so the result can always be broadcast. If
    `weight_col` is set, `df` must have one row per key, and the weight is used as its row count.
    """
    row_count = F.sum(weight_col) if weight_col else F.count("*")
    rows_per_task = (df.agg(row_count).first()[0] or 0) // shuffle_partitions(
        df.sparkSession
    ) + 1
    n_tasks = F.ceil(row_count / rows_per_task).alias("_tasks")
    df = df.filter(F.col(weight_col) > rows_per_task) if weight_col else df
    return materialize(
        df.groupBy(F.xxhash64(*keys).alias("_hot")).agg(n_tasks).filter("_tasks > 1")
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    hot_keys: DataFrame,
    how: str = "left",
) -> DataFrame:
    """Run a shuffle join, salting the keys from `find_hot_keys` with a hash of `salt_by`.

    The lookup row for each hot key is replicated once per salt value.
    """
    n_salts = F.coalesce("_tasks", F.lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined = input_df.join(
            F.broadcast(hot_keys), F.xxhash64(*keys) == F.col("_hot"), "left"
        )
        return joined.withColumn("_salt", salt).drop("_hot", "_tasks")

    salted_df = add_salt(df, F.pmod(F.xxhash64(salt_by), n_salts))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
