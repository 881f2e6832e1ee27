"""Window operations that preserve parallelism when partition keys are skewed.

A standard window sends all rows for a key to one task. These helpers split each key's rows into
blocks along the ordering column and propagate the required context from preceding blocks.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def apply_lookback_window(
    df: DataFrame,
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
    *,
    key: str,
    position: str,
    reach: int,
    block_size: int,
) -> DataFrame:
    """Apply `transform(df, window)`, which may look back at most `reach` positions.

    `window` is partitioned by `key` and block and ordered by the integer `position`. The last
    `reach` positions of each block are copied into the next as overlap, and the copies are dropped
    afterwards.
    """
    if not 0 <= reach <= block_size:
        raise ValueError("reach must lie between 0 and block_size")
    block_id = F.floor(F.col(position) / block_size)
    is_overlap = F.pmod(position, F.lit(block_size)) >= block_size - reach
    target_blocks = F.when(is_overlap, F.array(block_id, block_id + 1)).otherwise(
        F.array(block_id)
    )
    window = Window.partitionBy(key, "_block").orderBy(position)
    transformed = transform(df.withColumn("_block", F.explode(target_blocks)), window)
    return transformed.filter(F.col("_block") == block_id).drop("_block")


def lag_by_position(
    column: str, offset: int, position: str, window: WindowSpec
) -> Column:
    """Return `column` from exactly `offset` positions earlier, or null if that row is missing.

    Positions must be unique within the window, so the target is among the previous `offset` rows.
    """
    target_position = F.col(position) - offset
    return F.coalesce(
        *(
            F.when(
                F.lag(position, n).over(window) == target_position,
                F.lag(column, n).over(window),
            )
            for n in range(1, offset + 1)
        )
    )


def with_running_counts(
    df: DataFrame,
    flags: Mapping[str, Column],
    *,
    key: str,
    position: str,
    block_size: int,
) -> DataFrame:
    """Add an inclusive running count of each flag per `key`, ordered by `position`.

    Counts are computed within each block, then offset by the totals of the key's preceding blocks.
    Keys that fit in one block need no offset, so the right side of the join is usually empty. Rows
    with a null key belong to no sequence and are dropped.
    """
    # Applying the join's implicit null filter to both sides lets Spark compute `df` only once.
    non_null_df = df.filter(F.col(key).isNotNull())
    blocks_df = non_null_df.withColumn("_block", F.floor(F.col(position) / block_size))
    preceding_blocks = (
        Window.partitionBy(key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        blocks_df.groupBy(key, "_block")
        .agg(*(F.count_if(flag).alias(name) for name, flag in flags.items()))
        .select(
            key,
            "_block",
            *(
                F.sum(name).over(preceding_blocks).alias(f"_carried_{name}")
                for name in flags
            ),
        )
        .dropna()
    )
    running_window = (
        Window.partitionBy(key, "_block")
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_counts = blocks_df.withColumns(
        {name: F.count_if(flag).over(running_window) for name, flag in flags.items()}
    )
    return local_counts.join(block_offsets, [key, "_block"], "left").select(
        *df.columns,
        *(
            (F.col(name) + F.coalesce(f"_carried_{name}", F.lit(0))).alias(name)
            for name in flags
        ),
    )
