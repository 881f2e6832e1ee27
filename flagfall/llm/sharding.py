"""Range partitioning into sorted shards of nearly equal byte size, using histogram sort.

Splitters are computed from a materialized table of keys and sizes, so the texts are shuffled only
once. The histograms also give the exact row count below each splitter, which lets multiple tasks
assign contiguous row numbers within a shard.
"""

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.llm.decisions import unique_column_name
from flagfall.llm.splitters import (
    LOWEST_KEY,
    constant_array,
    find_splitters,
    partition_index,
)
from flagfall.session import shuffle_partitions
from flagfall.sources.scratch import materialize_as_parquet

TASK_TOLERANCE = 0.25
_COPY_MASK = 2**20 - 1


def content_key() -> Column:
    """Return a pseudo-random sort key that keeps identical texts adjacent.

    Duplicates share a shard unless there are so many that they must be split to balance the sizes.
    """
    text_hash = F.xxhash64("text")
    id_hash = F.xxhash64("doc_id")
    return text_hash.bitwiseAND(~_COPY_MASK).bitwiseOR(id_hash.bitwiseAND(_COPY_MASK))


def assign_shards(
    docs: DataFrame, n_shards: int, tolerance: float = 0.01, key: Column | None = None
) -> DataFrame:
    """Add `size`, `shard` and `slot` columns, with rows partitioned and sorted in shard order.

    `size` is the UTF-8 byte length of the text plus one, or 1 for a null text. Shards are
    contiguous ranges of `key`, a deterministic 64-bit expression that defaults to `content_key`;
    nulls sort first. A shard's size deviates from the mean by at most `tolerance` times the mean,
    or by the total size of one key's rows, which are never split. Small inputs may therefore leave
    shards empty. Slots are zero-based and ordered by key, `doc_id` and text; duplicate rows each
    get their own slot.
    """
    if n_shards < 1:
        raise ValueError("at least one shard is needed")
    key = F.coalesce(
        (content_key() if key is None else key).cast("long"), F.lit(LOWEST_KEY)
    )
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    weighted_keys = materialize_as_parquet(
        docs.select(key.alias("key"), size.alias("weight")), "shard-keys"
    )

    shard_splitters = find_splitters(weighted_keys, n_shards, tolerance)
    task_splitters = find_splitters(
        weighted_keys, shuffle_partitions(docs.sparkSession), TASK_TOLERANCE
    )
    splitters = sorted({*shard_splitters, *task_splitters})
    shard_ids = [bisect_right(shard_splitters, splitter) - 1 for splitter in splitters]
    slot_offsets = [
        splitter.rows_below - shard_splitters[shard].rows_below
        for splitter, shard in zip(splitters, shard_ids)
    ]

    sort_col = unique_column_name(docs, "sort_key")
    partition_col = unique_column_name(docs, "key_range")
    row_number = F.row_number().over(
        Window.partitionBy(partition_col).orderBy(sort_col, "doc_id", "text")
    )
    return (
        docs.withColumn(sort_col, key)
        .withColumn(partition_col, partition_index(F.col(sort_col), splitters))
        .repartitionById(len(splitters), partition_col)
        .withColumns(
            {
                "size": size,
                "shard": constant_array(shard_ids, "int")[F.col(partition_col)],
                "slot": constant_array(slot_offsets, "long")[F.col(partition_col)]
                + row_number
                - 1,
            }
        )
        .drop(sort_col, partition_col)
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` as Parquet partitioned by shard, with files in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
