"""The most frequent sequences of consecutive moves (n-grams), anywhere in a game."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.movetext import move_list
from flagfall.session import register_module_by_value
from flagfall.sources.scratch import materialize
from flagfall.sources.tables import load_games

register_module_by_value(__name__)


def frequent_move_sequences(
    games: DataFrame, length: int = 3, error: float = 0.0001
) -> DataFrame:
    """Find frequent sequences of `length` moves, with counts accurate to within `error * n_total`.

    `n_total` counts the occurrences of all sequences. Every sequence with a share of at least
    `2 * error` is returned, and none with a share below `error`.

    Most distinct sequences are rare, and an exact count would shuffle them all. Instead, each batch
    of games emits only the sequences whose share of that batch exceeds `error` (lossy counting),
    so a sequence is undercounted by at most that share of all batches combined.
    """
    counts = materialize(
        games.select(move_list(F.col("moves")).alias("move_list"))
        .mapInArrow(
            partial(_count_sequences, length=length, error=error),
            "run string, n bigint",
        )
        .groupBy(F.col("run").alias("move_sequence"))
        .agg(F.sum("n").alias("approx_count"))
    )
    is_total = F.col("move_sequence").isNull()
    return (
        counts.filter(~is_total)
        .withColumn(
            "n_total", counts.filter(is_total).select(F.sum("approx_count")).scalar()
        )
        .filter(F.col("approx_count") >= error * F.col("n_total"))
    )


def _count_sequences(
    batches: Iterator[pa.RecordBatch], length: int, error: float
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's frequent sequence counts, then its total in a row with a null `run`."""
    offset_cols = [str(offset) for offset in range(length)]
    for batch in batches:
        moves = batch.column(0).flatten().dictionary_encode()
        game_indices = batch.column(0).value_parent_indices().to_numpy()
        end_game_indices = game_indices[length - 1 :]
        starts = np.flatnonzero(
            game_indices[: len(end_game_indices)] == end_game_indices
        )
        sequences = pa.table(
            {offset: moves.indices.take(starts + int(offset)) for offset in offset_cols}
        )
        counts = sequences.group_by(offset_cols, use_threads=False).aggregate(
            [([], "count_all")]
        )
        frequent = counts.filter(pc.greater(counts["count_all"], error * len(starts)))
        decoded_moves = [
            moves.dictionary.take(frequent[offset]) for offset in offset_cols
        ]
        texts = pc.binary_join_element_wise(
            *decoded_moves, pa.scalar(" ", moves.dictionary.type)
        )
        yield from pa.table({"run": texts, "n": frequent["count_all"]}).to_batches()
        yield pa.record_batch({"run": pa.nulls(1, texts.type), "n": [len(starts)]})


def run_frequent_move_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent three-move sequences, with bounded-error approximate counts."""
    return frequent_move_sequences(load_games(spark, data_dir))
