"""Flag stored rows by file path and row index to avoid shuffling wide rows.

A join on a few narrow columns finds the row locations. These are then broadcast to the file scans,
in batches of as many files as the broadcast limit allows.
"""

from collections.abc import Iterator
from itertools import chain

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.numeric import bitset_word_mask, bitset_word_index
from flagfall.operators.frames import BYTES_PER_FIELD, broadcast_limit
from flagfall.sources.scratch import materialize, materialize_as_parquet


def with_row_locations(df: DataFrame) -> DataFrame:
    """Add the `file` path and `row` index, writing to Parquet first if file metadata is missing."""
    location_cols = {
        "file": F.col("_metadata.file_path"),
        "row": F.col("_metadata.row_index"),
    }
    try:
        return df.withColumns(location_cols)
    except AnalysisException:
        return materialize_as_parquet(df, "rows").withColumns(location_cols)


class RowLocationSet:
    """An exact set of row locations from `file` and `row` columns. `files` lists their files."""

    def __init__(self, locations: DataFrame):
        row = F.col("row")
        self._words = materialize(
            locations.groupBy("file", bitset_word_index(row).alias("word")).agg(
                F.bit_or(bitset_word_mask(row)).alias("bits")
            )
        )
        max_words = broadcast_limit(locations.sparkSession) // (3 * BYTES_PER_FIELD)
        self._groups, group_words = [[]], 0
        for file, n_words in sorted(self._words.groupBy("file").count().collect()):
            if group_words and group_words + n_words > max_words:
                self._groups.append([])
                group_words = 0
            self._groups[-1].append(file)
            group_words += n_words
        self.files = list(chain(*self._groups))

    def flag(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield all rows of a `with_row_locations` DataFrame in batches, adding `is_marked`.

        Process the batches sequentially. Each batch's broadcast either fits the limit or covers a
        single file, using at most one byte per row.
        """
        file, row = F.col("file"), F.col("row")
        *earlier_groups, last_group = self._groups
        batches = [(files, file.isin(files)) for files in earlier_groups]
        for files, in_batch in [
            *batches,
            (last_group, ~file.isin(*chain(*earlier_groups))),
        ]:
            words = self._words.filter(file.isin(files)).select(
                F.xxhash64(file), "word", "bits"
            )
            join_condition = (F.xxhash64(file) == F.col("_file")) & (
                bitset_word_index(row) == F.col("_word")
            )
            is_marked = F.zeroifnull("_bits").bitwiseAND(bitset_word_mask(row)) != 0
            yield (
                df.filter(in_batch)
                .join(
                    F.broadcast(words.toDF("_file", "_word", "_bits")),
                    join_condition,
                    "left",
                )
                .select(*df.columns, is_marked.alias("is_marked"))
            )
