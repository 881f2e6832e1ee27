"""Vectorised text processing inside Spark tasks, in chunks of bounded byte size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm.decisions import unique_column_name
from flagfall.session import overridden
from flagfall.sources.scratch import materialize_as_parquet

CHUNK_SIZE = 2 * 1024 * 1024
CHUNK_ROWS = 2048

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class WorkerCache:
    """Callable that computes `build(source)` once per worker and reuses it across a stage's tasks.

    `source` is broadcast, so its size must be bounded.
    """

    def __init__(self, spark: SparkSession, build: Callable, source: object):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"source": source})

    def __call__(self):
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]

    def release(self) -> None:
        """Unpersist the broadcast source on the executors."""
        self._shared.unpersist()


def sanitize_text(text: Column | str) -> Column:
    """Coerce text to valid UTF-8 and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def apply_to_text(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply `func` as an Arrow UDF, passing it one chunk of non-null texts at a time."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in text_chunks(texts)])

    return F.arrow_udf(apply_in_chunks, return_type)(sanitize_text(text))


def materialize_in_chunks(
    df: DataFrame, name: str, compression: str | None = None
) -> DataFrame:
    """Run `materialize_as_parquet` with Arrow batches limited to `CHUNK_SIZE` bytes.

    Spark's default batches are much larger and are buffered in both the JVM and the Python worker.
    """
    with overridden(df.sparkSession, {_ARROW_BATCH_BYTES_KEY: CHUNK_SIZE}):
        return materialize_as_parquet(df, name, compression)


def filter_by_text(
    docs: DataFrame, value: Column, predicate: Callable[[str], Column]
) -> DataFrame:
    """Filter on a `value` from `apply_to_text` without a shuffle, evaluating it only once.

    `predicate` builds the filter condition from the value's column name. Because the result is
    lazy, this leaves the session's Arrow batch limit at `CHUNK_SIZE`, unless one is already set.
    """
    conf = docs.sparkSession.conf
    value_col = unique_column_name(docs, "value")
    conf.set(
        _ARROW_BATCH_BYTES_KEY, conf.get(_ARROW_BATCH_BYTES_KEY, None) or CHUNK_SIZE
    )
    # The explode blocks predicate pushdown, which would inline the UDF at every reference.
    return (
        docs.withColumn(value_col, F.explode(F.array(value)))
        .filter(predicate(value_col))
        .drop(value_col)
    )


def chunk_bounds(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield row ranges spanning about `CHUNK_SIZE`, given row start offsets plus the end offset."""
    start = 0
    while start < len(offsets) - 1:
        stop_by_size = int(np.searchsorted(offsets, offsets[start] + CHUNK_SIZE))
        stop = min(stop_by_size, start + CHUNK_ROWS, len(offsets) - 1)
        yield start, stop
        start = stop


def text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, each including the text that reaches the limit."""
    for start, stop in chunk_bounds(to_byte_buffer(texts)[1]):
        yield texts[start:stop]


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose element `i` is `values[offsets[i]:offsets[i + 1]]`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def as_list(strings: pa.Array) -> list:
    """Convert to a list of Python strings or bytes, several times faster than `to_pylist`."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def flatten(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and each element's parent list index."""
    sizes = pc.list_value_length(lists).to_numpy()
    return lists.flatten(), np.repeat(np.arange(len(lists)), sizes)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the non-empty words with their source text indices."""
    words, text_indices = flatten(pc.ascii_split_whitespace(texts))
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        (words, text_indices)
        if non_empty.all()
        else (words.filter(non_empty), text_indices[non_empty])
    )
