"""Keyed stateful processing on Spark's state store, for updates that depend on previous values."""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

StateUpdateFunction = Callable[
    [list[tuple], Iterator[tuple]], tuple[list[tuple], list[tuple]]
]


def prefilter_min_max_rows(
    df: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Keep at least the rows with the minimum and maximum `order_col` for each key.

    Spark allows no aggregation before `apply_with_state`. This filters each batch of rows within
    its task instead, so that a burst of messages about one ply is never shuffled.
    """
    key_cols = list(key_cols)

    def filter_partition(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            pdf = pdf.sort_values(order_col)
            yield pdf[
                ~(pdf.duplicated(key_cols) & pdf.duplicated(key_cols, keep="last"))
            ]

    return df.mapInPandas(filter_partition, df.schema)


def apply_with_state(
    df: DataFrame,
    key_cols: Sequence[str],
    update_fn: StateUpdateFunction,
    state_schema: str,
    output_schema: str,
) -> DataFrame:
    """Call `update_fn(state_rows, input_rows)` for each key with new rows in a micro-batch.

    `update_fn` returns the new state rows and the output rows, described by `state_schema` and
    `output_schema`. Input rows hold the non-key columns, none of which may be null. The result has
    the key columns followed by the output. A batch reads and writes only the state of its own keys.

    Spark converts each column to pandas separately for every key, which for small groups costs far
    more than `update_fn` does. So omit any column that `update_fn` can derive from the others.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    result_schema = StructType(
        [*(df.schema[name] for name in key_cols), *StructType.fromDDL(output_schema)]
    )
    result_cols = pd.Index(result_schema.names)

    # Converting through one NumPy array avoids creating a Series or an array per column and key.
    def iter_rows(pdf: pd.DataFrame) -> Iterator[tuple]:
        columns = dict(zip(pdf.columns, pdf.to_numpy(object).T))
        return zip(*(columns[name].tolist() for name in value_cols))

    def process_group(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        input_rows = chain.from_iterable(map(iter_rows, pdfs))
        old_state = list(map(tuple, state.get[0])) if state.exists else []
        new_state, output_rows = update_fn(old_state, input_rows)
        if new_state != old_state:
            state.update((new_state,))
        if output_rows:
            values = np.array([(*key, *row) for row in output_rows], dtype=object)
            yield pd.DataFrame(values, columns=result_cols, dtype=object)

    return df.groupBy(*key_cols).applyInPandasWithState(
        process_group,
        result_schema,
        f"kept array<struct<{state_schema}>>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
