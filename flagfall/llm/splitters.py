"""Weight-balanced range partitioning by iterative histogram refinement, without sampling."""

import json
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

LOWEST_KEY, HIGHEST_KEY = -(2**63), 2**63 - 1
PROBES_PER_PASS = 4096
MIN_PROBES_PER_BIN = 8


class Splitter(NamedTuple):
    """A partition's inclusive lower bound, with the exact count and weight of all rows below it."""

    key: int
    rows_below: int
    weight_below: int


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is a single query plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def count_at_most(key: Column, bounds: Column, n_bounds: int) -> Column:
    """Count the sorted `bounds` that are less than or equal to `key`, using binary search."""
    steps = constant_array(
        [2**bit for bit in reversed(range(n_bounds.bit_length()))], "int"
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(bounds, acc + step - 1) <= key, acc + step
        ).otherwise(acc),
    )


def partition_index(key: Column, splitters: Sequence[Splitter]) -> Column:
    """Return the index of the range partition that contains `key`."""
    bounds = constant_array([splitter.key for splitter in splitters], "long")
    return count_at_most(key, bounds, len(splitters)) - 1


def find_splitters(
    weighted_keys: DataFrame, n_partitions: int, tolerance: float
) -> list[Splitter]:
    """Return one splitter per partition so that the partitions have nearly equal weight.

    `weighted_keys` must be materialized and have a 64-bit `key` and a positive `weight`. Each
    partition's weight deviates from the mean by at most `tolerance` times the mean or the weight of
    the heaviest key, whichever is larger.
    """
    total_weight, max_weight = weighted_keys.agg(
        F.sum("weight"), F.max("weight")
    ).first()
    if not total_weight:
        return [Splitter(LOWEST_KEY, 0, 0)] * n_partitions
    targets = [
        total_weight * partition // n_partitions for partition in range(1, n_partitions)
    ]
    max_error = max(tolerance * total_weight / n_partitions, max_weight) / 2
    nearest = [
        min(edges, key=lambda edge: abs(edge.weight_below - target))
        for target, edges in zip(
            targets, bracket_targets(weighted_keys, targets, max_error)
        )
    ]
    return [Splitter(LOWEST_KEY, 0, 0), *nearest]


def bracket_targets(
    weighted_keys: DataFrame, targets: Sequence[int], max_error: float = -1
) -> list[list[Splitter]]:
    """Return the splitters that bracket each target, a cumulative weight below the total.

    Each pass computes the exact weight between probe keys, then subdivides the bins whose edges are
    both more than `max_error` from their target. By default, refinement continues until each
    bracket contains a single key. The data collected to the driver scales with the number of
    targets, not the number of rows.
    """
    probes = set(
        _probes_within(LOWEST_KEY, HIGHEST_KEY, max(PROBES_PER_PASS, len(targets)))
    )
    while True:
        bins = _histogram(weighted_keys, sorted(probes))
        rows_below = list(accumulate((bin_row.n_rows for bin_row in bins), initial=0))
        weight_below = list(accumulate((bin_row.weight for bin_row in bins), initial=0))

        brackets, bins_to_refine = [], set()
        for target in targets:
            index = bisect_right(weight_below, target) - 1
            low, high = bins[index].low, bins[index].high
            edges = [Splitter(low, rows_below[index], weight_below[index])]
            if high < HIGHEST_KEY:
                edges.append(
                    Splitter(high + 1, rows_below[index + 1], weight_below[index + 1])
                )
            brackets.append(edges)
            if low < high and all(
                abs(edge.weight_below - target) > max_error for edge in edges
            ):
                bins_to_refine.add((low, high))
        if not bins_to_refine:
            return brackets

        probes = {edge.key for edges in brackets for edge in edges}
        probes_per_bin = max(MIN_PROBES_PER_BIN, PROBES_PER_PASS // len(bins_to_refine))
        for low, high in bins_to_refine:
            probes.update(_probes_within(low, high, probes_per_bin))


def _histogram(weighted_keys: DataFrame, probes: list[int]) -> list[Row]:
    """Collect the non-empty bins between probes, in key order."""
    index = count_at_most(F.col("key"), constant_array(probes, "long"), len(probes))
    bins = weighted_keys.groupBy(index.alias("bin")).agg(
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        F.count("*").alias("n_rows"),
        F.sum("weight").alias("weight"),
    )
    return sorted(bins.collect())


def _probes_within(low: int, high: int, count: int) -> range:
    """Return probes at multiples of a power of two, so keys sharing a bit prefix are split last."""
    step = 1 << ((high - low) // count).bit_length()
    return range((low // step + 1) * step, high + 1, step)
