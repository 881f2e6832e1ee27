"""Small numeric and array helpers."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to `low..high`, preserving nulls, which `least` and `greatest` would skip."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def classify(value: Column, bounds: Sequence[float], labels: Sequence) -> Column:
    """Bucket `value` by exclusive upper bounds. Nulls and unmatched values get the last label."""
    if not bounds or len(labels) != len(bounds) + 1:
        raise ValueError(
            "classify needs at least one bound, and one label more than bounds"
        )
    case_expr = F.when(value < bounds[0], labels[0])
    for bound, label in zip(bounds[1:], labels[1:]):
        case_expr = case_expr.when(value < bound, label)
    return case_expr.otherwise(labels[-1])


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def log_loss(log_odds: Column, outcome: Column) -> Column:
    """Compute cross-entropy for an `outcome` in 0..1, avoiding overflow and cancellation error."""
    error_weight = F.when(log_odds > 0, 1 - outcome).otherwise(outcome)
    return F.log1p(F.exp(-F.abs(log_odds))) + error_weight * F.abs(log_odds)


def bitset_word_index(bit_index: Column) -> Column:
    """Return the index of the 64-bit bitset word that contains a non-negative `bit_index`."""
    return F.floor(bit_index / WORD_BITS)


def bitset_word_mask(bit_index: Column) -> Column:
    """Return the mask that selects `bit_index` within its 64-bit word."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % WORD_BITS).cast("int")
    )


def array_sum(values: Column) -> Column:
    """Return the sum of an array's non-null elements as a double."""
    return F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0))
    )


def array_mean(values: Column) -> Column:
    """Return the mean of an array's non-null elements, or null if there are none."""
    # A one-element transform binds the array to a lambda variable so it is evaluated only once.
    wrapped = F.array(F.array_compact(values))
    return F.transform(
        wrapped, lambda xs: F.try_divide(array_sum(xs), F.array_size(xs))
    )[0]


def count_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the array elements that satisfy `predicate`."""
    return F.array_size(F.filter(values, predicate))


def indexes_where(
    values: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the 0-based indexes where `predicate(element, index)` is true, in ascending order."""
    return F.array_compact(
        F.transform(values, lambda x, index: F.when(predicate(x, index), index))
    )


def lag_array(values: Column, offset: int = 1) -> Column:
    """Prepend `offset` nulls, so zipping with the original pairs each element with its lag."""
    return F.concat(F.array_repeat(F.lit(None), offset), values)
