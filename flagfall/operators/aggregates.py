"""Shares, exact quantiles and exact distinct counts, all computed from pre-aggregated rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALL = "ALL"


def group_total(count_col: str, *group_cols: str) -> Column:
    """Sum a pre-aggregated `count_col` per group, using a window to avoid a second scan."""
    return F.sum(count_col).over(Window.partitionBy(*group_cols))


def group_share(count_col: str, *group_cols: str) -> Column:
    """Return a pre-aggregated `count_col` as a fraction of its `group_total`."""
    return F.col(count_col) / group_total(count_col, *group_cols)


def rate(flag: Column | str) -> Column:
    """Return an aggregate expression for the fraction of rows where `flag` is true."""
    return F.count_if(flag) / F.count("*")


def histogram_percentiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str,
    percentiles: Mapping[str, int],
    *measures: Column,
) -> DataFrame:
    """Compute `measures` and exact percentiles per group from a histogram with one row per value.

    The pth percentile is the smallest value whose cumulative count reaches p percent of the total.
    Only distinct values are sorted, regardless of how many items they represent.
    """
    running_count = F.sum(count_col).over(
        Window.partitionBy(*group_cols).orderBy(value_col)
    )
    cumulative = histogram.withColumns(
        {"_seen": running_count, "_total": group_total(count_col, *group_cols)}
    )
    return cumulative.groupBy(*group_cols).agg(
        *measures,
        *(
            F.min(
                F.when(F.col("_seen") * 100 >= F.col("_total") * p, F.col(value_col))
            ).alias(name)
            for name, p in percentiles.items()
        ),
    )


def cube_with_distinct(
    df: DataFrame,
    dimensions: Sequence[str],
    counts: Mapping[str, Column],
    entity_col: str,
    distinct_count_col: str,
) -> DataFrame:
    """Build a cube of additive `counts` and exact distinct counts of non-null `entity_col` values.

    Dimensions must be non-null, low-cardinality strings. Rolled-up dimensions are labelled `ALL`.

    A standard cube with a distinct count shuffles every entity once per grouping set. Here entities
    are first grouped by footprint: the set of finest-grain cells they occur in. Entities with the
    same footprint occur in the same cube cells, so only footprints are cubed.
    """
    sums = [F.sum(name).alias(name) for name in counts]
    cells = F.collect_list(F.struct(*dimensions)).over(Window.partitionBy(entity_col))
    footprints = (
        df.groupBy(entity_col, *dimensions)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumn("_footprint", F.sort_array(cells))
        .groupBy("_footprint", *dimensions)
        .agg(*sums, F.count(entity_col).alias(distinct_count_col))
    )
    for name in dimensions:
        footprints = footprints.withColumn(name, F.explode(F.array(name, F.lit(ALL))))
    return (
        footprints.groupBy("_footprint", *dimensions)
        .agg(*sums, F.max(distinct_count_col).alias(distinct_count_col))
        .groupBy(*dimensions)
        .agg(*sums, F.sum(distinct_count_col).alias(distinct_count_col))
    )
