"""Labelled series for accuracy charts, built from the saved reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.ratings import LEVEL_NAMES, LEVEL_RANGES
from flagfall.plans.reports.accuracy import (
    ACCURACY_BY_TIME,
    ACCURACY_BY_TIME_200,
    NARROW_BAND_WIDTH,
)

# Lower bounds of the 200-point rating bands to chart.
CHARTED_BANDS = (800, 1000, 1400, 1800, 2200)


def accuracy_series(report: DataFrame, labels: Mapping[int | str, str]) -> DataFrame:
    """Filter an accuracy report to the rating bands in `labels` and add each band's label."""
    label = F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values())))[
        F.col("elo_band")
    ]
    leading_cols = report.columns[: report.columns.index("elo_band")]
    return report.filter(F.col("elo_band").isin(*labels)).select(
        *leading_cols, "elo_band", label.alias("label"), "time_bin", "avg_accuracy"
    )


def curves_by_band(
    report: DataFrame, bands: Sequence[int] = CHARTED_BANDS
) -> DataFrame:
    """Return chart series from the 200-point report, with labels such as `Elo 800-999`."""
    return accuracy_series(
        report, {low: f"Elo {low}-{low + NARROW_BAND_WIDTH - 1}" for low in bands}
    )


def curves_by_level(report: DataFrame) -> DataFrame:
    """Return chart series from the three-band report, labelled Beginner, Intermediate and Expert."""
    return accuracy_series(report, dict(zip(LEVEL_RANGES, LEVEL_NAMES)))


def run_accuracy_curves_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five labelled chart series from the saved 200-point report."""
    saved_report = ACCURACY_BY_TIME_200.run(spark, data_dir)
    return curves_by_band(saved_report)


def run_accuracy_curves_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled chart series per period and level from the saved reports."""
    saved_reports = ACCURACY_BY_TIME.run(spark, data_dir)
    return curves_by_level(saved_reports)
