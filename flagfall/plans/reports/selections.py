"""Reports aggregated over a selection of months: a single month, a quarter or a glob pattern."""

from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.operators.frames import union_by_name
from flagfall.plans.reports.accuracy import (
    ACCURACY_BY_STAGE,
    ACCURACY_BY_TIME,
    ACCURACY_BY_TIME_200,
    accuracy_by_time,
)
from flagfall.plans.reports.blunders import BLUNDERS_BY_YEAR
from flagfall.plans.reports.speeds import TIME_CONTROL_SHARE, time_control_share
from flagfall.session import map_concurrently
from flagfall.sources.archive import (
    DEFAULT_LAYOUT,
    repartition_by_month_if_needed,
    write_by_month,
)
from flagfall.sources.files import join_path
from flagfall.sources.scratch import scratch_folder
from flagfall.sources.tables import load_games

SELECTION_REPORTS = {
    report.name: report
    for report in (
        TIME_CONTROL_SHARE.unsplit(partial(time_control_share, yearly=False)),
        BLUNDERS_BY_YEAR,
        ACCURACY_BY_TIME.unsplit(accuracy_by_time),
        ACCURACY_BY_TIME_200,
        replace(ACCURACY_BY_STAGE, single_file=True),
    )
}
DEFAULT_SELECTIONS = ("2023-01", "2023q1", "2017*", "*")


def write_selection_report(
    spark: SparkSession,
    source: str,
    report_name: str,
    selection: str,
    output_dir: str,
    layout: str = DEFAULT_LAYOUT,
) -> DataFrame:
    """Overwrite the single CSV file in `<output_dir>/<selection>/<report_name>` and read it back.

    Only the selected archive months are read. If none match, the file contains only a header.
    Each `*` in `selection` is replaced with `x` in the directory name.
    """
    selection_dir = join_path(output_dir, selection.replace("*", "x"))
    return SELECTION_REPORTS[report_name].produce(
        spark, source, [selection], selection_dir, layout
    )


def run_period_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both accuracy reports for a month, a quarter, a year glob and the whole archive."""
    archive = scratch_folder(spark, "archive")
    output_dir = scratch_folder(spark, "reports")
    write_by_month(repartition_by_month_if_needed(load_games(spark, data_dir)), archive)

    def write_and_label_report(job: tuple[str, str]) -> DataFrame:
        selection, report_name = job
        return write_selection_report(
            spark, archive, report_name, selection, output_dir
        ).select(
            F.lit(selection).alias("selection"),
            F.lit(report_name).alias("report"),
            F.col("elo_band").cast("string"),
            "time_bin",
            "avg_accuracy",
            "n_moves",
        )

    jobs = product(
        DEFAULT_SELECTIONS, (ACCURACY_BY_TIME.name, ACCURACY_BY_TIME_200.name)
    )
    return union_by_name(map_concurrently(spark, write_and_label_report, jobs))
