"""Resumable multi-year backfill of the four recurring reports."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.periods import extract_year
from flagfall.operators.frames import union_by_name, with_period
from flagfall.plans.reports.accuracy import ACCURACY_BY_STAGE, ACCURACY_BY_TIME
from flagfall.plans.reports.blunders import BLUNDERS_BY_YEAR
from flagfall.plans.reports.report import Report
from flagfall.plans.reports.rollup import (
    period_report_from,
    stage_report_from,
    staged_accuracy_sums,
)
from flagfall.plans.reports.speeds import TIME_CONTROL_SHARE
from flagfall.session import map_concurrently
from flagfall.sources.archive import DEFAULT_LAYOUT
from flagfall.sources.csv_files import write_report
from flagfall.sources.files import join_path, make_folder, write_marker
from flagfall.sources.scratch import materialize, scratch_folder
from flagfall.sources.tables import open_games, table_path

MANIFEST = "manifest"
_MANIFEST_SCHEMA = "report string, year int, n_rows bigint, n_counted bigint"


@dataclass(frozen=True)
class _YearlyReport:
    """A report and its backfill configuration.

    `dated_by` is the column whose values start with the year, `counted` is the column summed for
    the manifest, and `derive` builds the report's rows from the scan result.
    """

    report: Report
    dated_by: str
    counted: str
    derive: Callable[[DataFrame], DataFrame] = lambda scanned: scanned

    def write(self, scanned: DataFrame, years: Sequence[int], output_dir: str) -> None:
        """Overwrite each year's output, writing only a header for years with no rows."""
        report_df = materialize(self.derive(scanned))
        row_year = extract_year(F.col(self.dated_by).cast("string"))
        years_with_data = report_df.agg(F.collect_set(row_year)).first()[0]

        def write_year(year: int) -> None:
            year_dir = join_path(output_dir, str(year))
            if year in years_with_data:
                self.report.save(
                    report_df.filter(row_year == year), year_dir, keep_others=False
                )
            else:
                header = [
                    name for name in report_df.columns if name != self.report.split_by
                ]
                write_report(
                    report_df.select(header).limit(0), self.report.path(year_dir)
                )

        map_concurrently(report_df.sparkSession, write_year, years)

    def record(
        self, spark: SparkSession, years: Sequence[int], output_dir: str
    ) -> None:
        """Read back the written files and record their row counts and totals in the manifest."""
        written_df = union_by_name(
            with_period(
                self.report.load(spark, join_path(output_dir, str(year))),
                "folder",
                year,
            )
            for year in years
        )
        totals = written_df.groupBy("folder").agg(F.count("*"), F.sum(self.counted))
        totals_by_year = {
            year: (n_rows, n_counted) for year, n_rows, n_counted in totals.collect()
        }
        name = self.report.name
        manifest_dir = join_path(output_dir, MANIFEST)
        for year in years:
            n_rows, n_counted = totals_by_year.get(year, (0, 0))
            entry = {
                "report": name,
                "year": year,
                "n_rows": n_rows,
                "n_counted": n_counted,
            }
            write_marker(spark, manifest_dir, f"{year}-{name}.json", entry)


# Reports grouped by the builder that scans the games for them. The accuracy reports share a
# builder so that plies are parsed only once.
_REPORTS_BY_BUILDER = {
    TIME_CONTROL_SHARE.build: [_YearlyReport(TIME_CONTROL_SHARE, "year", "count")],
    BLUNDERS_BY_YEAR.build: [_YearlyReport(BLUNDERS_BY_YEAR, "Date", "TotalGames")],
    staged_accuracy_sums: [
        _YearlyReport(ACCURACY_BY_TIME, "period", "n_moves", period_report_from),
        _YearlyReport(ACCURACY_BY_STAGE, "year", "n_moves", stage_report_from),
    ],
}


def list_archived_years(games: DataFrame) -> list[int]:
    """Return the years that have games, in ascending order."""
    years = games.select(extract_year(F.col("archive_month"))).distinct().collect()
    return sorted(year for (year,) in years)


def backfill_reports(
    spark: SparkSession,
    source: str,
    years: Iterable[int],
    output_dir: str,
    *,
    layout: str = DEFAULT_LAYOUT,
    years_per_pass: int = 1,
) -> DataFrame:
    """Write each report for each year to `<output_dir>/<year>/<report>`; return the manifest.

    An output is added to the manifest only after it has been written and read back. A restart
    skips outputs in the manifest and overwrites the rest. A larger `years_per_pass` means fewer
    scans of a source that is not partitioned by month, but more work lost on interruption.
    """
    years = sorted(set(years))
    completed = {
        (entry.report, entry.year)
        for entry in _read_manifest(spark, output_dir).collect()
    }

    def get_pending_years(
        output: _YearlyReport, candidate_years: Iterable[int]
    ) -> list[int]:
        return [
            year
            for year in candidate_years
            if (output.report.name, year) not in completed
        ]

    def write_and_record(
        output: _YearlyReport, scanned: DataFrame, scanned_years: Sequence[int]
    ) -> None:
        if pending_years := get_pending_years(output, scanned_years):
            output.write(scanned, pending_years, output_dir)
            output.record(spark, pending_years, output_dir)

    def backfill_outputs(builder: Callable[[DataFrame], DataFrame]) -> None:
        outputs = _REPORTS_BY_BUILDER[builder]
        pending_years = sorted(
            {year for output in outputs for year in get_pending_years(output, years)}
        )
        for year_batch in batched(pending_years, years_per_pass):
            scanned = materialize(
                builder(open_games(spark, source, year_batch, layout))
            )
            map_concurrently(
                spark,
                partial(write_and_record, scanned=scanned, scanned_years=year_batch),
                outputs,
            )

    map_concurrently(spark, backfill_outputs, _REPORTS_BY_BUILDER)
    return _read_manifest(spark, output_dir)


def _read_manifest(spark: SparkSession, output_dir: str) -> DataFrame:
    manifest_dir = join_path(output_dir, MANIFEST)
    make_folder(spark, manifest_dir)
    return spark.read.schema(_MANIFEST_SCHEMA).json(manifest_dir)


def run_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the first year, stop, resume for all years, and return the manifest."""
    source = table_path(data_dir, "games")
    output_dir = scratch_folder(spark, "backfill")
    years = list_archived_years(open_games(spark, source))
    backfill_reports(spark, source, years[:1], output_dir)
    return backfill_reports(
        spark, source, years, output_dir, years_per_pass=max(len(years), 1)
    )
