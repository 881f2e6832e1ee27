"""Load new PGN dumps into a monthly archive and refresh its saved reports.

Each load is staged in its own directory under `<archive>/_loads`, named by a checksum of its dumps.
The archive and reports are modified only after the load's plan is written there, and every step
from then on is idempotent. An interrupted load is therefore completed by the next one, and
reloading the same dumps is a no-op. Only one load may run at a time.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.games import is_known
from flagfall.functions.periods import extract_year
from flagfall.operators.frames import union_by_name
from flagfall.operators.games import with_year
from flagfall.operators.skew import lookup_join
from flagfall.plans.archive.ingest import (
    RECORD_KEY,
    STORED_RECORDS_SCHEMA,
    parse_for_storage,
)
from flagfall.plans.reports.accuracy import ACCURACY_BY_TIME
from flagfall.plans.reports.blunders import BLUNDERS_BY_YEAR
from flagfall.plans.reports.speeds import TIME_CONTROL_SHARE
from flagfall.session import map_concurrently
from flagfall.sources.archive import (
    MonthlyArchive,
    repartition_by_month_if_needed,
    repartition_by_month,
    write_by_month,
)
from flagfall.sources.files import (
    file_sizes,
    join_path,
    make_folder,
    list_matching_names,
    publish,
    read_marker,
    write_marker,
)
from flagfall.sources.pgn import split_records
from flagfall.sources.scratch import materialize, scratch_folder, materialize_as_parquet
from flagfall.sources.screened import ACCEPTED, QUARANTINED, ValidationTables
from flagfall.sources.tables import load_games, load_pgn_dumps

MAINTAINED_REPORTS = (TIME_CONTROL_SHARE, BLUNDERS_BY_YEAR, ACCURACY_BY_TIME)
REPEAT = "repeated_site"
UNIDENTIFIED = "unidentified_site"

_PLAN, _DONE = "plan.json", "done.json"
_REASON_BY_METRIC = {
    "n_added": None,
    "n_repeats": REPEAT,
    "n_unidentified": UNIDENTIFIED,
}


class DumpLoader:
    """Keeps the archive in `archive_dir` and the `MAINTAINED_REPORTS` in `report_dir` in sync."""

    def __init__(self, spark: SparkSession, archive_dir: str, report_dir: str):
        self._spark, self._report_dir = spark, report_dir
        self._archive_dir = archive_dir
        self._loads = join_path(archive_dir, "_loads")
        self._archive = MonthlyArchive(spark, archive_dir)

    def save_reports(self) -> None:
        """Build and save the reports from the full archive. Required once before the first load."""
        games = self._archive.read_matching()
        map_concurrently(
            self._spark,
            lambda r: r.publish(games, self._report_dir),
            MAINTAINED_REPORTS,
        )

    def load(self, dumps: DataFrame) -> DataFrame:
        """Append games whose site is not yet archived, and refresh reports for the affected years.

        Records are deduplicated by site, keeping the first by dump and record number. Existing
        games are never modified. Returns the load's counts and the saved reports' totals per year.
        """
        for name in list_matching_names(self._spark, join_path(self._loads, "*")):
            self._finish(join_path(self._loads, name))
        load_dir = self._folder(dumps)
        if not self._has(load_dir, _PLAN):
            self._plan(dumps, load_dir)
            self._finish(load_dir)
        return self._summary(read_marker(self._spark, load_dir, _PLAN)["years"])

    def quarantine(self, dumps: DataFrame) -> DataFrame:
        """Return the records rejected when these dumps were loaded, with `dump_id` and `reason`."""
        return self._records(self._folder(dumps)).read(QUARANTINED)

    def _folder(self, dumps: DataFrame) -> str:
        content_hash = F.xxhash64("dump_id", "archive_month", "pgn").cast("decimal(20)")
        n_dumps, checksum = dumps.agg(F.count("*"), F.sum(F.abs(content_hash))).first()
        return join_path(self._loads, f"{n_dumps}-{int(checksum or 0):x}")

    def _has(self, load_dir: str, marker: str) -> bool:
        return bool(list_matching_names(self._spark, join_path(load_dir, marker)))

    def _records(
        self, load_dir: str, attempt_id: str | None = None
    ) -> ValidationTables:
        attempt_id = attempt_id or read_marker(self._spark, load_dir, _PLAN)["attempt"]
        return ValidationTables(
            self._spark, join_path(load_dir, attempt_id), STORED_RECORDS_SCHEMA
        )

    def _plan(self, dumps: DataFrame, load_dir: str) -> None:
        tables = self._records(load_dir, attempt_id := uuid.uuid4().hex)
        classified = _classify_records(dumps, self._archive.read_matching())
        tables.write(repartition_by_month(classified), accept=F.isnull("reason"))
        counts = [
            F.count_if(F.col("reason").eqNullSafe(reason)).alias(metric)
            for metric, reason in _REASON_BY_METRIC.items()
        ]
        yearly_counts = with_year(tables.read()).groupBy("year").agg(*counts).collect()
        # Back up the blunder report: all years share one file, so a failed rewrite could lose them.
        BLUNDERS_BY_YEAR.save(
            BLUNDERS_BY_YEAR.load(self._spark, self._report_dir), load_dir
        )
        plan = {
            "attempt": attempt_id,
            "years": [row.asDict() for row in yearly_counts if any(row[1:])],
        }
        write_marker(self._spark, load_dir, _PLAN, plan)

    def _finish(self, load_dir: str) -> None:
        if self._has(load_dir, _DONE) or not self._has(load_dir, _PLAN):
            return
        staged_glob = join_path(
            self._records(load_dir).path(ACCEPTED), "archive_month=*", "part-*"
        )
        for path in file_sizes(self._spark, staged_glob):
            partition, name = path.split("/")[-2:]
            make_folder(self._spark, join_path(self._archive_dir, partition))
            publish(self._spark, path, join_path(self._archive_dir, partition, name))
        yearly_counts = read_marker(self._spark, load_dir, _PLAN)["years"]
        if affected_years := [
            counts["year"] for counts in yearly_counts if counts["n_added"]
        ]:
            self._recount(affected_years, BLUNDERS_BY_YEAR.load(self._spark, load_dir))
        write_marker(self._spark, load_dir, _DONE, {})

    def _recount(self, years: Sequence[int], old_blunders: DataFrame) -> None:
        games = self._archive.read_years(years)

        def refresh_report(report) -> None:
            if report is BLUNDERS_BY_YEAR:
                unchanged = old_blunders.filter(~F.col("Date").cast("int").isin(*years))
                report.save(
                    union_by_name([unchanged, report.build(games)]), self._report_dir
                )
            else:
                report.publish(games, self._report_dir)

        map_concurrently(self._spark, refresh_report, MAINTAINED_REPORTS)

    def _summary(self, yearly_counts: list[dict]) -> DataFrame:
        shares, blunders, accuracy = (
            r.load(self._spark, self._report_dir) for r in MAINTAINED_REPORTS
        )
        schema = ", ".join(
            ["year int", *(f"{name} long" for name in _REASON_BY_METRIC)]
        )
        metrics = self._spark.createDataFrame(yearly_counts, schema).withColumn(
            "n_before", -F.col("n_added")
        )
        for df, date_col, count, name in (
            (self._archive.read_matching(), "archive_month", F.lit(1), "n_before"),
            (shares, "year", F.col("count"), "n_appearances"),
            (blunders, "Date", F.col("TotalBlunders"), "n_blunders"),
            (accuracy, "period", F.col("n_moves"), "n_moves"),
        ):
            year = extract_year(F.col(date_col).cast("string")).alias("year")
            metrics = metrics.unionByName(df.select(year, count.alias(name)), True)
        metric_names = (
            "n_before",
            *_REASON_BY_METRIC,
            "n_appearances",
            "n_blunders",
            "n_moves",
        )
        sums = [F.zeroifnull(F.sum(name)).alias(name) for name in metric_names]
        return materialize(metrics.groupBy("year").agg(*sums))


def _classify_records(dumps: DataFrame, games: DataFrame) -> DataFrame:
    """Return all dump records with a rejection `reason`, which is null for records to be added.

    Both sides of the site anti-join are narrow and pre-aggregated, so duplicates cannot skew it.
    """
    site, reason = F.col("site"), F.col("reason")
    parsed = materialize_as_parquet(parse_for_storage(split_records(dumps)), "records")
    first_records = (
        parsed.filter(reason.isNull() & is_known(site))
        .groupBy(site)
        .agg(F.min(F.struct(*RECORD_KEY)).alias("first"))
        .join(games.select(site).distinct(), "site", "left_anti")
    )
    new_keys = materialize(first_records.select("first.*", F.lit(True).alias("is_new")))
    site_reason = F.when(~is_known(site), UNIDENTIFIED).when(F.isnull("is_new"), REPEAT)
    flagged = lookup_join(parsed, new_keys, RECORD_KEY, "site")
    return flagged.withColumn("reason", F.coalesce(reason, site_reason)).select(
        *STORED_RECORDS_SCHEMA.names
    )


def run_dump_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive and its reports, load the dumps, and return each year's totals."""
    archive_dir = scratch_folder(spark, "archive")
    write_by_month(
        repartition_by_month_if_needed(load_games(spark, data_dir)), archive_dir
    )
    loader = DumpLoader(spark, archive_dir, scratch_folder(spark, "reports"))
    loader.save_reports()
    return loader.load(load_pgn_dumps(spark, data_dir))
