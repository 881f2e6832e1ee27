"""Report definition: the transformation that builds a report and its storage layout."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.sources.archive import DEFAULT_LAYOUT
from flagfall.sources.csv_files import read_report, write_report, write_reports_by
from flagfall.sources.files import file_sizes, join_path
from flagfall.sources.scratch import scratch_folder
from flagfall.sources.tables import open_games, table_path


@dataclass(frozen=True)
class Report:
    """A report saved as CSV in `<output_dir>/<name>`, sorted by `order`.

    If `split_by` is set, the output is partitioned by that column, with one file per partition. If
    some games may produce no report rows, `with_split` must add the partition column to the games.
    """

    name: str
    build: Callable[[DataFrame], DataFrame]
    schema: str
    order: tuple[str, ...]
    split_by: str | None = None
    with_split: Callable[[DataFrame], DataFrame] | None = None
    single_file: bool = True

    def unsplit(self, build: Callable[[DataFrame], DataFrame]) -> Self:
        """Return an unpartitioned copy that uses `build` and omits the first column, `split_by`."""
        return replace(
            self, build=build, schema=self.schema.split(", ", 1)[1], split_by=None
        )

    def path(self, output_dir: str) -> str:
        """Return the report's directory."""
        return join_path(output_dir, self.name)

    def save(self, df: DataFrame, output_dir: str, keep_others: bool = True) -> None:
        """Overwrite the saved report with `df`, the output of `build`.

        Existing `split_by` partitions absent from `df` are preserved unless `keep_others` is false.
        """
        if self.split_by:
            write_reports_by(
                df, self.path(output_dir), self.split_by, self.order, keep_others
            )
        else:
            write_report(df, self.path(output_dir), self.order, self.single_file)

    def load(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read all files of the saved report into one DataFrame."""
        return read_report(spark, self.path(output_dir), self.schema)

    def publish(self, games: DataFrame, output_dir: str) -> DataFrame:
        """Build and save the report, then read it back so the games are parsed only once.

        Every partition that has games is overwritten, with a header-only file if it has no rows.
        """
        spark = games.sparkSession
        report_df = self.build(games)
        file_glob = join_path(self.path(output_dir), "*=*", "part-*")
        old_files = file_sizes(spark, file_glob).keys()
        self.save(report_df, output_dir)
        if self.split_by and self.with_split:
            written = {
                path.split("/")[-2] for path in file_sizes(spark, file_glob) - old_files
            }
            empty_df = report_df.drop(self.split_by).limit(0)
            for partition in self._unfilled_splits(games, written):
                write_report(empty_df, join_path(self.path(output_dir), partition))
        return self.load(spark, output_dir)

    def _unfilled_splits(self, games: DataFrame, written: set[str]) -> list[str]:
        """Return the partition names (`<split_by>=<value>`) that have games but were not `written`.

        Partition values derive from the month, so the filter prunes months already reported.
        """
        partition = F.concat(
            F.lit(f"{self.split_by}="), F.col(self.split_by).cast("string")
        )
        unreported_games = self.with_split(games).filter(
            ~partition.isin(sorted(written))
        )
        return unreported_games.agg(F.collect_set(partition)).first()[0]

    def produce(
        self,
        spark: SparkSession,
        source: str,
        periods: Iterable[int | str] | None,
        output_dir: str,
        layout: str = DEFAULT_LAYOUT,
    ) -> DataFrame:
        """Publish the report for `periods` (see `open_games`), reading each month once."""
        return self.publish(open_games(spark, source, periods, layout), output_dir)

    def run(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Publish the report for all games in `data_dir` to a scratch directory."""
        source = table_path(data_dir, "games")
        output_dir = scratch_folder(spark, "reports")
        return self.produce(spark, source, None, output_dir)
