"""Streaming jobs that update the blunder and accuracy reports as archive files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.periods import month_number
from flagfall.operators.plies import filter_rated_plies, filter_by_think_time
from flagfall.plans.moves.from_games import move_facts
from flagfall.plans.reports.blunders import blunders_by_period
from flagfall.plans.reports.rollup import ACCURACY_SUMS_SCHEMA, aggregate_accuracy_sums
from flagfall.sources.schemas import GAMES_SCHEMA
from flagfall.sources.scratch import scratch_folder
from flagfall.sources.tables import load_games
from flagfall.streaming.change_log import BatchTable, ChangeLog
from flagfall.streaming.job import SHUFFLE_PARTITIONS, StreamJob, replay


class BlunderReportStream(StreamJob):
    """Maintains the monthly blunder report as a streaming aggregation, writing only updated rows."""

    feed_schema = GAMES_SCHEMA
    output_mode = "update"
    # State is only fifteen rows per month, and games are partially aggregated before the shuffle.
    settings = {SHUFFLE_PARTITIONS: 1}

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        self._report = ChangeLog(
            spark,
            self.path("report"),
            "archive_month string, PlayerElo string, TimeControlLevel string, TotalGames bigint, "
            "TotalBlunders bigint, AverageBlunders double",
            key=("archive_month", "PlayerElo", "TimeControlLevel"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return blunders_by_period(stream_df, "archive_month")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._report.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._report.current()


class AccuracyReportStream(StreamJob):
    """Appends the moves of incoming games to a table and updates the yearly accuracy report."""

    feed_schema = GAMES_SCHEMA
    _CELL = ("year", "elo_band", "time_bin")

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        self._moves = BatchTable(
            spark,
            self.path("moves"),
            "game_id string, move_index int, player string, player_elo int, centipawns double, "
            "win_percent_before double, win_percent double, accuracy double, time_spent int, "
            "TimeControl string, game_stage string, year int",
        )
        self._report = ChangeLog(
            spark,
            self.path("report"),
            f"year int, {ACCURACY_SUMS_SCHEMA}",
            key=self._CELL,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return move_facts(stream_df, stages=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        plies_df = filter_by_think_time(
            filter_rated_plies(self._moves.write(batch_df, batch_id))
        )
        # Rewriting the full report is cheap: it has fewer than 200 rows per year.
        combined_df = self._report.current(before=batch_id).unionByName(
            aggregate_accuracy_sums(plies_df, "year")
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in combined_df.columns
            if name not in self._CELL
        ]
        self._report.write(combined_df.groupBy(*self._CELL).agg(*sum_exprs), batch_id)

    def moves(self) -> DataFrame:
        """Read the move table, with one row per ply of every analysed game ingested so far."""
        return self._moves.read()

    def result(self) -> DataFrame:
        avg_accuracy = F.try_divide("accuracy_sum", "n_scored").alias("avg_accuracy")
        return self._report.current().select(*self._CELL, avg_accuracy, "n_moves")


def run_stream_blunder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the games as a file stream and return the monthly blunder report."""
    job = BlunderReportStream(spark, scratch_folder(spark, "blunder-stream"))
    return replay(
        job, load_games(spark, data_dir), month_number(F.col("archive_month"))
    )


def run_stream_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the games as a file stream into a move table and return the yearly accuracy report."""
    job = AccuracyReportStream(spark, scratch_folder(spark, "accuracy-stream"))
    return replay(
        job, load_games(spark, data_dir), month_number(F.col("archive_month"))
    )
