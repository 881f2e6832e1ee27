"""Live feed monitors: time-trouble alerts and sliding-window blunder rates."""

from collections import Counter
from collections.abc import Iterator
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.feed import MICROS_PER_SECOND, delay_seconds, is_on_time
from flagfall.functions.games import player_name, side_name
from flagfall.functions.movetext import is_analysed
from flagfall.functions.time_controls import in_time_trouble
from flagfall.operators.frames import filter_without_pushdown
from flagfall.operators.games import with_time_control
from flagfall.operators.plies import annotate_plies
from flagfall.session import register_module_by_value
from flagfall.sources.schemas import LIVE_PLIES_SCHEMA
from flagfall.sources.scratch import materialize, scratch_folder
from flagfall.sources.tables import load_live_plies
from flagfall.streaming.change_log import BatchTable, ChangeLog
from flagfall.streaming.job import KeyedStateJob, arrival_by_receipt_time, replay
from flagfall.streaming.state import prefilter_min_max_rows, apply_with_state

register_module_by_value(__name__)

PLIES_PER_STATE = 256
_SLIDE_MICROS = 300 * MICROS_PER_SECOND


class TimeTroubleAlertStream(KeyedStateJob):
    """Emits one alert per game and side whose clock falls below a tenth of the base time.

    The alert describes the earliest matching ply and is updated if an earlier ply arrives late.
    This is a streaming min aggregation, with one small state row per alert.
    """

    feed_schema = LIVE_PLIES_SCHEMA

    def __init__(
        self, spark: SparkSession, store_dir: str, state_partitions: int | None = None
    ):
        super().__init__(spark, store_dir, state_partitions)
        self._alerts = ChangeLog(
            spark,
            self.path("alerts"),
            "site string, side string, move_index int, clock_seconds int, played_at timestamp, "
            "player string",
            key=("site", "side"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        time_trouble_df = filter_without_pushdown(
            annotate_plies(with_time_control(stream_df)),
            in_time_trouble(F.col("clock_seconds"), F.col("base")),
        )
        message = F.struct(
            "move_index", "message_id", "clock_seconds", "played_at", "username"
        )
        return (
            time_trouble_df.groupBy(
                "site", side_name(F.col("move_index")).alias("side")
            )
            .agg(F.min(message).alias("earliest"))
            .select("site", "side", "earliest.*")
            .withColumn("player", player_name(F.col("username")))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._alerts.current()


class BlunderWindowStream(KeyedStateJob):
    """Computes the blunder rate of evaluated plies per speed over sliding windows.

    Windows are ten minutes long and slide every five minutes. A message is on time if it was
    received within ten minutes of being played; all others go to a side table. Lateness is checked
    per message because a watermark would depend on batch boundaries.

    Each ply is counted using its on-time message with the lowest id. If a lower id arrives later,
    the previous message is retracted from its windows: the stateful operator emits signed deltas,
    which a streaming aggregation sums.
    """

    feed_schema = LIVE_PLIES_SCHEMA

    def __init__(
        self, spark: SparkSession, store_dir: str, state_partitions: int | None = None
    ):
        super().__init__(spark, store_dir, state_partitions)
        # This check guards chained stateful operators against late rows, but no watermark is set.
        self.settings[
            "spark.sql.streaming.statefulOperator.checkCorrectness.enabled"
        ] = False
        self._late = BatchTable(spark, self.path("late"), LIVE_PLIES_SCHEMA)
        self._windows = ChangeLog(
            spark,
            self.path("windows"),
            "window_start timestamp, speed string, n_moves bigint, n_blunders bigint",
            key=("window_start", "speed"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        on_time = is_on_time(delay_seconds(F.col("played_at"), F.col("received_at")))
        played_micros = F.unix_micros("played_at")
        slide_start = F.col("slide")
        messages_df = annotate_plies(
            with_time_control(stream_df.filter(on_time))
        ).select(
            "site",
            F.floor(F.col("move_index") / PLIES_PER_STATE).alias("block"),
            "move_index",
            "message_id",
            is_analysed(F.col("move_text")).alias("analysed"),
            (played_micros - F.pmod(played_micros, F.lit(_SLIDE_MICROS))).alias(
                "slide"
            ),
            "speed",
            "is_blunder",
        )
        deltas_df = apply_with_state(
            prefilter_min_max_rows(messages_df, ["site", "move_index"], "message_id"),
            ["site", "block"],
            _update_blunder_counts,
            "move_index int, message_id bigint, analysed boolean, slide bigint, speed string, "
            "is_blunder boolean",
            "slide bigint, speed string, is_blunder boolean, change bigint",
        )
        windows_df = (
            deltas_df.withColumn(
                "start", F.explode(F.array(slide_start, slide_start - _SLIDE_MICROS))
            )
            .groupBy(F.timestamp_micros("start").alias("window_start"), "speed")
            .agg(
                F.sum("change").alias("n_moves"),
                F.sum(F.col("change") * F.col("is_blunder").cast("int")).alias(
                    "n_blunders"
                ),
            )
        )
        return windows_df.unionByName(
            stream_df.filter(~on_time), allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        is_late = F.isnull("window_start")
        self._late.write(batch_df.filter(is_late), batch_id)
        self._windows.write(batch_df.filter(~is_late), batch_id)

    def late_messages(self) -> DataFrame:
        """Read the side table of messages that were not on time."""
        return self._late.read()

    def result(self) -> DataFrame:
        windows_df = self._windows.current().filter(F.col("n_moves") > 0)
        return windows_df.withColumn(
            "blunder_rate", F.col("n_blunders") / F.col("n_moves")
        )


def _update_blunder_counts(
    kept: list[tuple], arrived: Iterator[tuple]
) -> tuple[list[tuple], list[tuple]]:
    """Keep the message with the lowest id per ply and emit the resulting count deltas."""
    earliest_by_ply: dict[int, tuple] = {}
    for message in chain(kept, arrived):
        earliest_by_ply[message[0]] = min(
            message, earliest_by_ply.get(message[0], message)
        )
    new_state = sorted(earliest_by_ply.values())
    deltas = Counter()
    for messages, sign in (new_state, 1), (kept, -1):
        for _, _, analysed, *group_key in messages:
            deltas[*group_key] += sign * analysed
    return new_state, [
        (*group_key, delta) for group_key, delta in deltas.items() if delta
    ]


def run_stream_time_trouble_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the live feed and return one alert per side that gets into time trouble."""
    job = TimeTroubleAlertStream(spark, scratch_folder(spark, "alert-stream"))
    return replay(job, load_live_plies(spark, data_dir), arrival_by_receipt_time())


def run_stream_blunder_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the live feed and return blunder rates per speed over sliding ten-minute windows."""
    job = BlunderWindowStream(spark, scratch_folder(spark, "window-stream"))
    return replay(job, load_live_plies(spark, data_dir), arrival_by_receipt_time())
