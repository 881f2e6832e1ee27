"""Streaming jobs that compute live game scores and movetext, handling late and corrected plies.

Both jobs keep the latest message per ply in Spark's state store, so a batch updates only the games
for which it contains messages.
"""

from collections.abc import Iterator
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.games import side_name
from flagfall.operators.plies import annotate_plies, with_accuracy
from flagfall.session import register_module_by_value
from flagfall.sources.schemas import LIVE_PLIES_SCHEMA
from flagfall.sources.scratch import scratch_folder
from flagfall.sources.tables import load_live_plies
from flagfall.streaming.change_log import ChangeLog
from flagfall.streaming.job import KeyedStateJob, arrival_by_receipt_time, replay
from flagfall.streaming.state import prefilter_min_max_rows, apply_with_state

register_module_by_value(__name__)

SLOTS_PER_BLOCK = 16


def get_latest_plies_by_block(
    messages_df: DataFrame, *columns: str, context: int = 0
) -> DataFrame:
    """Collect the latest message for each ply into a `plies` array per `site` and `block`.

    A block has one slot per ply (null if the ply is missing), which makes this an ordinary streaming
    aggregation: resent messages are deduplicated before the shuffle, and state rows stay bounded.

    The array starts with the last `context` plies of the previous block.
    """
    index = F.col("move_index").cast("long")
    slot = F.col("slot")
    blocks = F.sequence(
        F.floor(index / SLOTS_PER_BLOCK), F.floor((index + context) / SLOTS_PER_BLOCK)
    )
    latest_per_slot = [
        F.max(F.when(slot == i, F.col("message")))
        for i in range(-context, SLOTS_PER_BLOCK)
    ]
    return (
        messages_df.withColumn(
            "message", F.struct("message_id", "move_index", *columns)
        )
        .withColumn("block", F.explode(blocks))
        .withColumn("slot", index - SLOTS_PER_BLOCK * F.col("block"))
        .groupBy("site", "block")
        .agg(F.array(latest_per_slot).alias("plies"))
    )


class MoveScoreStream(KeyedStateJob):
    """Tracks each side's accuracy, blunders and last clock as partial aggregates per block.

    Each block includes the preceding ply, so a late or corrected ply also rescores the next one.
    """

    feed_schema = LIVE_PLIES_SCHEMA

    def __init__(
        self, spark: SparkSession, store_dir: str, state_partitions: int | None = None
    ):
        super().__init__(spark, store_dir, state_partitions)
        self._scores = ChangeLog(
            spark,
            self.path("scores"),
            "site string, block bigint, side string, n_moves bigint, n_scored bigint, "
            "accuracy_sum double, n_blunders bigint, last_clock int",
            key=("site", "block"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = annotate_plies(stream_df)
        return get_latest_plies_by_block(
            parsed_df, "eval_pawns", "clock_seconds", "is_blunder", context=1
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        index = F.col("move_index")
        clock = F.col("clock_seconds")
        array_index = F.col("place")
        plies_df = (
            batch_df.select("*", F.posexplode("plies").alias("place", "ply"))
            .filter((array_index > 0) & F.col("ply").isNotNull())
            .withColumn("eval_before", F.get("plies", array_index - 1)["eval_pawns"])
            .select("site", "block", "ply.*", "eval_before")
        )
        scores_df = (
            with_accuracy(plies_df, "mover")
            .groupBy("site", "block", side_name(index).alias("side"))
            .agg(
                F.count("*").alias("n_moves"),
                F.count("accuracy").alias("n_scored"),
                F.sum("accuracy").alias("accuracy_sum"),
                F.count_if("is_blunder").alias("n_blunders"),
                F.max_by(clock, F.when(clock.isNotNull(), index)).alias("last_clock"),
            )
        )
        self._scores.write(scores_df, batch_id)

    def result(self) -> DataFrame:
        clock = F.col("last_clock")
        return (
            self._scores.current()
            .groupBy("site", "side")
            .agg(
                F.sum("n_moves").alias("n_moves"),
                F.sum("n_scored").alias("n_scored"),
                F.try_divide(F.sum("accuracy_sum"), F.sum("n_scored")).alias(
                    "avg_accuracy"
                ),
                F.sum("n_blunders").alias("n_blunders"),
                F.max_by(clock, F.when(clock.isNotNull(), F.col("block"))).alias(
                    "last_clock"
                ),
            )
        )


class GameAssemblyStream(KeyedStateJob):
    """Tracks each game's `status` and builds its archive-format movetext once it is `complete`.

    The status is `open` until the last ply has a result, then `gaps` while any ply is missing its
    text. The state holds one message per ply, so it is no larger than the resulting output row.
    """

    feed_schema = LIVE_PLIES_SCHEMA
    output_mode = "append"

    def __init__(
        self, spark: SparkSession, store_dir: str, state_partitions: int | None = None
    ):
        super().__init__(spark, store_dir, state_partitions)
        self._games = ChangeLog(
            spark,
            self.path("games"),
            "site string, last_index int, result string, n_missing int, status string, "
            "moves string",
            key=("site",),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        messages_df = stream_df.withColumn("has_result", F.isnotnull("result")).select(
            "site", "move_index", "message_id", "move_text", "has_result", "result"
        )
        games_df = apply_with_state(
            prefilter_min_max_rows(
                messages_df.fillna(""), ["site", "move_index"], "message_id"
            ),
            ["site"],
            _assemble_game,
            "move_index int, message_id bigint, text string, has_result boolean, result string",
            "last_index int, result string, n_missing bigint, status string, moves string",
        )
        return games_df.withColumn("n_missing", F.col("n_missing").try_cast("int"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._games.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._games.current()


def _assemble_game(
    kept: list[tuple], arrived: Iterator[tuple]
) -> tuple[list[tuple], list[tuple]]:
    latest_by_ply: dict[int, tuple] = {}
    for message in chain(kept, arrived):
        latest_by_ply[message[0]] = max(message, latest_by_ply.get(message[0], message))
    plies = sorted(latest_by_ply.values())
    last_index, _, _, has_result, result = plies[-1]
    move_texts = [text for _, _, text, *_ in plies if text]
    n_missing = last_index + 1 - len(move_texts)
    status = "open" if not has_result else "gaps" if n_missing else "complete"
    moves = " ".join([*move_texts, result]) if status == "complete" else None
    game = last_index, result if has_result else None, n_missing, status, moves
    return plies, [] if plies == kept else [game]


def run_stream_move_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the live feed and return each side's running accuracy, blunders and clock."""
    job = MoveScoreStream(spark, scratch_folder(spark, "score-stream"))
    return replay(job, load_live_plies(spark, data_dir), arrival_by_receipt_time())


def run_stream_game_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the live feed to build archive-format movetext and flag incomplete games."""
    job = GameAssemblyStream(spark, scratch_folder(spark, "assembly-stream"))
    return replay(job, load_live_plies(spark, data_dir), arrival_by_receipt_time())
