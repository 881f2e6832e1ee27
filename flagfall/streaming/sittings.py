"""Sessionize each player's live moves.

A session window would have to hold every ply of a session to count them exactly, and a bot's
session never ends. So the counts are made additive. Time is bucketed into slots as long as the
session gap, so a slot's moves all belong to one session. A game or ply counts once in every slot
in which it occurs, and each such slot after its first also yields a *correction* that references
the previous one. A session's distinct count is the sum over its slots, minus the corrections that
have both slots inside it.

One stream keeps state per game and computes the count deltas, and a second keeps state per player
and aggregates them. Neither reprocesses a session's earlier plies.
"""

import uuid
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flagfall.functions.feed import MICROS_PER_SECOND
from flagfall.functions.games import is_known, player_name
from flagfall.session import register_module_by_value
from flagfall.sources.files import join_path, make_folder, list_matching_names, publish
from flagfall.sources.schemas import LIVE_PLIES_SCHEMA
from flagfall.sources.scratch import scratch_folder
from flagfall.sources.tables import load_live_plies
from flagfall.streaming.change_log import ChangeLog
from flagfall.streaming.job import KeyedStateJob, arrival_by_receipt_time, replay
from flagfall.streaming.state import prefilter_min_max_rows, apply_with_state

register_module_by_value(__name__)

GAP_SECONDS = 600
_GAP_MICROS = GAP_SECONDS * MICROS_PER_SECOND
# Counts for a span of play if both slots are equal, otherwise negative corrections for duplicates.
_COUNTS_SCHEMA = "earlier bigint, slot bigint, start bigint, end bigint, n_games bigint, n_moves bigint"
_SESSION_SCHEMA = "start bigint, end bigint, n_games bigint, n_moves bigint"


class SittingStream(KeyedStateJob):
    """Sessionize player moves with a ten-minute gap, counting distinct games and plies.

    This is the first of the two streams. It aggregates its deltas per player and slot, which
    reduces a busy account to a few rows, and passes them to the second stream as files.
    """

    feed_schema = LIVE_PLIES_SCHEMA
    output_mode = "append"

    def __init__(
        self, spark: SparkSession, store_dir: str, state_partitions: int | None = None
    ):
        super().__init__(spark, store_dir, state_partitions)
        self._totals = _SessionTotals(spark, self.path("totals"), state_partitions)
        self.queries: list[StreamingQuery] = []

    def prepare(self, feed: DataFrame) -> DataFrame:
        played_micros = F.unix_micros("played_at")
        plies = feed.filter(
            is_known(F.col("username")) & played_micros.isNotNull()
        ).select(
            player_name(F.col("username")).alias("player"),
            "site",
            (played_micros - F.pmod(played_micros, F.lit(_GAP_MICROS))).alias("slot"),
            "move_index",
            played_micros.alias("played"),
        )
        plies = prefilter_min_max_rows(plies, plies.columns[:-1], "played").drop("slot")
        return apply_with_state(
            plies,
            ["player", "site"],
            _update_slot_counts,
            "slot bigint, ply int",
            _COUNTS_SCHEMA,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        staging_path = join_path(self.path("drafts"), uuid.uuid4().hex)
        batch_df.groupBy("player", "earlier", "slot").agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("n_games").alias("n_games"),
            F.sum("n_moves").alias("n_moves"),
        ).write.parquet(staging_path)
        # A retried batch produces the same deltas, which must not be published twice.
        if not list_matching_names(
            self.spark, path := join_path(self.path("changes"), str(batch_id))
        ):
            publish(self.spark, staging_path, path)

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Start both streams and return the second. Use `queries` to monitor or stop both."""
        make_folder(self.spark, self.path("changes"))
        self.queries = [super().start(landing_dir, interval, max_files)]
        if not interval:
            self.queries[0].awaitTermination()
        self.queries.append(self._totals.start(self.path("changes"), interval))
        return self.queries[-1]

    def result(self) -> DataFrame:
        return self._totals.result()


class _SessionTotals(KeyedStateJob):
    """Aggregate deltas into sessions. A session merged into another gets a zero-move tombstone."""

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, store_dir: str, state_partitions: int | None
    ):
        super().__init__(spark, store_dir, state_partitions)
        self.feed_schema = StructType.fromDDL(f"player string, {_COUNTS_SCHEMA}")
        self._sittings = ChangeLog(
            spark,
            self.path("sittings"),
            f"player string, {_SESSION_SCHEMA}",
            key=("player", "start"),
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return apply_with_state(
            feed.drop("earlier", "slot"),
            ["player"],
            _merge_sessions,
            _COUNTS_SCHEMA,
            _SESSION_SCHEMA,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._sittings.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return (
            self._sittings.current()
            .filter(F.col("n_moves") > 0)
            .select(
                "player",
                F.timestamp_micros("start").alias("session_start"),
                F.timestamp_micros("end").alias("session_end"),
                "n_games",
                "n_moves",
            )
        )


def _slot_start(micros: int) -> int:
    return micros - micros % _GAP_MICROS


def _update_slot_counts(
    seen: list[tuple], arrived: Iterator[tuple]
) -> tuple[list[tuple], list[tuple]]:
    """Record the slots in which a player's plies of one game occur, and emit the count deltas."""
    occurrences, spans = set(seen), {}
    for ply, played_micros in arrived:
        slot = _slot_start(played_micros)
        occurrences.add((slot, ply))
        start, end = spans.get((slot, slot), (played_micros, played_micros))
        spans[slot, slot] = min(start, played_micros), max(end, played_micros)
    game_deltas = _count_occurrences((slot, 0) for slot, _ in occurrences)
    move_deltas = _count_occurrences(occurrences)
    game_deltas.subtract(_count_occurrences((slot, 0) for slot, _ in seen))
    move_deltas.subtract(_count_occurrences(seen))
    changed = [
        s
        for s in game_deltas.keys() | move_deltas.keys()
        if game_deltas[s] or move_deltas[s] or s in spans
    ]
    return sorted(occurrences), [
        (*s, *spans.get(s, s), game_deltas[s], move_deltas[s]) for s in changed
    ]


def _count_occurrences(occurrences: Iterable[tuple[int, int]]) -> Counter:
    ordered = sorted({(item, slot) for slot, item in occurrences})
    counts = Counter((slot, slot) for _, slot in ordered)
    counts.subtract((a[1], b[1]) for a, b in pairwise(ordered) if a[0] == b[0])
    return counts


def _merge_sessions(
    kept: list[tuple], arrived: Iterator[tuple]
) -> tuple[list[tuple], list[tuple]]:
    """Update a player's sessions and cross-session corrections, and emit the changed sessions."""
    # A span starts and ends in one slot; a correction runs from its earlier slot to its later one.
    deltas = (
        (_slot_start(start), _slot_start(end), start, end, *counts)
        for start, end, *counts in arrived
    )
    spans = []
    game_corrections = Counter()
    move_corrections = Counter()
    for earlier, slot, start, end, n_games, n_moves in chain(kept, deltas):
        if earlier == slot:
            spans.append([start, end, n_games, n_moves])
        else:
            game_corrections[earlier, slot] += n_games
            move_corrections[earlier, slot] += n_moves

    sessions: list[list[int]] = []

    def add_counts(index: int, n_games: int, n_moves: int) -> None:
        sessions[index][2] += n_games
        sessions[index][3] += n_moves

    for start, end, *counts in sorted(spans):
        if not sessions or start - sessions[-1][1] > _GAP_MICROS:
            sessions.append([start, end, 0, 0])
        sessions[-1][1] = max(sessions[-1][1], end)
        add_counts(-1, *counts)

    cross_session_corrections = []
    first_slots = [_slot_start(start) for start, *_ in sessions]
    for slots in sorted(game_corrections):
        index, counts = bisect_right(first_slots, slots[0]) - 1, (
            game_corrections[slots],
            move_corrections[slots],
        )
        if index >= 0 and slots[1] <= sessions[index][1]:
            add_counts(index, *counts)
        elif any(counts):
            cross_session_corrections.append((*slots, *slots, *counts))

    before = {row[2]: row[2:] for row in kept if row[0] == row[1]}
    after = {start: (start, start, 0, 0) for start in before} | {
        s[0]: tuple(s) for s in sessions
    }
    changed = [row for start, row in after.items() if row != before.get(start)]
    return [
        (0, 0, *session) for session in sessions
    ] + cross_session_corrections, changed


def run_stream_player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the live feed and return each player's sessions."""
    job = SittingStream(spark, scratch_folder(spark, "sitting-stream"))
    return replay(job, load_live_plies(spark, data_dir), arrival_by_receipt_time())
