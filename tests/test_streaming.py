"""Tests for streaming jobs with late or out-of-order messages and many small micro-batches."""

import random
import re
from functools import partial

import pyarrow.parquet as pq
import pytest
from flagfall.streaming.change_log import BatchTable, ChangeLog
from flagfall.streaming.games import GameAssemblyStream, MoveScoreStream
from flagfall.streaming.monitors import BlunderWindowStream, TimeTroubleAlertStream
from flagfall.streaming.sittings import SittingStream
from tests.support.compare import assert_same_rows
from tests.support.rows import create_arrow_table, at, message, ply


class StreamingJobHarness:
    """Run a streaming job against a landing directory that tests write input files to."""

    def __init__(self, job_factory, spark, base_dir):
        self.job = job_factory(spark, str(base_dir / "store"))
        self.landing = base_dir / "landing"
        self.landing.mkdir()

    def drop(self, rows):
        filename = f"{len(list(self.landing.iterdir()))}.parquet"
        pq.write_table(
            create_arrow_table(rows, self.job.feed_schema), self.landing / filename
        )

    def catch_up(self):
        self.job.start(str(self.landing), max_files=1).awaitTermination()
        return self.job.result()

    def send(self, *rows):
        self.drop(rows)
        return self.catch_up()


@pytest.fixture
def frequent_snapshots(monkeypatch):
    monkeypatch.setattr(ChangeLog, "batches_between_snapshots", 2)


def test_batch_cost_stays_constant_for_long_running_session(
    spark, tmp_path, monkeypatch
):
    harness = StreamingJobHarness(
        partial(SittingStream, state_partitions=1), spark, tmp_path
    )
    for batch_id in range(30):
        harness.drop(
            message(
                2 * batch_id + n,
                site,
                n,
                ply(n, "e4", 0),
                300 * batch_id,
                username="bot",
            )
            for site, n in [(f"g{batch_id}", 1), (f"g{batch_id + 1}", 0)]
        )
    with monkeypatch.context() as patch:
        patch.setattr(
            BatchTable, "_read", lambda *_: pytest.fail("a batch read earlier results")
        )
        queries = [
            job_type(spark, str(tmp_path / job_type.__name__), 1).start(
                str(harness.landing), None, 1
            )
            for job_type in (BlunderWindowStream, GameAssemblyStream)
        ]
        harness.job.start(str(harness.landing), max_files=1)
        for query in queries + harness.job.queries:
            query.awaitTermination()

    for query in queries + harness.job.queries[:1]:
        batch_metrics = [
            (
                progress.numInputRows,
                *(state.numRowsUpdated for state in progress.stateOperators),
            )
            for progress in query.recentProgress
        ]
        assert len(batch_metrics) == 30 and len(set(batch_metrics)) == 1
    assert_same_rows(harness.job.result().select("n_games", "n_moves"), [(31, 60)])


@pytest.mark.usefixtures("frequent_snapshots")
def test_change_log_skips_batches_covered_by_snapshot(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path / "log"), "id long, version int", key=["id"])
    for batch_id in range(3):
        log.write(
            spark.range(batch_id, 4)
            .coalesce(1)
            .selectExpr("id", f"{batch_id} version"),
            batch_id,
        )
    assert_same_rows(log.current(), [(0, 0), (1, 1), (2, 2), (3, 2)])
    assert_same_rows(log.current(before=1), [(0, 0), (1, 0), (2, 0), (3, 0)])
    input_dirs = {
        "/".join(path.split("/")[-3:-1]) for path in log.current().inputFiles()
    }
    assert input_dirs == {"log-snapshots/batch=1", "log/batch=2"}


def test_late_or_corrected_ply_rescores_next_ply(spark, tmp_path):
    harness = StreamingJobHarness(MoveScoreStream, spark, tmp_path)

    def send_and_get_black_accuracy(*rows):
        return harness.send(*rows).where("side = 'Black'").first().avg_accuracy

    assert send_and_get_black_accuracy(message(5, "g", 1, ply(1, "g5", 3.0))) is None
    assert send_and_get_black_accuracy(
        message(3, "g", 0, ply(0, "d4", 0.0))
    ) == pytest.approx(31.401731)
    assert send_and_get_black_accuracy(message(9, "g", 0, ply(0, "d4", 4.0))) == 100
    assert send_and_get_black_accuracy(message(4, "g", 0, ply(0, "d4", 0.0))) == 100


def test_correction_updates_assembled_game(spark, tmp_path):
    harness = StreamingJobHarness(GameAssemblyStream, spark, tmp_path)
    for row, expected in [
        (message(1, "g", 0, "a"), ("open", None)),
        (message(3, "g", 2, "c", result="1-0"), ("gaps", None)),
        (message(2, "g", 1, "b"), ("complete", "a b c 1-0")),
        (message(4, "g", 1, "B"), ("complete", "a B c 1-0")),
    ]:
        assert_same_rows(harness.send(row).select("status", "moves"), [expected])


def test_earlier_ply_updates_time_trouble_alert(spark, tmp_path):
    harness = StreamingJobHarness(TimeTroubleAlertStream, spark, tmp_path)
    steps = [(8, 5, (8, 5)), (6, 17, (6, 17)), (4, 18, (6, 17))]
    for message_id, (move_index, clock, expected) in enumerate(steps):
        alerts = harness.send(
            message(message_id, "g", move_index, ply(move_index, clock=clock))
        )
        assert_same_rows(alerts.select("move_index", "clock_seconds"), [expected])


def test_windows_quarantine_late_messages_and_retract_superseded_ones(spark, tmp_path):
    harness = StreamingJobHarness(BlunderWindowStream, spark, tmp_path)
    harness.send(message(7, "g", 0, ply(0, "e4??", 1), played=0, received=600))
    windows = harness.send(
        message(6, "g", 0, ply(0, "e4", 1), played=300),
        message(5, "g", 0, ply(0, "e4", 1), played=0, received=601),
        message(4, "g", 0, ply(0, "e4", 1), played=None),
    )
    window_counts = windows.selectExpr(
        "unix_seconds(window_start) % 86400", "n_moves", "n_blunders"
    )
    assert_same_rows(window_counts, [(0, 1, 0), (300, 1, 0)])
    assert_same_rows(harness.job.late_messages().select("message_id"), [(4,), (5,)])


def test_late_move_merges_two_sessions(spark, tmp_path):
    harness = StreamingJobHarness(SittingStream, spark, tmp_path)
    separate_sessions = harness.send(
        message(1, "g", 0, "", played=0), message(2, "h", 0, "", played=1200)
    )
    assert_same_rows(separate_sessions.select("n_games", "n_moves"), [(1, 1), (1, 1)])
    merged_sessions = harness.send(message(3, "g", 0, "", played=600, received=9000))
    assert_same_rows(merged_sessions.select("n_games", "n_moves"), [(2, 2)])


def test_session_state_operators_receive_no_redundant_columns(spark, tmp_path, capsys):
    harness = StreamingJobHarness(
        partial(SittingStream, state_partitions=1), spark, tmp_path
    )
    harness.send(message(1, "g", 0, ""))
    input_columns = []
    for query in harness.job.queries:
        query.explain()
        [udf_args] = re.findall(
            r"InPandasWithState run\((.*?)\)", capsys.readouterr().out
        )
        input_columns.append(re.findall(r"(\w+)#", udf_args))
    assert input_columns == [
        ["player", "site", "move_index", "played"],
        ["player", "start", "end", "n_games", "n_moves"],
    ]


@pytest.mark.parametrize(
    "origin", [0, -at(900).timestamp()], ids=["recent", "around 1970"]
)
def test_sessions_skip_invalid_messages_and_deduplicate_plies(spark, tmp_path, origin):
    harness = StreamingJobHarness(
        partial(SittingStream, state_partitions=1), spark, tmp_path
    )

    def make_message(site, move_index, offset_seconds, username="Ann"):
        return message(
            1, site, move_index, None, origin + offset_seconds, username=username
        )

    invalid_messages = [make_message("g", 4, 1000, name) for name in (None, "", "?")]
    harness.drop([*invalid_messages, message(1, "g", 6, "", played=None)])
    harness.drop(
        [
            make_message("g", 0, 1),
            make_message("g", 0, 1),
            make_message(None, 0, 2),
            make_message("g", 0, 1202, "ANN"),
        ]
    )
    sessions = harness.send(
        make_message("g", 0, 601),
        make_message(None, 0, 600),
        make_message("", 0, 3),
        make_message("g", 2, 1203),
    )
    offset_exprs = [
        f"unix_seconds({name}) - ({int(at(origin).timestamp())})"
        for name in ("session_start", "session_end")
    ]
    assert_same_rows(
        sessions.selectExpr("player", *offset_exprs, "n_games", "n_moves"),
        [("ann", 1, 601, 3, 3), ("ann", 1202, 1203, 1, 2)],
    )


def test_state_preserves_precision_of_large_message_ids(spark, tmp_path):
    harness = StreamingJobHarness(
        partial(GameAssemblyStream, state_partitions=1), spark, tmp_path
    )
    harness.drop([message(2**62 + 1, "g", 0, "new", result="*")])
    games = harness.send(message(2**62, "g", 0, "old", result="*"))
    assert_same_rows(games.select("moves"), [("new *",)])
