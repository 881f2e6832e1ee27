"""Test that estimates match exact results within their documented error bounds."""

import math
from collections import Counter

import pytest

from flagfall.plans.estimates import sketches
from flagfall.plans.estimates.sampling import (
    run_sampled_accuracy_estimate,
    sampled_accuracy_estimate,
)
from flagfall.plans.estimates.sequences import run_frequent_move_sequences
from flagfall.session import overridden
from flagfall.sources.tables import load_games
from tests.support.compare import assert_same_rows, select
from tests.support.rows import (
    create_dataframe,
    game,
    build_movetext,
    read_rows,
    write_tables,
)
from tests.support.rules import parse_moves


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_counts_close(estimated, exact):
    """Assert that the last column matches within 5% or 2, and all other columns match exactly."""
    estimated, exact = sorted(estimated.collect()), sorted(exact)
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert [row[-1] for row in estimated] == pytest.approx(
        [row[-1] for row in exact], 0.05, 2
    )


def test_active_players(spark, data_dir):
    exact_sql = """
        SELECT period, label, count(*), count(DISTINCT player)
        FROM appearance, unnest([archive_month, archive_month[1:4], 'all']) periods(period),
            unnest([speed, 'ALL']) labels(label)
        WHERE player IS NOT NULL GROUP BY ALL
    """
    estimated = sketches.run_approx_active_players(spark, data_dir)
    assert_counts_close(estimated, select(exact_sql, data_dir))


def test_duplicate_games_do_not_change_distinct_player_count(
    spark, small_dir, tmp_path
):
    games = load_games(spark, small_dir)
    sketches.save_activity_sketches(games, str(tmp_path))
    baseline = sketches.approx_active_players(spark, str(tmp_path)).collect()
    sketches.save_activity_sketches(games.union(games), str(tmp_path))
    assert_same_rows(
        sketches.approx_active_players(spark, str(tmp_path)),
        [(period, speed, 2 * n, n_players) for period, speed, n, n_players in baseline],
    )


def test_stage_game_counts(spark, data_dir):
    exact_sql = """
        SELECT year, lower(rating_level), time_bin, game_stage, count(*), count(DISTINCT game_key)
        FROM reported_ply GROUP BY ALL
    """
    estimated = sketches.run_approx_stage_game_counts(spark, data_dir)
    assert_counts_close(estimated, select(exact_sql, data_dir))


def test_accuracy_quantiles(spark, data_dir):
    exact_sql = """
        SELECT rating_level, time_bin, list(accuracy ORDER BY accuracy)
        FROM reported_ply WHERE accuracy IS NOT NULL GROUP BY ALL
    """
    groups = {
        (level, time_bin): values
        for level, time_bin, values in select(exact_sql, data_dir)
    }
    actual = sketches.run_approx_accuracy_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n_scored for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for row in actual:
        assert row.p05 <= row.p25 <= row.p50
        for quantile, estimate in ((0.05, row.p05), (0.25, row.p25), (0.5, row.p50)):
            low = max(math.floor((quantile - 0.005) * row.n_scored), 1)
            high = math.ceil((quantile + 0.005) * row.n_scored)
            assert (
                groups[row[:2]][low - 1] - 1e-6
                <= estimate
                <= groups[row[:2]][high - 1] + 1e-6
            )


@pytest.mark.parametrize("games_per_batch", [3, 10_000])
def test_frequent_move_sequences(spark, data_dir, games_per_batch):
    exact = Counter()
    for row in read_rows(data_dir):
        moves = parse_moves(row["moves"])
        exact.update(map(" ".join, zip(moves, moves[1:], moves[2:])))
    total = exact.total()
    with overridden(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": games_per_batch}
    ):
        actual = run_frequent_move_sequences(spark, data_dir).collect()
    assert {ngram for ngram, n in exact.items() if n >= 0.0002 * total} <= {
        row[0] for row in actual
    }
    for ngram, estimate, n_total in actual:
        assert n_total == total
        assert exact[ngram] >= 0.0001 * total >= exact[ngram] - estimate >= 0


@pytest.fixture(scope="module")
def copied_dir(large_dir, tmp_path_factory):
    """Write a dataset in which a third of the analysed games are duplicates of one game."""
    games = [row for row in read_rows(large_dir) if "%eval" in (row["moves"] or "")]
    duplicates = [games[10]] * (len(games) // 2)
    return write_tables(tmp_path_factory.mktemp("copied"), games=games + duplicates)


@pytest.mark.parametrize("folder", ["large_dir", "copied_dir"])
def test_sample_estimate_is_close_to_population_mean(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_sql = """
        SELECT rating_level, count(DISTINCT game_no), avg(accuracy)
        FROM ply WHERE accuracy IS NOT NULL AND rating IS NOT NULL GROUP BY ALL
    """
    actual = {
        row[0]: row for row in run_sampled_accuracy_estimate(spark, data_dir).collect()
    }
    for level, n_games, mean in select(exact_sql, data_dir):
        row, sqrt_n = actual[level], math.sqrt(n_games)
        assert abs(row.n_sampled - n_games / 10) <= 1.5 * sqrt_n
        assert abs(row.est_accuracy - mean) <= 90 / sqrt_n
        assert row.ci_low < row.est_accuracy < row.ci_high < row.ci_low + 130 / sqrt_n


def test_sample_is_independent_of_input_partitioning(spark, large_dir):
    baseline = run_sampled_accuracy_estimate(spark, large_dir).collect()
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "500k"}):
        assert_same_rows(run_sampled_accuracy_estimate(spark, large_dir), baseline)


def test_confidence_interval_uses_games_as_sampling_unit(spark):
    def build_game(site, rating, *evals):
        moves = build_movetext(*(("e4", pawns) for pawns in evals))
        return game(site, whiteelo=None, blackelo=rating, moves=moves)

    games = [
        build_game("a", 1000, 0, -1, 0, -1, 0, -1),
        build_game("b", 1000, -99, 99),
        build_game("c", 2500, 0, -1),
    ]
    actual = sampled_accuracy_estimate(
        create_dataframe(spark, games), fraction=0.99, identity=["site"]
    )
    margin = 1.959964 * math.sqrt(0.01 * 2 * (75**2 + 75**2)) / 4
    assert_same_rows(
        actual,
        [
            ("Beginner", 2, 75.0, 75 - margin, 75 + margin),
            ("Expert", 1, 100.0, None, None),
        ],
    )
