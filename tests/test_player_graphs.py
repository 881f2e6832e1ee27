"""Test the iterative player jobs against single-machine reference implementations."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flagfall.operators.components import connected_components
from flagfall.operators.fixed_point import ConvergenceError, solve_fixed_point
from flagfall.plans.players.pools import rating_pools
from flagfall.plans.players.strength import fit_strengths
from flagfall.sources.tables import load_games
from tests.support.compare import assert_same_rows, collect_rows, select
from tests.support.rows import game, write_tables
from tests.support.running import run_jobs_concurrently


@pytest.fixture(scope="module")
def lopsided_dir(tmp_path_factory):
    """Write a skewed graph: a hub, a one-sided hot pair, an isolated pair and a long chain."""
    games = [
        game(white="Hub", black=f"p{n}", result="1-0" if n % 7 else "0-1")
        for n in range(300)
    ]
    games += [game(white="Farmer", black="Dummy")] * 5000 + [
        game(white="Dummy", black="Hub")
    ]
    games += [game(white="Tick", black="Tock")] * 40 + [
        game(white="Tock", black="Tick")
    ] * 30
    games += [
        game(white=f"step{n}", black=f"step{n + 1}")
        for n in range(30)
        for _ in range(5)
    ]
    return write_tables(tmp_path_factory.mktemp("lopsided"), games=games)


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "lopsided_dir"])
def graph_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def ranked(spark, graph_dir):
    job_names = ["player_strength_fit", "player_win_rank", "monthly_rating_replay"]
    return run_jobs_concurrently(spark, job_names, graph_dir)


def query_game_results(data_dir, columns="white_player, black_player, white_score"):
    condition = "white_player <> black_player AND white_score IS NOT NULL"
    return select(f"SELECT {columns} FROM game WHERE {condition}", data_dir)


def test_strengths_minimise_regularised_loss(ranked, graph_dir):
    games = query_game_results(graph_dir)
    players = sorted({name for row in games for name in row[:2]})
    design = np.zeros((len(games), len(players)))
    for row, (white, black, _) in zip(design, games):
        row[[players.index(white), players.index(black)]] = 1, -1
    scores = np.array([row[2] for row in games])
    strengths = np.zeros(len(players))
    for _ in range(40):
        probs = 1 / (1 + np.exp(-design @ strengths))
        gradient = design.T @ (probs - scores) + strengths
        hessian = (design.T * (probs * (1 - probs))) @ design + np.eye(len(players))
        strengths -= np.linalg.solve(hessian, gradient)
    assert abs(gradient).max() < 1e-9
    n_games = abs(design).sum(axis=0).astype(int).tolist()
    expected = zip(players, n_games, 1500 + 400 * strengths / math.log(10))
    assert_same_rows(ranked["player_strength_fit"].result(), expected, tolerance=1e-6)


def test_strengths_converge_with_extremely_skewed_pair(spark):
    rows = [
        ("a", "b", 10**9, 1e9),
        ("b", "c", 3, 2.0),
        ("a", "d", 2, 0.5),
        ("c", "d", 1, 1.0),
    ]
    pairs = spark.createDataFrame(
        rows, "first string, second string, n_games long, points double"
    )
    fitted = fit_strengths(pairs).collect()
    strength = {
        row.player: (row.fitted_rating - 1500) * math.log(10) / 400 for row in fitted
    }
    residuals = Counter()
    for first, second, n_games, points in rows:
        expected_losses = n_games / (1 + math.exp(strength[first] - strength[second]))
        residuals[first] += expected_losses - (n_games - points)
        residuals[second] -= expected_losses - (n_games - points)
    assert residuals == pytest.approx(strength, abs=1e-5)


def test_win_rank_matches_exact_pagerank(ranked, graph_dir):
    edges = [
        (w, b) if score else (b, w)
        for w, b, score in query_game_results(graph_dir)
        if score != 0.5
    ]
    wins, losses = (Counter(names) for names in zip(*edges))
    players = sorted(wins | losses)
    transition = np.tile(
        [0 if losses[name] else 1 / len(players) for name in players], (len(players), 1)
    )
    transition = transition.astype(float)
    for winner, loser in edges:
        transition[players.index(winner), players.index(loser)] += 1 / losses[loser]
    ranks = np.linalg.solve(
        np.eye(len(transition)) - 0.85 * transition,
        np.full(len(transition), 0.15 / len(transition)),
    )

    actual = sorted(collect_rows(ranked["player_win_rank"].result()))
    assert [row[:3] for row in actual] == [
        (name, wins[name], losses[name]) for name in players
    ]
    assert [row[3] for row in actual] == pytest.approx(ranks, rel=1e-6)


def test_monthly_ratings_follow_elo_update_rule(ranked, graph_dir):
    games_by_month = defaultdict(list)
    for month, *row in query_game_results(
        graph_dir, "archive_month, white_player, black_player, white_score"
    ):
        games_by_month[month].append(row)
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for month in sorted(games_by_month):
        residuals = defaultdict(list)
        for white, black, score in games_by_month[month]:
            for name, opponent, points in (
                (white, black, score),
                (black, white, 1 - score),
            ):
                expected_score = 1 / (
                    1 + 10 ** ((ratings[opponent] - ratings[name]) / 400)
                )
                residuals[name].append(points - expected_score)
        for player, values in residuals.items():
            previous_rating = ratings[player]
            ratings[player] += 32 * sum(values) / max(1, len(values) / 10)
            expected.append(
                (player, month, len(values), previous_rating, ratings[player])
            )
    assert_same_rows(ranked["monthly_rating_replay"].result(), expected)


def find_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.parametrize("edges_per_chunk", [1_000_000, 20])
def test_rating_pools(spark, graph_dir, edges_per_chunk):
    columns = "year, speed, white_player, black_player"
    edges = select(
        f"SELECT {columns} FROM game WHERE white_player <> black_player", graph_dir
    )
    pools = find_connected_components(
        [(year, speed, name) for name in names] for year, speed, *names in edges
    )
    expected = [(*member, min(pool)[2], len(pool)) for pool in pools for member in pool]
    assert_same_rows(
        rating_pools(load_games(spark, graph_dir), edges_per_chunk), expected
    )


def test_connected_components_handles_chain_and_hub_spanning_chunks(spark):
    rng = random.Random(3)
    edges = [(f"c{n:04d}", f"c{n + 1:04d}") for n in range(1500)]
    edges += [("hub", f"s{n}") for n in range(500)]
    edges += [(f"r{rng.randrange(600)}", f"r{rng.randrange(600)}") for _ in range(400)]
    actual = connected_components(
        spark.createDataFrame(edges, "a string, b string"), 50
    )
    components = actual.groupBy("component").agg(F.collect_list("node")).collect()
    assert {frozenset(nodes) for _, nodes in components} == find_connected_components(
        edges
    )
    assert all(
        label in nodes and len(set(nodes)) == len(nodes) for label, nodes in components
    )


def overshooting(rows):
    """Compute a Newton step for arctan(value - id) = 0; undamped, it diverges far from the root."""
    error = F.col("value") - F.col("id")
    gradient = F.atan(error)
    loss = error * gradient - F.log1p(error**2) / 2
    return rows.withColumns(
        {"step": -gradient * (1 + error**2), "residual": gradient, "loss": loss}
    )


def test_fixed_point_damps_overshooting_steps(spark):
    actual = solve_fixed_point(
        spark.range(3).withColumn("value", F.lit(6.0)), overshooting, 1e-9
    )
    assert_same_rows(actual, [(0, 0.0), (1, 1.0), (2, 2.0)], tolerance=1e-8)


def test_fixed_point_raises_when_not_converged(spark):
    initial_df = spark.range(3).withColumn("value", F.lit(6.0))
    with pytest.raises(ConvergenceError):
        solve_fixed_point(initial_df, overshooting, 1e-9, max_passes=2)
