"""Test fits against reference solutions and evaluate trained models on held-out data."""

import random
from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from flagfall.models import blunder_risk, fair_play, outcome, rating
from flagfall.models.accuracy_regression import (
    accuracy_regression,
    run_accuracy_regression,
)
from flagfall.models.clock_styles import cluster_clock_styles, run_clock_style_clusters
from flagfall.models.stages import (
    learn_game_stages,
    most_likely_bounds,
    run_learned_game_stages,
)
from flagfall.models.training import with_weights
from flagfall.models.win_curve import run_win_curve_fit
from flagfall.operators.fixed_point import ConvergenceError
from flagfall.sources.schemas import ACCOUNTS_SCHEMA
from flagfall.sources.tables import load_games
from tests.support.compare import assert_same_rows, select
from tests.support.rows import (
    create_dataframe,
    game,
    build_movetext,
    read_rows,
    write_tables,
)


@pytest.fixture(scope="module", params=["as given", "flooded with copies"])
def ample_dir(request, large_dir, tmp_path_factory):
    """Provide enough games to evaluate a model; in one variant a third duplicate one old game."""
    if request.param == "as given":
        return large_dir
    games = read_rows(large_dir)
    duplicate = next(row for row in games if (row["moves"] or "").count("%eval") > 50)
    return write_tables(
        tmp_path_factory.mktemp("flood"), games=games + len(games) // 2 * [duplicate]
    )


def log_loss(labels, probs):
    return float(np.mean(-labels * np.log(probs) - (1 - labels) * np.log(1 - probs)))


def roc_auc(labels, scores):
    n_positive = (labels == 1).sum()
    n_negative = (labels == 0).sum()
    return (
        scores.rank()[labels == 1].sum() / n_positive - (n_positive + 1) / 2
    ) / n_negative


def test_win_curve_matches_regularised_logistic_fit(spark, data_dir):
    query = """
        SELECT game_level, list([1, least(10, greatest(-10, eval)), white_score]) FROM ply
        WHERE eval + white_score + whiteelo + blackelo IS NOT NULL GROUP BY ALL
    """
    expected = []
    for level, rows in select(query, data_dir):
        design = np.array(rows)[:, :2]
        scores = np.array(rows)[:, 2]
        coefs = np.zeros(2)
        for _ in range(30):
            probs = 1 / (1 + np.exp(-design @ coefs))
            hessian = (design.T * (probs * (1 - probs))) @ design + np.eye(2)
            coefs -= np.linalg.solve(hessian, design.T @ (probs - scores) + coefs)
        baseline = log_loss(scores, 1 / (1 + np.exp(-0.368208 * design[:, 1])))
        expected.append(
            (level, len(rows), coefs[1], coefs[0], log_loss(scores, probs), baseline)
        )
    assert_same_rows(run_win_curve_fit(spark, data_dir), expected, tolerance=1e-8)


def test_regression_matches_least_squares_fit(spark, data_dir):
    query = """
        SELECT rating_level, list([1, ln(1 + think_time), ln(1.0 + clock_before), accuracy])
        FROM ply
        WHERE accuracy + base + rating IS NOT NULL AND think_time >= 0 GROUP BY ALL
    """
    expected = []
    for level, rows in select(query, data_dir):
        coefs, (rss,), *_ = np.linalg.lstsq(np.array(rows)[:, :3], np.array(rows)[:, 3])
        expected.append((level, len(rows), *coefs, np.sqrt(rss / len(rows))))
    assert_same_rows(run_accuracy_regression(spark, data_dir), expected, tolerance=1e-8)


@pytest.mark.parametrize("clocks", [(90, 80), (90, 80, 75), (90, 83, 76, 69, 62)])
def test_regression_returns_null_when_rank_deficient(spark, clocks):
    plies = [
        ("e4", n % 3, clock) for n, clock in enumerate(np.repeat(clocks, 2).tolist())
    ]
    actual = accuracy_regression(
        create_dataframe(spark, [game(moves=build_movetext(*plies))] * 7)
    )
    assert_same_rows(
        actual, [("Intermediate", 14 * (len(clocks) - 1), None, None, None, None)]
    )


BLUNDER_CASES = "FROM ply WHERE eval_before + base + rating + clock_before IS NOT NULL"
OUTCOME_CASES = """FROM ply WHERE move_index = 39 AND n_plies > 40
    AND eval + white_score + whiteelo + blackelo IS NOT NULL"""
RATING_CASES = "FROM ply WHERE analysed AND move_index IN (18, 19)"


def test_blunder_risk_scores_all_holdout_rows(spark, data_dir):
    actual = blunder_risk.run_blunder_risk_model(spark, data_dir).collect()
    query = f"SELECT site, move_index, blunder {BLUNDER_CASES} AND year >= 2023"
    assert_same_rows([row[:-1] for row in actual], select(query, data_dir))
    assert all(0 < row.risk < 1 for row in actual)


def test_blunder_risk_outperforms_base_rate(spark, ample_dir):
    scored = blunder_risk.run_blunder_risk_model(spark, ample_dir).toPandas()
    [(base_rate,)] = select(
        f"SELECT avg(blunder::INT) {BLUNDER_CASES} AND year < 2023", ample_dir
    )
    labels = scored.is_blunder.astype(int)
    assert roc_auc(labels, scored.risk) >= 0.62
    assert log_loss(labels, scored.risk) < log_loss(labels, base_rate)


def test_outcome_predictor_scores_all_holdout_rows(spark, data_dir):
    actual = outcome.run_outcome_predictor(spark, data_dir).collect()
    query = f"SELECT site, white_score, win / 100 {OUTCOME_CASES} AND year >= 2023"
    assert_same_rows([row[:-1] for row in actual], select(query, data_dir))
    assert all(0 <= row.predicted_score <= 1 for row in actual)


def test_outcome_predictor_outperforms_eval_and_mean_baselines(spark, ample_dir):
    scored = outcome.run_outcome_predictor(spark, ample_dir).toPandas()
    [(mean,)] = select(
        f"SELECT avg(white_score) {OUTCOME_CASES} AND year < 2023", ample_dir
    )
    model_mse, *baseline_mses = (
        np.mean((scored.white_score - prediction) ** 2)
        for prediction in (scored.predicted_score, scored.eval_only, mean)
    )
    assert model_mse <= 0.92 * min(baseline_mses)


def test_rating_estimator_scores_all_holdout_rows(spark, data_dir):
    actual = rating.run_rating_estimator(spark, data_dir).collect()
    query = f"SELECT site, side, rating {RATING_CASES} AND year >= 2023"
    assert_same_rows([row[:-1] for row in actual], select(query, data_dir))
    assert all(1 <= row.estimated_rating <= 4000 for row in actual)


def test_rating_estimator_outperforms_mean_baseline(spark, ample_dir):
    scored = (
        rating.run_rating_estimator(spark, ample_dir)
        .toPandas()
        .query("1 <= rating <= 4000")
    )
    training_clause = f"{RATING_CASES} AND year < 2023 AND rating BETWEEN 1 AND 4000"
    [(mean,)] = select(f"SELECT avg(rating) {training_clause}", ample_dir)
    error, baseline = (
        np.linalg.norm(scored.rating - x) for x in (scored.estimated_rating, mean)
    )
    assert error <= 0.95 * baseline


def collect_features(spark, build_cases, row):
    return [
        case.features for case in build_cases(create_dataframe(spark, [row])).collect()
    ]


def test_features_have_no_target_leakage(spark):
    opening = [("e4", n / 10, 170 - n) for n in range(40)]
    original = game(moves=build_movetext(*opening, ("Nf3", 4, 120)))
    other_ending = game(
        moves=build_movetext(*opening, ("Kxf7??", -9, 1)),
        result="0-1",
        termination="Odd",
    )
    other_players = original | {
        "white": "X",
        "black": "Y",
        "whiteelo": 900,
        "blackelo": None,
    }
    for build_cases, modified in [
        (blunder_risk.blunder_cases, other_ending),
        (outcome.outcome_cases, other_ending),
        (rating.rating_cases, other_players | {"result": "0-1"}),
    ]:
        assert (
            collect_features(spark, build_cases, original)
            == collect_features(spark, build_cases, modified)
            != []
        )


@pytest.mark.parametrize(
    "model",
    [
        blunder_risk.blunder_risk_model,
        outcome.outcome_predictor,
        rating.rating_estimator,
    ],
)
def test_predictions_are_null_only_without_training_data(spark, tmp_path, model):
    holdout_game = game(blackelo=1500, moves=build_movetext(*[("e4", 0, 100)] * 42))
    untrained_rows = model(
        create_dataframe(spark, [holdout_game]), str(tmp_path / "a")
    ).collect()
    assert {row[-1] for row in untrained_rows} == {None}
    games = create_dataframe(
        spark, [holdout_game, holdout_game | {"archive_month": "2022-12"}]
    )
    assert all(
        np.isfinite(row[-1]) for row in model(games, str(tmp_path / "b")).collect()
    )


def test_distinct_games_with_identical_features_are_not_deduplicated(spark, tmp_path):
    def make_game(game_id: int, month: str) -> dict:
        is_upset = game_id % 10 == 0
        plies = [("e4", 0, 100)] * 41 + [("e4??" if is_upset else "e4", 0, 100)]
        columns = {"result": "0-1" if is_upset else "1-0", "archive_month": month}
        return game(f"g{game_id}", moves=build_movetext(*plies), **columns)

    games = create_dataframe(
        spark,
        [*(make_game(n, "2022-12") for n in range(300)), make_game(301, "2023-01")],
    )
    [scored] = outcome.outcome_predictor(games, str(tmp_path / "outcome")).collect()
    assert scored.predicted_score == pytest.approx(0.9, abs=0.01)
    risks = blunder_risk.blunder_risk_model(games, str(tmp_path / "risk")).collect()
    assert sum(row.risk for row in risks) == pytest.approx(0.1, rel=0.02)
    rated_df = games.withColumn(
        "whiteelo", F.when(F.col("result") == "0-1", 2500).otherwise(1500)
    )
    estimates = rating.rating_estimator(rated_df, str(tmp_path / "rating")).collect()
    assert [row.estimated_rating for row in estimates] == pytest.approx(
        [1600, 1600], abs=1
    )


def test_only_excess_duplicates_are_downweighted(spark):
    games = create_dataframe(
        spark, [game("flood")] * 8 + [game("twice")] * 2 + [game("?")] * 8
    )
    for max_copies, expected_weight in [(2, 2.0), (None, 8.0)]:
        totals = with_weights(games, max_copies).groupBy("site").sum("weight")
        assert_same_rows(
            totals, [("flood", expected_weight), ("twice", 2.0), ("?", 8.0)]
        )


def test_saved_model_reproduces_predictions(spark, medium_dir, tmp_path):
    games = load_games(spark, medium_dir)
    scored = outcome.outcome_predictor(games, str(tmp_path / "model"))
    cases = outcome.outcome_cases(games.where("archive_month > '2023'"))
    cases = cases.withColumn("features", array_to_vector("features"))
    rescored = (
        LogisticRegressionModel.load(str(tmp_path / "model")).transform(cases).collect()
    )
    assert_same_rows(
        scored.select("site", "predicted_score"),
        [(row.site, row.probability[1]) for row in rescored],
    )


def test_fair_play_scores_every_account_with_an_analysed_game(spark, data_dir):
    actual = fair_play.run_fair_play_classifier(spark, data_dir).collect()
    query = """
        SELECT username, assisted, sha256(username) < '5' FROM accounts
        WHERE username IN (SELECT player FROM appearance WHERE analysed)
    """
    assert_same_rows([row[:-1] for row in actual], select(query, data_dir))
    assert all(0 <= row.suspicion <= 1 for row in actual)


def test_fair_play_meets_auc_threshold_on_holdout_accounts(spark, large_dir):
    scored = fair_play.run_fair_play_classifier(spark, large_dir).toPandas()
    held_out = scored.query("held_out and assisted in (0, 1)")
    assert roc_auc(held_out.assisted, held_out.suspicion) >= 0.7


def test_fair_play_returns_null_with_single_class_labels(spark, tmp_path):
    accounts = create_dataframe(
        spark,
        [{"username": name, "assisted": 0} for name in ("ann", "bo")],
        ACCOUNTS_SCHEMA,
    )
    actual = fair_play.score_fair_play(
        create_dataframe(spark, [game()]), accounts, str(tmp_path)
    )
    assert [row.suspicion for row in actual.collect()] == [None, None]


def test_clock_style_features_match_reference(spark, data_dir):
    query = """
        SELECT player, avg((think_time <= duration / 200)::INT),
            avg((think_time >= duration / 20)::INT), avg((clock < base / 10)::INT)
        FROM ply WHERE base >= 60 AND think_time >= 0 AND player IS NOT NULL
        GROUP BY player HAVING count(*) >= 100
    """
    actual = run_clock_style_clusters(spark, data_dir).collect()
    assert_same_rows([row[:-1] for row in actual], select(query, data_dir))
    assert {row.style_id for row in actual} == {0, 1, 2, 3}


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_clock_styles_have_low_within_cluster_variance(spark, request, folder):
    actual = run_clock_style_clusters(spark, request.getfixturevalue(folder)).toPandas()
    shares = actual.filter(like="_share")
    centroids = shares.groupby(actual.style_id).mean().to_numpy()
    distances = ((shares.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    inertia = distances[np.arange(len(actual)), actual.style_id].sum()
    assert np.mean(distances.argmin(axis=1) == actual.style_id) >= 0.98
    assert inertia <= ((shares - shares.mean()) ** 2).to_numpy().sum() / 2


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    actual = cluster_clock_styles(
        create_dataframe(spark, [game(moves=build_movetext(*[("e4", None, 90)] * 204))])
    )
    assert_same_rows(actual, [("ann", 0.0, 0.0, 0.0, 0), ("bo", 0.0, 0.0, 0.0, 0)])


def test_most_likely_bounds_match_exhaustive_search(spark):
    rng = np.random.default_rng(4)
    log_probs = np.log(rng.dirichlet(np.ones(6), size=3))
    games = [(rng.integers(6, size=length).tolist(),) for length in range(25)]

    def log_likelihood(symbols, bounds):
        stages = np.searchsorted(bounds, range(len(symbols)), side="right")
        return sum(log_probs[stage, symbol] for stage, symbol in zip(stages, symbols))

    df = spark.createDataFrame(games, "symbols array<int>")
    bounds_df = df.select("*", most_likely_bounds(F.col("symbols"), log_probs))
    for symbols, actual in bounds_df.collect():
        candidates = combinations_with_replacement(range(len(symbols) + 1), 2)
        best_score = max(log_likelihood(symbols, bounds) for bounds in candidates)
        assert (
            log_likelihood(symbols, actual[1:])
            == pytest.approx(best_score)
            == actual.score
        )


def test_learned_stages_outperform_rule_on_synthetic_games(spark):
    rng, games, true_bounds = random.Random(5), [], {}
    stage_profiles = [
        (["e4"] * 9 + ["exd5"], 0.2, 1),
        (["Nf3", "Nxe5"], 1.0, 30),
        (["Ke2", "a5", "a6"], 5.0, 8),
    ]
    for game_id in range(150):
        middle_start = rng.randrange(8, 24)
        true_bounds[f"g{game_id}"] = bounds = (
            middle_start,
            middle_start + rng.randrange(20, 40),
        )
        clocks, plies = [900, 900], []
        for index in range(bounds[1] + 20):
            moves, base_eval, seconds = stage_profiles[
                np.searchsorted(bounds, index, side="right")
            ]
            clocks[index % 2] -= int(seconds * rng.uniform(0.3, 1.5))
            score = f"{base_eval * rng.uniform(0.3, 2):.2f}"
            plies.append((rng.choice(moves), score, clocks[index % 2]))
        games.append(
            game(f"g{game_id}", timecontrol="900+0", moves=build_movetext(*plies))
        )
    actual = learn_game_stages(create_dataframe(spark, games)).toPandas()
    expected = np.array([true_bounds[site] for site in actual.site])
    model_error, rule_error = (
        abs(actual.filter(like=x).to_numpy() - expected) for x in ("learned", "rule")
    )
    assert model_error.mean() < 1 < 5 < np.nanmean(rule_error)


def test_learned_stages_cover_every_analysed_game_in_order(spark, data_dir):
    actual = run_learned_game_stages(spark, data_dir).collect()
    rule_query = """
        SELECT site, n_plies, min(move_index) FILTER (game_stage = 'middle'),
            min(move_index) FILTER (game_stage = 'end')
        FROM ply WHERE analysed GROUP BY game_no, site, n_plies
    """
    assert_same_rows(
        [row[:2] + row[4:] for row in actual], select(rule_query, data_dir)
    )
    for row in actual:
        bounds = [-1, *(bound for bound in row[2:4] if bound is not None), row.n_plies]
        assert bounds == sorted(set(bounds))


def test_learn_game_stages_raises_when_not_converged(spark, small_dir):
    with pytest.raises(ConvergenceError):
        learn_game_stages(load_games(spark, small_dir), max_passes=1)
