"""Predict the probability that the next move is a blunder."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.games import side_sign
from flagfall.functions.numeric import clamp
from flagfall.functions.scoring import win_percent
from flagfall.functions.time_controls import in_time_trouble
from flagfall.models.features import strength
from flagfall.models.training import (
    FIRST_TEST_YEAR,
    MAX_COPIES,
    feature_array,
    split_by_year,
    train_and_score,
    with_weights,
)
from flagfall.operators.games import filter_analysed_games, filter_timed_games
from flagfall.operators.plies import build_rated_ply_facts
from flagfall.sources.scratch import materialize, scratch_folder
from flagfall.sources.tables import load_games

OPENING_PLIES = 8
_MIN_RISK = 1e-6


def _round_to_step(value: Column, step: float) -> Column:
    return F.rint(value / step) * step


def blunder_cases(games: DataFrame, *carried: str) -> DataFrame:
    """Build features for plies with a prior eval and clock, using only pre-move information.

    Every feature is discretized into coarse bins, which bounds the number of distinct vectors.
    """
    move_index = F.col("move_index")
    clock = F.col("clock_before")
    win_prob = _round_to_step(
        win_percent(side_sign(move_index) * F.col("eval_before")) / 100, 0.1
    )
    features = {
        "strength": _round_to_step(strength(F.col("player_elo")), 0.5),
        "game_length": _round_to_step(F.log1p("duration"), 1.0),
        "time_left": _round_to_step(F.log1p(clock), 0.5),
        "time_trouble": in_time_trouble(clock, F.col("base")),
        "progress": _round_to_step(F.log1p(move_index), 1.0),
        "in_opening": move_index < OPENING_PLIES,
        "chances": win_prob,
        # In a lost position, the win probability has little room to drop further.
        "hopelessness": F.greatest(0.3 - win_prob, F.lit(0.0)),
        "decidedness": F.abs(win_prob - 0.5),
        "after_blunder": F.col("follows_blunder"),
    }
    return (
        build_rated_ply_facts(filter_timed_games(filter_analysed_games(games)))
        .filter(F.col("eval_before").isNotNull() & clock.isNotNull())
        .select("site", move_index, "is_blunder", feature_array(features), *carried)
    )


def blunder_risk_model(
    games: DataFrame,
    model_dir: str,
    first_test_year: int = FIRST_TEST_YEAR,
    max_copies: int | None = MAX_COPIES,
) -> DataFrame:
    """Train a logistic regression on the earlier years and predict `risk` for each test ply.

    All training plies are used. Their weights are summed per feature vector and label, which is
    lossless and lets the plies be scanned only once.
    """
    train_games, test_games = split_by_year(games, first_test_year)
    label = F.col("is_blunder").cast("double").alias("label")
    examples = blunder_cases(with_weights(train_games, max_copies), "weight")
    train_df = materialize(
        examples.groupBy("features", label).agg(F.sum("weight").alias("weight"))
    )
    estimator = LogisticRegression(
        family="binomial", weightCol="weight", regParam=1e-4, tol=1e-5
    )
    return train_and_score(
        estimator, train_df, blunder_cases(test_games), model_dir
    ).select(
        "site",
        "move_index",
        "is_blunder",
        clamp(F.col("estimate"), _MIN_RISK, 1 - _MIN_RISK).alias("risk"),
    )


def run_blunder_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the blunder risk model, then score the latest games."""
    return blunder_risk_model(
        load_games(spark, data_dir), scratch_folder(spark, "blunder-model")
    )
