"""Predict a game's result after twenty moves."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.games import white_score
from flagfall.functions.scoring import capped_eval, win_percent
from flagfall.models.features import strength
from flagfall.models.training import (
    FIRST_TEST_YEAR,
    MAX_COPIES,
    feature_array,
    split_by_year,
    train_and_score,
    with_weights,
)
from flagfall.operators.frames import filter_without_pushdown
from flagfall.operators.games import (
    filter_analysed_games,
    filter_finished_games,
    filter_rated_games,
    with_time_control,
)
from flagfall.operators.plies import with_ply_arrays
from flagfall.sources.scratch import materialize, scratch_folder
from flagfall.sources.tables import load_games

LAST_FEATURE_PLY = 39


def outcome_cases(games: DataFrame, *carried: str) -> DataFrame:
    """Build features as of move twenty for finished, rated games that continue past that move."""
    eval_pawns = F.get("evals", LAST_FEATURE_PLY)
    white_clock, black_clock = (
        F.get("clocks", LAST_FEATURE_PLY - offset) + 1.0 for offset in (1, 0)
    )
    time_lead = (white_clock - black_clock) / (white_clock + black_clock)
    features = {
        "eval": capped_eval(eval_pawns),
        "chances": win_percent(eval_pawns) / 100 - 0.5,
        "rating_lead": strength(F.col("whiteelo")) - strength(F.col("blackelo")),
        "time_lead": time_lead,
        "time_lead_without_increment": F.when(F.col("increment") == 0, time_lead),
    }
    parsed_games = with_ply_arrays(
        with_time_control(
            filter_analysed_games(filter_finished_games(filter_rated_games(games)))
        )
    )
    return filter_without_pushdown(
        parsed_games, (F.col("n_plies") > LAST_FEATURE_PLY + 1) & eval_pawns.isNotNull()
    ).select(
        "site",
        white_score(F.col("result")).alias("white_score"),
        (win_percent(eval_pawns) / 100).alias("eval_only"),
        feature_array(features),
        *carried,
    )


def outcome_predictor(
    games: DataFrame,
    model_dir: str,
    first_test_year: int = FIRST_TEST_YEAR,
    max_copies: int | None = MAX_COPIES,
) -> DataFrame:
    """Train on the earlier years and predict White's expected score for each test game.

    A draw is weighted as half a win and half a loss. `eval_only` is the baseline prediction.
    """
    train_games, test_games = split_by_year(games, first_test_year)
    examples = outcome_cases(with_weights(train_games, max_copies), "weight")
    train_df = (
        materialize(examples.select("features", "white_score", "weight"))
        .withColumn("label", F.explode(F.lit([0.0, 1.0])))
        .withColumn(
            "weight",
            F.col("weight") * (1 - F.abs(F.col("label") - F.col("white_score"))),
        )
        .filter(F.col("weight") > 0)
    )
    estimator = LogisticRegression(
        family="binomial", weightCol="weight", regParam=0.01, tol=1e-5
    )
    return train_and_score(
        estimator, train_df, outcome_cases(test_games), model_dir
    ).select(
        "site", "white_score", "eval_only", F.col("estimate").alias("predicted_score")
    )


def run_outcome_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the move-twenty outcome model, then score the latest games."""
    return outcome_predictor(
        load_games(spark, data_dir), scratch_folder(spark, "outcome-model")
    )
