"""Estimate a player's rating from their play in a single game."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.games import side_sign
from flagfall.functions.numeric import array_mean, clamp
from flagfall.functions.ratings import (
    HIGHEST_RATING,
    LOWEST_RATING,
    is_plausible_rating,
)
from flagfall.models.features import with_pace_features
from flagfall.models.training import (
    FIRST_TEST_YEAR,
    MAX_COPIES,
    feature_array,
    split_by_year,
    train_and_score,
    with_weights,
)
from flagfall.operators.sides import opponent_entries, own, summarize_sides
from flagfall.sources.scratch import materialize, scratch_folder
from flagfall.sources.tables import load_games

MIN_OWN_PLIES = 10


def rating_cases(games: DataFrame, *carried: str) -> DataFrame:
    """Build features for sides with enough plies, using only movetext, time control and colour.

    Players are paired by rating, so the opponent's play is also predictive.
    """
    side = F.col("side_index")
    n_moves = F.col("n_moves")

    def mean_log_win_drop(win_drops: Column, sign: Column) -> Column:
        log_drops = F.transform(
            F.array_compact(win_drops),
            lambda drop: F.log1p(F.greatest(sign * drop, F.lit(0.0))),
        )
        return array_mean(log_drops)

    features = {
        "inaccuracy": 100 - F.col("avg_accuracy"),
        "unscored": F.col("avg_accuracy").isNull(),
        "centipawn_loss": F.log1p("avg_cp_loss"),
        "own_loss": mean_log_win_drop(own("win_drops"), side_sign(side)),
        "opposing_loss": mean_log_win_drop(
            opponent_entries("win_drops"), -side_sign(side)
        ),
        "inaccuracies": F.col("n_inaccuracies") / n_moves,
        "mistakes": F.col("n_mistakes") / n_moves,
        "blunders": F.col("n_blunders") / n_moves,
        "length": F.log(n_moves),
        "game_length": F.log1p("duration"),
        "untimed": F.col("base").isNull(),
        "pace": array_mean(F.transform(own("paces"), F.log1p)),
        "black": side,
    }
    return (
        summarize_sides(with_pace_features(games))
        .filter(F.col("n_plies") - side >= 2 * MIN_OWN_PLIES - 1)
        .select("site", "side", "rating", feature_array(features), *carried)
    )


def rating_estimator(
    games: DataFrame,
    model_dir: str,
    first_test_year: int = FIRST_TEST_YEAR,
    max_copies: int | None = MAX_COPIES,
) -> DataFrame:
    """Train a ridge regression on the earlier years and estimate a rating for each test side.

    Sides without a recorded rating are scored too.
    """
    train_games, test_games = split_by_year(games, first_test_year)
    examples = rating_cases(with_weights(train_games, max_copies), "weight")
    train_df = materialize(
        examples.filter(is_plausible_rating(F.col("rating"))).drop("site", "side")
    )
    estimator = LinearRegression(
        labelCol="rating", weightCol="weight", solver="normal", regParam=1.0
    )
    return train_and_score(
        estimator, train_df, rating_cases(test_games), model_dir
    ).select(
        "site",
        "side",
        "rating",
        clamp(F.col("estimate"), LOWEST_RATING, HIGHEST_RATING).alias(
            "estimated_rating"
        ),
    )


def run_rating_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the single-game rating model, then score the latest games."""
    return rating_estimator(
        load_games(spark, data_dir), scratch_folder(spark, "rating-model")
    )
