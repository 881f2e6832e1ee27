"""Detect engine-like play with a classifier trained on fair-play verdicts."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.numeric import array_sum, count_where
from flagfall.models.features import with_pace_features, strength
from flagfall.models.training import feature_array, train_and_score
from flagfall.operators.sides import own, summarize_sides
from flagfall.sources.scratch import materialize, scratch_folder
from flagfall.sources.tables import load_accounts, load_games

# An account is held out of training if the SHA-256 of its name starts with one of these digits.
HELD_OUT_DIGITS = "01234"
_NEAR_PERFECT_ACCURACY = 98


def build_player_features(games: DataFrame) -> DataFrame:
    """Build accuracy, timing and result features for each `username` with an analysed game."""
    sides = (
        summarize_sides(with_pace_features(games))
        .filter(F.col("player").isNotNull())
        .withColumns(
            {
                "accuracies": F.array_compact("own_accuracies"),
                "log_paces": F.transform(F.array_compact(own("paces")), F.log1p),
            }
        )
    )
    accuracies = F.col("accuracies")
    paces = F.col("log_paces")

    def average_per_ply(total: Column, plies: Column) -> Column:
        return F.try_divide(F.sum(total), F.sum(F.array_size(plies)))

    mean_pace = average_per_ply(array_sum(paces), paces)
    mean_squared_pace = average_per_ply(
        array_sum(F.transform(paces, lambda pace: pace * pace)), paces
    )
    inaccuracy = 100 - average_per_ply(array_sum(accuracies), accuracies)
    n_near_perfect = count_where(
        accuracies, lambda accuracy: accuracy >= _NEAR_PERFECT_ACCURACY
    )
    features = {
        "inaccuracy": F.log1p(inaccuracy),
        "unscored": inaccuracy.isNull(),
        "near_perfect_moves": average_per_ply(n_near_perfect, accuracies),
        "blunders": F.try_divide(F.sum("n_blunders"), F.sum("n_moves")),
        "pace": mean_pace,
        "pace_spread": F.sqrt(F.abs(mean_squared_pace - mean_pace**2)),
        "unclocked": mean_pace.isNull(),
        "strength": F.avg(strength(F.col("rating"))),
        "score": F.avg("score") - 0.5,
        "game_length": F.avg(F.log1p("duration")),
    }
    return sides.groupBy(F.col("player").alias("username")).agg(feature_array(features))


def score_fair_play(games: DataFrame, accounts: DataFrame, model_dir: str) -> DataFrame:
    """Score each account with an analysed game for engine assistance, as `suspicion` in [0, 1].

    The model trains on labelled accounts that are not `held_out`, leaving the rest for evaluation.
    `suspicion` is null unless the training set contains both classes. The score is intended to
    rank accounts for review.
    """
    label = F.col("assisted")
    is_held_out = F.substring(F.sha2("username", 256), 1, 1).isin(*HELD_OUT_DIGITS)
    examples = materialize(
        accounts.select("username", label, is_held_out.alias("held_out")).join(
            build_player_features(games), "username"
        )
    )
    train_df = examples.filter(label.isin(0, 1) & ~F.col("held_out"))
    if not train_df.agg(F.min(label) < F.max(label)).first()[0]:
        train_df = train_df.limit(0)
    estimator = LogisticRegression(
        family="binomial", labelCol="assisted", regParam=0.01, tol=1e-5
    )
    return train_and_score(estimator, train_df, examples, model_dir).select(
        "username", label, "held_out", F.col("estimate").alias("suspicion")
    )


def run_fair_play_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the fair-play classifier, then score every account with analysed games."""
    games = load_games(spark, data_dir)
    accounts = load_accounts(spark, data_dir)
    return score_fair_play(games, accounts, scratch_folder(spark, "fair-play-model"))
