"""Shared model utilities: feature arrays, train/test split by year, persistence and scoring.

Models train on and score every sample, including duplicates. Each sample has a weight, which is
1 unless its game appears in the archive more than a model's `max_copies` times.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.games import is_known
from flagfall.functions.numeric import logistic
from flagfall.operators.skew import lookup_join
from flagfall.sources.scratch import materialize

FIRST_TEST_YEAR = 2023
MAX_COPIES = 100


def feature_array(features: Mapping[str, Column]) -> Column:
    """Assemble the features into one array. Nulls become 0, so centre nullable features."""
    values = [
        F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features.values()
    ]
    return F.array(values).alias("features")


def split_by_year(
    games: DataFrame, first_test_year: int
) -> tuple[DataFrame, DataFrame]:
    """Split games into training and test sets by year. Each scan prunes the other set's months."""
    is_train = F.col("archive_month") < f"{first_test_year:04d}"
    return games.filter(is_train), games.filter(~is_train)


def with_weights(games: DataFrame, max_copies: int | None) -> DataFrame:
    """Add a sample `weight`: 1, or `max_copies / count` for games with over `max_copies` rows.

    Games are identified by known site and start time, never by their moves. The cap prevents
    accidental duplicates of one game from dominating training. Pass `None` to disable it.
    """
    if max_copies is None:
        return games.withColumn("weight", F.lit(1.0))
    game_key = F.when(is_known(F.col("site")), F.xxhash64("site", "utcdate", "utctime"))
    games = games.withColumn("identity", game_key)
    overrepresented = (
        games.groupBy("identity").count().filter(F.col("count") > max_copies)
    )
    weights = materialize(
        overrepresented.select(
            "identity", (max_copies / F.col("count")).alias("weight")
        )
    )
    return lookup_join(games, weights, ["identity"], "moves").fillna({"weight": 1.0})


def train_and_score(
    estimator: LogisticRegression | LinearRegression,
    train_df: DataFrame,
    scoring_df: DataFrame,
    model_dir: str,
) -> DataFrame:
    """Fit a model, save it to `model_dir`, reload it and add its `estimate` to `scoring_df`.

    For a classifier, the estimate is the probability of label 1. The estimate is null if `train_df`
    is empty. Coefficients are applied as a column expression, which is far faster than `transform`.
    """
    if train_df.isEmpty():
        return scoring_df.withColumn("estimate", F.lit(None).cast("double"))
    fitted = estimator.fit(train_df.withColumn("features", array_to_vector("features")))
    fitted.write().overwrite().save(model_dir)
    model = type(fitted).load(model_dir)
    weights = enumerate(model.coefficients.toArray().tolist())
    margin = sum(
        (F.col("features")[index] * weight for index, weight in weights),
        model.intercept,
    )
    is_classifier = isinstance(estimator, LogisticRegression)
    return scoring_df.withColumn(
        "estimate", logistic(margin) if is_classifier else margin
    )
