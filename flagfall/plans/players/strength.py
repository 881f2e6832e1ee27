"""Player rankings fitted to all game results, independent of the site's own ratings.

Games are aggregated by player pair once, and the pairs are never reshuffled: each iteration joins
the current player values to them and partially aggregates by player within each task.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.games import BLACK_WINS, WHITE_WINS
from flagfall.functions.numeric import log_loss, logistic
from flagfall.functions.ratings import ELO_SCALE, STARTING_RATING
from flagfall.operators.fixed_point import solve_fixed_point
from flagfall.operators.games import filter_valid_pairings
from flagfall.operators.pairs import (
    PairTable,
    explode_pair_players,
    aggregate_head_to_head,
)
from flagfall.session import create_isolated_session
from flagfall.sources.scratch import materialize_as_parquet
from flagfall.sources.tables import load_games


def fit_strengths(pairs: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Fit Bradley-Terry strengths to `aggregate_head_to_head` records, as Elo ratings around 1500.

    A standard normal prior makes the solution unique, even for undefeated players and disconnected
    components. Each iteration takes one Newton step per player, holding opponent strengths fixed.
    """
    spark = pairs.sparkSession
    pairs = materialize_as_parquet(
        pairs, "pairs", reader=create_isolated_session(spark)
    )
    n = F.col("n_games")
    points = F.col("points")
    strength = F.col("value")
    initial_state = materialize_as_parquet(
        pairs.select(explode_pair_players({"n_games": n}, {}))
        .groupBy("player")
        .agg(F.sum(n).alias("n_games"), F.lit(0.0).alias("value")),
        "players",
    )
    pair_table = PairTable(pairs, initial_state.select("player", strength))

    strength_diff = F.col("first_value") - F.col("second_value")
    # Compute both probabilities directly: `1 - win_prob` loses all precision for very uneven pairs.
    win_prob = logistic(strength_diff)
    loss_prob = logistic(-strength_diff)
    terms = {
        "surplus": points * loss_prob - (n - points) * win_prob,
        "curvature": n * win_prob * loss_prob,
        "misfit": n * log_loss(strength_diff, points / n) / 2,
    }
    gradient, curvature, data_loss = map(F.col, terms)
    player_terms = explode_pair_players(
        {"curvature": curvature, "misfit": data_loss}, {"surplus": gradient}
    )
    sum_exprs = [F.sum(name).alias(name) for name in terms]
    newton_step = {
        "step": (gradient - strength) / (curvature + 1),
        "residual": (gradient - strength) / F.sqrt(curvature + 1),
        "loss": data_loss + strength**2 / 2,
    }

    def compute_step(players: DataFrame) -> DataFrame:
        pair_terms = pair_table.with_values(players).withColumns(terms)
        sums = pair_terms.select(player_terms).groupBy("player").agg(*sum_exprs)
        return players.join(sums.hint("shuffle_hash"), "player", "left").withColumns(
            newton_step
        )

    fitted = solve_fixed_point(initial_state, compute_step, tolerance)
    rating = STARTING_RATING + strength * ELO_SCALE / math.log(10)
    ratings = fitted.select("player", "n_games", rating.alias("fitted_rating"))
    return materialize_as_parquet(ratings, "strengths", reader=spark)


def _count_defeats(games: DataFrame) -> DataFrame:
    """Return the `count` of decisive games per `winner` and `loser`."""
    white_won = F.col("result") == WHITE_WINS
    white = F.col("white")
    black = F.col("black")
    return (
        filter_valid_pairings(
            games.filter(F.col("result").isin(WHITE_WINS, BLACK_WINS))
        )
        .groupBy(
            F.when(white_won, white).otherwise(black).alias("winner"),
            F.when(white_won, black).otherwise(white).alias("loser"),
        )
        .count()
    )


def _records(defeats: DataFrame) -> DataFrame:
    is_winner = F.col("role") == "winner"
    n = F.col("count")
    return (
        defeats.unpivot("count", ["winner", "loser"], "role", "player")
        .groupBy("player")
        .agg(
            F.sum(F.when(is_winner, n).otherwise(0)).alias("n_wins"),
            F.sum(F.when(is_winner, 0).otherwise(n)).alias("n_losses"),
            F.count_if(is_winner).alias("n_beaten"),
        )
    )


def player_win_rank(
    games: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute PageRank over decisive games, with edges directed from loser to winner.

    The rank of undefeated players (dangling nodes) is redistributed uniformly. This only rescales
    the solution, so the iterations skip it and the final normalisation accounts for it.
    """
    spark = games.sparkSession
    n = F.col("count")
    rank = F.col("value")
    defeats = materialize_as_parquet(
        _count_defeats(games), "defeats", reader=create_isolated_session(spark)
    )
    initial_state = materialize_as_parquet(
        _records(defeats).withColumn("value", F.lit(1.0)), "players"
    )
    contrib_cols = ["player", F.try_divide(rank, "n_losses").alias("value")]
    pair_table = PairTable(
        defeats.toDF("first", "second", "count"),
        initial_state.select(contrib_cols),
        ["second"],
    )

    winner = F.col("first").alias("player")
    inflow = F.sum(n * F.col("second_value"))
    step = 1 + damping * F.coalesce("inflow", F.lit(0.0)) - rank
    residual_scale = F.sqrt(1 + F.col("n_beaten"))
    power_step = {"step": step, "residual": step / residual_scale, "loss": F.abs(step)}

    def compute_step(players: DataFrame) -> DataFrame:
        inflows = (
            pair_table.with_values(players.select(contrib_cols))
            .groupBy(winner)
            .agg(inflow.alias("inflow"))
        )
        return players.join(inflows.hint("shuffle_hash"), "player", "left").withColumns(
            power_step
        )

    ranks = materialize_as_parquet(
        solve_fixed_point(initial_state, compute_step, tolerance), "ranks", reader=spark
    )
    total_rank = ranks.select(F.sum(rank)).scalar()
    return ranks.select(
        "player", "n_wins", "n_losses", (rank / total_rank).alias("win_rank")
    )


def run_player_strength_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one rating per player, fitted jointly to all results."""
    return fit_strengths(aggregate_head_to_head(load_games(spark, data_dir)))


def run_player_win_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's PageRank, where wins over highly ranked players carry more weight."""
    return player_win_rank(load_games(spark, data_dir))
