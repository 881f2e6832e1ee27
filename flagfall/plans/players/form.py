"""Player performance by day, within a playing session, and relative to peers."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from flagfall.functions.games import SECONDS_PER_DAY, utc_day
from flagfall.functions.movetext import is_analysed
from flagfall.operators.frames import broadcast_if_small
from flagfall.operators.games import (
    filter_analysed_games,
    with_valid_start_time,
    normalize_player_names,
)
from flagfall.operators.plies import (
    build_rated_ply_facts,
    build_ply_facts,
    filter_scored_plies,
    with_mover,
    with_ply_arrays,
)
from flagfall.operators.sides import summarize_sides
from flagfall.operators.windows import apply_lookback_window
from flagfall.sources.scratch import materialize
from flagfall.sources.tables import load_games


def player_form(games: DataFrame) -> DataFrame:
    """Compute each player's mean accuracy per active day and over a rolling 30 calendar days.

    Plies are pre-aggregated by day, so even the most active account has one window row per day.
    """
    games = normalize_player_names(with_valid_start_time(filter_analysed_games(games)))
    rolling_window = Window.partitionBy("player").orderBy("day").rangeBetween(-29, 0)
    n_moves_30d = F.sum("n_moves").over(rolling_window)
    return (
        with_mover(
            filter_scored_plies(
                build_ply_facts(games.withColumn("day", utc_day(F.col("start"))))
            )
        )
        .filter(F.col("player").isNotNull())
        .groupBy("player", "day")
        .agg(F.count("*").alias("n_moves"), F.sum("accuracy").alias("total"))
        .select(
            "player",
            F.date_from_unix_date("day").alias("play_date"),
            "n_moves",
            (F.col("total") / F.col("n_moves")).alias("avg_accuracy"),
            n_moves_30d.alias("n_moves_30d"),
            (F.sum("total").over(rolling_window) / n_moves_30d).alias(
                "avg_accuracy_30d"
            ),
        )
    )


def session_fatigue(
    games: DataFrame, gap_seconds: int = 1800, max_game_no: int = 20
) -> DataFrame:
    """Compute score and blunder rate by game number in a session and whether it follows a loss.

    A session is a sequence of a player's games starting at most `gap_seconds` apart. Games with the
    same start time share a number, which is capped at `max_game_no`. The cap limits the lookback to
    a few hours, so a high-volume account's history can be processed in weekly blocks.
    """
    start = F.col("start")
    analysed_movetext = F.when(is_analysed(F.col("moves")), F.col("moves"))
    stats_by_start = (
        summarize_sides(
            with_ply_arrays(
                with_valid_start_time(games).withColumn("moves", analysed_movetext)
            )
        )
        .filter(F.col("player").isNotNull())
        .groupBy("player", start)
        .agg(
            F.count("*").alias("n_games"),
            F.count("score").alias("n_finished"),
            F.sum("score").alias("points"),
            (F.count_if(F.col("score") == 0) > 0).alias("lost"),
            F.sum("n_moves").alias("n_moves"),
            F.sum("n_blunders").alias("n_blunders"),
        )
    )

    def sessionize(df: DataFrame, window: WindowSpec) -> DataFrame:
        is_same_session = F.coalesce(
            start - F.lag(start).over(window) <= gap_seconds, F.lit(False)
        )
        numbered = df.withColumns(
            {
                "number": F.row_number().over(window),
                "continues": is_same_session,
                "after_loss": is_same_session & F.lag("lost").over(window),
            }
        )
        session_start_row = F.max(F.when(~F.col("continues"), F.col("number"))).over(
            window
        )
        return numbered.withColumn(
            "game_no",
            F.least(F.col("number") - session_start_row + 1, F.lit(max_game_no)),
        )

    lookback_seconds = max_game_no * gap_seconds
    sessionized = apply_lookback_window(
        stats_by_start,
        sessionize,
        key="player",
        position="start",
        reach=lookback_seconds,
        block_size=max(lookback_seconds, 7 * SECONDS_PER_DAY),
    )
    return sessionized.groupBy("game_no", "after_loss").agg(
        F.sum("n_games").alias("n_games"),
        F.try_divide(F.sum("points"), F.sum("n_finished")).alias("avg_score"),
        F.sum("n_moves").alias("n_moves"),
        F.try_divide(F.sum("n_blunders"), F.sum("n_moves")).alias("blunder_rate"),
    )


def accuracy_outliers(
    games: DataFrame,
    min_moves: int = 50,
    min_excess: float = 1.0,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Compare each player's accuracy with all plies at the same speeds and 200-point rating bands.

    A player is `flagged` if their accuracy exceeds their peers' by more than `min_excess` points
    and more than `min_z_score` standard errors. A flag warrants review but is not proof of cheating.
    """
    peer_keys, n = ["band", "speed"], F.col("n")
    player_stats = materialize(
        with_mover(
            filter_scored_plies(
                build_rated_ply_facts(
                    normalize_player_names(filter_analysed_games(games))
                )
            )
        )
        .groupBy("player", F.floor(F.col("player_elo") / 200).alias("band"), "speed")
        .agg(
            F.count("*").alias("n"),
            F.avg("accuracy").alias("mean"),
            F.var_pop("accuracy").alias("variance"),
        )
    )
    # Most plies score close to 100, so compute the variance from the distance to 100 to avoid
    # catastrophic cancellation when subtracting the squares.
    loss = 100 - F.col("mean")
    peer_mean_loss = F.sum(n * loss) / F.sum(n)
    peer_mean_sq_loss = F.sum(n * (F.col("variance") + loss**2)) / F.sum(n)
    peer_stats = player_stats.groupBy(peer_keys).agg(
        (100 - peer_mean_loss).alias("peer_mean"),
        F.greatest(peer_mean_sq_loss - peer_mean_loss**2, F.lit(0.0)).alias(
            "peer_variance"
        ),
    )
    excess = F.col("avg_accuracy") - F.col("expected_accuracy")
    return (
        player_stats.filter(F.col("player").isNotNull())
        .join(broadcast_if_small(peer_stats), peer_keys)
        .groupBy("player")
        .agg(
            F.sum(n).alias("n_moves"),
            (F.sum(n * F.col("mean")) / F.sum(n)).alias("avg_accuracy"),
            (F.sum(n * F.col("peer_mean")) / F.sum(n)).alias("expected_accuracy"),
            (F.sqrt(F.sum(n * F.col("peer_variance"))) / F.sum(n)).alias("std_error"),
        )
        .filter(F.col("n_moves") >= min_moves)
        .withColumn(
            "flagged",
            (excess > min_excess) & (excess > min_z_score * F.col("std_error")),
        )
    )


def run_player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each player's daily and rolling 30-day accuracy."""
    return player_form(load_games(spark, data_dir))


def run_session_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report score and blunder rate by game number in a session and whether it follows a loss."""
    return session_fatigue(load_games(spark, data_dir))


def run_accuracy_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's accuracy with their peer group and flag high outliers."""
    return accuracy_outliers(load_games(spark, data_dir))
