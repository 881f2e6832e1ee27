"""Move tables from the recorded live feed, where plies can be missing, resent or corrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.feed import delay_seconds, is_on_time
from flagfall.functions.games import side_name
from flagfall.operators.plies import Perspective, annotate_plies, with_accuracy
from flagfall.operators.ply_table import (
    get_latest_plies,
    with_game_stage,
    with_previous_plies,
)
from flagfall.sources.tables import load_live_plies


def ply_table_accuracy(
    messages: DataFrame, perspective: Perspective = "white"
) -> DataFrame:
    """Compute time spent, win percentage and accuracy from each ply's latest message."""
    plies = get_latest_plies(annotate_plies(messages), "eval_pawns", "clock_seconds")
    return with_accuracy(with_previous_plies(plies), perspective).select(
        "site",
        "move_index",
        side_name(F.col("move_index")).alias("player"),
        "clock_seconds",
        "time_spent",
        "win_percent_before",
        "win_percent",
        "accuracy",
    )


def ply_table_stages(messages: DataFrame) -> DataFrame:
    """Compute running capture and king-move counts and game stage from each ply's latest message."""
    plies = get_latest_plies(annotate_plies(messages), "is_capture", "is_king_move")
    return with_game_stage(plies).select(
        "site",
        "move_index",
        "total_captures",
        "player_king_moves",
        "max_king_moves_so_far",
        "game_stage",
    )


def feed_health(messages: DataFrame) -> DataFrame:
    """Count plies that were resent, corrected or never on time, by hour of first arrival.

    A ply is resent if the same text arrived more than once, and corrected if different texts
    arrived; it can be both. Its delay is the minimum across its messages.
    """
    text_hash = F.xxhash64(F.coalesce("move_text", F.lit("")))
    delay = F.col("delay")
    versions = messages.groupBy("site", "move_index", text_hash).agg(
        F.min("received_at").alias("first_received"),
        F.count("*").alias("n_messages"),
        F.min(delay_seconds(F.col("played_at"), F.col("received_at"))).alias("delay"),
    )
    plies = versions.groupBy("site", "move_index").agg(
        F.min("first_received").alias("first_received"),
        F.sum("n_messages").alias("n_messages"),
        (F.max("n_messages") > 1).alias("resent"),
        (F.count("*") > 1).alias("corrected"),
        F.min(delay).alias("delay"),
    )
    return plies.groupBy(
        F.window("first_received", "1 hour")["start"].alias("hour_start")
    ).agg(
        F.count("*").alias("n_plies"),
        F.sum("n_messages").alias("n_messages"),
        F.count_if("resent").alias("n_resent"),
        F.count_if("corrected").alias("n_corrected"),
        F.count_if(~is_on_time(delay)).alias("n_never_on_time"),
        F.max(delay).alias("max_delay_seconds"),
    )


def run_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly counts of resent, corrected and late plies in the live feed."""
    return feed_health(load_live_plies(spark, data_dir))


def run_ply_table_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time spent and accuracy for the recorded feed, which has one row per move."""
    return ply_table_accuracy(load_live_plies(spark, data_dir))


def run_ply_table_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts and game stage for the recorded feed, which has one row per move."""
    return ply_table_stages(load_live_plies(spark, data_dir))
