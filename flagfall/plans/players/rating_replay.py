"""Elo ratings recomputed from results alone."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagfall.functions.periods import month_number, format_month
from flagfall.functions.ratings import STARTING_RATING, expected_score
from flagfall.operators.frames import BYTES_PER_FIELD, broadcast_limit, union_by_name
from flagfall.operators.pairs import PAIR_COLUMNS, aggregate_head_to_head
from flagfall.operators.skew import find_hot_keys, salted_join
from flagfall.session import (
    create_isolated_session,
    shuffle_partitions,
    tune_for_iterations,
)
from flagfall.sources.files import make_folder
from flagfall.sources.scratch import materialize, scratch_folder, materialize_as_parquet
from flagfall.sources.tables import load_games

MONTHS_PER_WRITE = 12

# Unlike integers, decimal literals are not inlined by codegen, so iterations reuse compiled code.
_MONTH_TYPE = "decimal(10)"
_RATING_STATE_SCHEMA = (
    f"player string, month {_MONTH_TYPE}, next_month {_MONTH_TYPE}, n_games bigint, rating_before double, "
    "rating_after double"
)


def monthly_rating_replay(
    games: DataFrame, k_factor: float = 32.0, full_weight_games: int = 10
) -> DataFrame:
    """Compute each player's rating at the start and end of every month they were active.

    All games in a month use start-of-month ratings. The total weight of a player's games in a month
    is capped at `full_weight_games`, so a high-volume account's rating cannot overshoot.

    Months are processed sequentially, and each iteration handles only that month's active players.
    An updated rating is stored with the player's next active month and is not used until then.
    A month's ratings are broadcast if small enough; otherwise the join salts its hot keys.
    """
    spark = games.sparkSession
    iter_spark = create_isolated_session(games.sparkSession)
    games_with_month = games.withColumn(
        "month", month_number(F.col("archive_month")).cast(_MONTH_TYPE)
    )
    pairs = _materialize_by_month(
        aggregate_head_to_head(games_with_month, "month"), PAIR_COLUMNS, iter_spark
    )
    activity = _materialize_by_month(_monthly_activity(pairs), ["player"], iter_spark)
    estimated_bytes = F.sum(F.octet_length("player") + 2 * BYTES_PER_FIELD)
    month_stats = sorted(
        activity.groupBy("month").agg(F.count("*"), estimated_bytes).collect()
    )

    first_rating, second_rating = (
        F.coalesce(f"{side}_rating", F.lit(STARTING_RATING)) for side in PAIR_COLUMNS
    )
    surplus = F.col("points") - F.col("n_games") * expected_score(
        first_rating - second_rating
    )
    sides = F.stack(
        F.lit(2), "first", first_rating, surplus, "second", second_rating, -surplus
    )
    sides = sides.alias("player", "rating", "surplus")
    n_games = F.max("n_games")
    rating_before = F.max("rating")
    rating_delta = (
        k_factor
        * F.sum("surplus")
        / F.greatest(F.lit(1.0), n_games / full_weight_games)
    )
    state_aggs = [
        *(F.max(name).alias(name) for name in ("month", "next_month", "n_games")),
        rating_before.alias("rating_before"),
        (rating_before + rating_delta).alias("rating_after"),
    ]

    make_folder(spark, state_dir := scratch_folder(spark, "standings"))
    max_partitions = shuffle_partitions(spark)
    max_broadcast_bytes = broadcast_limit(spark)
    for batch in batched(month_stats, MONTHS_PER_WRITE):
        tune_for_iterations(
            iter_spark, max(n_players for _, n_players, _ in batch), max_partitions
        )
        month_range = batch[0].month, batch[-1].month
        saved_state = (
            iter_spark.read.schema(_RATING_STATE_SCHEMA)
            .parquet(state_dir)
            .coalesce(shuffle_partitions(iter_spark))
        )
        state, batch_pairs, batch_activity = cached_dfs = [
            df.filter(F.col(name).between(*month_range)).cache()
            for df, name in [
                (saved_state, "next_month"),
                (pairs, "month"),
                (activity, "month"),
            ]
        ]
        updates = []
        for month, _, n_bytes in batch:
            ratings = state.filter(f"next_month = {month}").selectExpr(
                "player", "rating_after"
            )
            rated_pairs = _with_ratings(
                batch_pairs.filter(f"month = {month}"),
                ratings,
                n_bytes <= max_broadcast_bytes,
            )
            player_rows = rated_pairs.select(sides).unionByName(
                batch_activity.filter(f"month = {month}"), True
            )
            updates.append(materialize(player_rows.groupBy("player").agg(*state_aggs)))
            state = state.union(updates[-1])
        batch_updates = union_by_name(updates).coalesce(shuffle_partitions(iter_spark))
        batch_updates.sortWithinPartitions("next_month").write.parquet(
            state_dir, mode="append"
        )
        for df in cached_dfs:
            df.unpersist()
    rating_history = spark.read.schema(_RATING_STATE_SCHEMA).parquet(state_dir)
    return rating_history.select(
        "player",
        format_month(F.col("month").cast("int")).alias("archive_month"),
        "n_games",
        "rating_before",
        "rating_after",
    )


def _materialize_by_month(
    df: DataFrame, key_cols: Sequence[str], read_session: SparkSession
) -> DataFrame:
    """Materialize `df` clustered by month to enable data skipping for month filters."""
    partitioned = df.repartitionByRange("month", F.xxhash64(*key_cols))
    return materialize_as_parquet(
        partitioned.sortWithinPartitions("month"), "by-month", reader=read_session
    )


def _monthly_activity(pairs: DataFrame) -> DataFrame:
    """Return each player's `n_games` per month and the `next_month` in which they are active."""
    window = Window.partitionBy("player").orderBy("month")
    return (
        pairs.withColumn("player", F.explode(F.array(*PAIR_COLUMNS)))
        .groupBy("month", "player")
        .agg(F.sum("n_games").alias("n_games"))
        .withColumn("next_month", F.lead("month").over(window))
    )


def _with_ratings(
    pairs: DataFrame, ratings: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Add `first_rating` and `second_rating`, which are null for players with no prior rating."""
    rated_pairs = pairs
    for side, other_side in (PAIR_COLUMNS, PAIR_COLUMNS[::-1]):
        side_ratings = ratings.toDF(side, f"{side}_rating")
        if can_broadcast:
            rated_pairs = rated_pairs.join(F.broadcast(side_ratings), side, "left")
        else:
            rated_pairs = salted_join(
                rated_pairs,
                side_ratings,
                [side],
                other_side,
                find_hot_keys(pairs, [side]),
            )
    return rated_pairs


def run_monthly_rating_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute monthly Elo ratings from game results."""
    return monthly_rating_replay(load_games(spark, data_dir))
