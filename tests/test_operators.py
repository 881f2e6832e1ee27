"""Test generic operators and the code paths that jobs use only on large or skewed data."""

import pytest
from pyspark.sql import functions as F

from flagfall.operators.frames import (
    BROADCAST_LIMIT_KEY,
    filter_without_pushdown,
    fits_broadcast,
    union_by_name,
)
from flagfall.operators.marked_rows import RowLocationSet, with_row_locations
from flagfall.operators.plies import (
    annotate_plies,
    explode_plies,
    build_ply_facts,
    with_accuracy,
)
from flagfall.operators.ply_table import with_game_stage, with_previous_plies
from flagfall.operators.skew import lookup_join
from flagfall.plans.openings.lines import opening_tree
from flagfall.session import overridden
from flagfall.sources.tables import load_games
from tests.support.compare import assert_same_rows
from tests.support.rows import create_dataframe, read_rows
from tests.support.running import NO_BROADCAST_SETTINGS, run_selected_jobs


@pytest.mark.parametrize("block_size", [2, 7, 4096])
def test_window_and_row_local_implementations_match(spark, awkward_dir, block_size):
    rows = [
        row | {"site": str(index)} for index, row in enumerate(read_rows(awkward_dir))
    ]
    games = create_dataframe(spark, rows)
    plies = annotate_plies(
        explode_plies(games).select("site", "move_index", "move_text")
    )
    accuracy_df = with_accuracy(
        with_previous_plies(plies, block_size=block_size), "mover"
    )
    columns = [
        "site",
        "move_index",
        "time_spent",
        "win_percent_before",
        "accuracy",
        "game_stage",
    ]
    assert_same_rows(
        with_game_stage(accuracy_df, block_size=block_size).select(columns),
        build_ply_facts(games).select(columns),
    )


def test_filter_without_pushdown_matches_standard_filter(spark):
    df = spark.createDataFrame(
        [(1, True), (2, False), (3, None)], "n int, keep boolean"
    )
    assert_same_rows(filter_without_pushdown(df, F.col("keep")), [(1, True)])


def test_fits_broadcast_accounts_for_string_size(spark):
    df = spark.range(10).select(F.repeat(F.lit("x"), 1000).alias("text"))
    for limit, expected in [(11_000, True), (10_000, False)]:
        with overridden(spark, {BROADCAST_LIMIT_KEY: limit}):
            assert fits_broadcast(df) == expected
    with pytest.raises(TypeError):
        fits_broadcast(df.select(F.array("text")))


@pytest.mark.parametrize(("max_bytes", "n_parts"), [(10**6, 1), (400, 2), (0, 3)])
def test_row_location_set_flags_exact_rows_at_any_broadcast_limit(
    spark, max_bytes, n_parts
):
    df = with_row_locations(spark.range(1000, numPartitions=4))
    predicate = "id % 7 = 0 AND id < 750"
    with overridden(spark, {BROADCAST_LIMIT_KEY: max_bytes}):
        locations = RowLocationSet(df.filter(predicate))
    parts = list(locations.flag(df))
    assert len(locations.files) == 3 and len(parts) == n_parts
    assert_same_rows(
        union_by_name(parts).select("id", "is_marked"), df.selectExpr("id", predicate)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_above_broadcast_limit_spreads_hot_key_across_partitions(
    spark, how
):
    key_expr = "if(id % 3 = 0, 7, nullif(id, 1)) AS key"
    df = spark.range(3000).selectExpr("id", key_expr)
    lookup_df = spark.range(900).toDF("key")
    with overridden(
        spark, {**NO_BROADCAST_SETTINGS, "spark.sql.adaptive.enabled": False}
    ):
        joined = lookup_join(df, lookup_df, ["key"], "id", how)
        assert_same_rows(joined, df.join(lookup_df, "key", how))
        n_partitions = (
            joined.select("key", F.spark_partition_id())
            .distinct()
            .filter("key = 7")
            .count()
        )
    assert n_partitions > 1


def test_opening_tree_is_independent_of_initial_depth(spark, awkward_dir):
    games = load_games(spark, awkward_dir)
    assert_same_rows(
        opening_tree(games, first_depth=1), opening_tree(games, first_depth=1000)
    )


@pytest.fixture(scope="module")
def broadcast(spark, request, awkward_dir):
    return run_selected_jobs(spark, request, awkward_dir)


@pytest.fixture(scope="module")
def shuffled(spark, request, awkward_dir):
    with overridden(spark, NO_BROADCAST_SETTINGS):
        return run_selected_jobs(spark, request, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "accuracy_outliers",
        "blunder_report_refresh",
        "monthly_rating_replay",
        "opening_performance",
        "opening_tree",
        "player_strength_fit",
        "player_win_rank",
        "position_eval_transfer",
        "position_frequency",
        "rating_pools",
    ],
)
def test_results_match_with_broadcast_disabled(broadcast, shuffled, name):
    assert_same_rows(shuffled[name].result(), broadcast[name].result(), tolerance=1e-7)


def test_overridden_settings_are_restored_on_error(spark):
    settings = {"spark.sql.shuffle.partitions": 2, "flagfall.made.up": "yes"}
    with pytest.raises(ZeroDivisionError), overridden(spark, settings):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]
