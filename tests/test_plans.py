"""Test the physical plan properties that jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from flagfall.jobs import discover_jobs
from flagfall.operators.frames import fits_broadcast
from flagfall.operators.marked_rows import RowLocationSet, with_row_locations
from flagfall.operators.pairs import PairTable
from flagfall.plans.openings.positions import position_visits
from flagfall.plans.reports.accuracy import accuracy_by_stage, accuracy_by_time
from flagfall.plans.reports.blunders import blunders_by_year
from flagfall.plans.reports.speeds import time_control_share
from flagfall.session import overridden, create_isolated_session
from flagfall.sources.tables import load_games, open_games, table_path
from tests.support.running import NO_BROADCAST_SETTINGS

JOBS = discover_jobs()
ROW_LEVEL_JOBS = [
    "ply_annotations",
    "staged_move_facts",
    "side_movetext_blunders",
    "movetext_audit",
    "game_scorecards",
    "turning_points",
    "time_scrambles",
    "clock_anomaly_audit",
    "game_labels",
    "player_appearances",
]
AGGREGATION_JOBS = [
    "accuracy_by_stage_corrected",
    "accuracy_regression",
    "advantage_conversion",
    "approx_accuracy_quantiles",
    "approx_stage_game_counts",
    "blunder_rate_cube",
    "blunder_replies",
    "blunders_by_clock_left",
    "first_blunder_survival",
    "halved_clock_outcomes",
    "increment_effect",
    "mark_eval_agreement",
    "opening_traps",
    "player_form",
    "report_attrition",
    "sampled_accuracy_estimate",
    "session_fatigue",
    "stage_lengths",
    "think_time_by_move_number",
    "time_forfeits_by_eval",
    "time_lead_value",
    "time_trouble_outcomes",
    "win_percent_calibration",
    "within_player_speed_effect",
]


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        limit_keys = [
            "spark.sql.debug.maxToStringFields",
            "spark.sql.maxMetadataStringLength",
        ]
        with overridden(spark, dict.fromkeys(limit_keys, 999)):
            df.explain()
        return capsys.readouterr().out

    return explain


def assert_parsed_once_in_the_jvm(plan: str):
    assert plan.count("FileScan") == 1
    assert (
        plan.count("split(") <= 2
    ), "one projection names the split twice and shares it"
    assert plan.count(r"%clk\s+") <= 1
    assert (
        len(re.findall(r"transform\(ply_texts#\d+, [^%]{0,60}%eval\\s\+\(", plan)) <= 1
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def assert_partial_aggregation_before_shuffle(plan: str):
    first_stage = plan[plan.rindex("Exchange") :].splitlines()
    assert "HashAggregate" in first_stage[1] and "partial_" in first_stage[1]


@pytest.mark.parametrize("name", ROW_LEVEL_JOBS)
def test_row_level_jobs_do_not_shuffle(spark, small_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, small_dir))
    assert "Exchange" not in plan
    assert_parsed_once_in_the_jvm(plan)


@pytest.mark.parametrize("name", AGGREGATION_JOBS)
def test_aggregation_jobs_partially_aggregate_before_shuffle(
    spark, small_dir, plan_of, name
):
    plan = plan_of(JOBS[name](spark, small_dir))
    assert_partial_aggregation_before_shuffle(plan)
    assert_parsed_once_in_the_jvm(plan)


@pytest.mark.parametrize(
    "report", [blunders_by_year, accuracy_by_time, accuracy_by_stage]
)
def test_reports_push_down_filters_and_shuffle_once(spark, small_dir, plan_of, report):
    plan = plan_of(report(load_games(spark, small_dir)))
    assert plan.count("Exchange") == 1 and "StringContains(moves" in plan
    assert "site:string" not in plan
    assert_partial_aggregation_before_shuffle(plan)
    assert_parsed_once_in_the_jvm(plan)


def test_unused_ply_arrays_are_not_parsed(spark, small_dir, plan_of):
    assert "NBRQK" not in plan_of(accuracy_by_time(load_games(spark, small_dir)))
    assert "%eval" not in plan_of(JOBS["think_time_by_move_number"](spark, small_dir))


def test_time_control_share_scans_one_year_once_and_prunes_movetext(
    spark, small_dir, plan_of
):
    plan = plan_of(
        time_control_share(open_games(spark, table_path(small_dir, "games"), [2021]))
    )
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert "moves" not in plan and "StringStartsWith(archive_month,2021-)" in plan


def test_opening_traps_applies_window_group_limit_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(JOBS["opening_traps"](spark, small_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name", ["move_legality_audit", "stage_vs_material", "position_eval_transfer"]
)
def test_games_are_replayed_once(spark, small_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, small_dir))
    assert plan.count("ArrowEvalPython") == plan.count("regexp_extract_all") == 1


def test_positions_are_replayed_once_and_filtered_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(position_visits(load_games(spark, small_dir)))
    assert plan.count("ArrowEvalPython") == plan.count("regexp_extract_all") == 1
    plan = plan_of(JOBS["position_frequency"](spark, small_dir))
    assert "Python" not in plan and plan.index(
        "Exchange hashpartitioning"
    ) < plan.index("LeftSemi")


def test_running_counts_scan_input_once(spark, small_dir, plan_of):
    stages = JOBS["ply_table_stages"](spark, small_dir)
    with overridden(spark, {"spark.sql.adaptive.enabled": False}):
        assert plan_of(stages).count("FileScan") == 1


def test_flagging_rows_above_broadcast_limit_does_not_shuffle_movetext(
    spark, small_dir, plan_of
):
    games = with_row_locations(load_games(spark, small_dir))
    with overridden(spark, NO_BROADCAST_SETTINGS):
        for part in RowLocationSet(games.filter("whiteelo > 1500")).flag(games):
            plan = plan_of(part)
            assert (
                "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
            )


def test_pair_table_without_broadcast_shuffles_values_but_not_pairs(spark, plan_of):
    with overridden(spark, NO_BROADCAST_SETTINGS):
        session = create_isolated_session(spark)
    players = session.range(600).selectExpr(
        "string(id) AS player", "double(id) AS value"
    )
    pairs = session.range(1, 600).selectExpr(
        "string(id % 3) AS first", "string(id) AS second"
    )
    joined = PairTable(pairs, players).with_values(players)

    downstream_plan = plan_of(joined).split("Scan ExistingRDD[first")[0]
    assert (
        downstream_plan.count("ShuffledHashJoin") == 2
        and "Exchange" not in downstream_plan
    )
    rows = joined.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((row.second_value, row.first_value) for row in rows) == [
        (n, n % 3) for n in range(1, 600)
    ]
    assert len({row.task for row in rows if row.first == "0"}) == 3


@pytest.mark.parametrize("ends", [["first", "second"], ["second"]])
def test_broadcastable_values_are_not_rebroadcast_every_iteration(spark, plan_of, ends):
    session = create_isolated_session(spark)
    players = session.range(5000).selectExpr(
        "string(id) AS player", "double(id) AS value"
    )
    pairs = session.range(1, 5000).selectExpr(
        "string(id div 2) AS first", "string(id) AS second"
    )
    assert fits_broadcast(players)
    joined = PairTable(pairs, players, ends).with_values(players)

    assert "Broadcast" not in plan_of(joined)
    rows = joined.collect()
    assert len(rows) == 4999
    assert all(row[f"{end}_value"] == int(row[end]) for row in rows for end in ends)


def test_pair_table_join_builds_no_runtime_bloom_filters(spark, plan_of):
    bloom_conf = {
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": 0
    }
    with overridden(spark, {**NO_BROADCAST_SETTINGS, **bloom_conf}):
        session = create_isolated_session(spark)
    players = session.range(600).selectExpr(
        "string(id) AS player", "double(id) AS value"
    )
    pairs = session.range(1, 600).selectExpr(
        "string(id div 2) AS first", "string(id) AS second"
    )
    assert "might_contain" not in plan_of(
        PairTable(pairs, players).with_values(players)
    )


def test_small_pair_table_uses_few_partitions_despite_high_shuffle_partitions(spark):
    with overridden(
        spark, {**NO_BROADCAST_SETTINGS, "spark.sql.shuffle.partitions": 200}
    ):
        session = create_isolated_session(spark)
    players = session.range(600).selectExpr(
        "string(id) AS player", "double(id) AS value"
    )
    pairs = session.range(1, 600).selectExpr(
        "string(id div 2) AS first", "string(id) AS second"
    )
    assert PairTable(pairs, players).with_values(players).rdd.getNumPartitions() == 9
