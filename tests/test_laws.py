"""Test invariants that must hold within and across reports for any input data."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flagfall.functions.ratings import LEVEL_RANGES, rating_level
from flagfall.functions.stages import STAGES
from flagfall.plans.moves.from_games import move_facts, side_movetext_blunders
from flagfall.plans.reports.accuracy import accuracy_by_stage, accuracy_by_time
from flagfall.plans.reports.attrition import report_attrition
from flagfall.plans.reports.blunders import blunders_by_year
from flagfall.plans.reports.speeds import time_control_share
from flagfall.session import overridden
from flagfall.sources.tables import load_games
from tests.support.compare import assert_same_rows
from tests.support.rows import create_dataframe, read_rows


@pytest.fixture
def games(spark, data_dir):
    return load_games(spark, data_dir)


def test_shares_sum_to_100_and_ignore_colour_and_movetext(games):
    report = time_control_share(games)
    totals = report.groupBy("year", "RatingLevel").sum("percentage", "count").collect()
    assert [row[2] for row in totals] == pytest.approx([100] * len(totals))
    assert sum(row[3] for row in totals) == 2 * games.count()
    swapped = {
        "whiteelo": F.col("blackelo"),
        "blackelo": F.col("whiteelo"),
        "moves": F.lit(""),
    }
    assert_same_rows(time_control_share(games.withColumns(swapped)), report)


def test_untimed_games_affect_only_classic(games):
    not_classic = "TimeControlLevel <> 'Classic'"
    timed_only = blunders_by_year(games, timed_only=True)
    assert_same_rows(
        timed_only.filter(not_classic), blunders_by_year(games).filter(not_classic)
    )


def test_ply_counts_reconcile_across_accuracy_reports(games):
    def sum_moves(report, *group_cols):
        return report.groupBy(*group_cols).agg(F.sum("n_moves"))

    baseline = accuracy_by_time(games)
    fine_grained = accuracy_by_time(games, band_width=200)
    rebinned = fine_grained.withColumn(
        "elo_band", rating_level(F.col("elo_band"), LEVEL_RANGES)
    )
    assert_same_rows(
        sum_moves(rebinned, "elo_band", "time_bin"), baseline.drop("avg_accuracy")
    )
    assert_same_rows(
        sum_moves(accuracy_by_stage(games), "time_bin"), sum_moves(baseline, "time_bin")
    )
    assert_same_rows(
        sum_moves(report_attrition(games).filter("fate LIKE 'kept%'")),
        sum_moves(baseline),
    )


def test_reports_are_independent_of_partitioning_and_ansi_mode(spark, games):
    for build_report in (time_control_share, blunders_by_year, accuracy_by_stage):
        expected = build_report(games).collect()
        with overridden(spark, {"spark.sql.ansi.enabled": False}):
            assert_same_rows(build_report(games.repartition(7)), expected)


def test_accuracy_stays_in_range_and_stages_never_revert(spark, data_dir):
    unique_games = [
        row | {"site": str(index)} for index, row in enumerate(read_rows(data_dir))
    ]
    stage_index = F.array_position(F.lit(list(STAGES)), F.col("game_stage"))
    reverts = stage_index < F.lag(stage_index).over(
        Window.partitionBy("game_id").orderBy("move_index")
    )
    moves = move_facts(create_dataframe(spark, unique_games), stages=True).withColumn(
        "reverts", reverts
    )
    assert moves.filter("reverts OR accuracy NOT BETWEEN 0 AND 100").isEmpty()


def test_side_blunder_counts_sum_to_total_for_well_formed_games(games):
    well_formed = games.filter(
        F.col("moves").rlike(r"\A(?:\d+\.+ \S+ \{(?: \[.*?\])* \} )++\S+\z")
    )
    counts = side_movetext_blunders(well_formed).collect()
    assert sum(row.TotalBlunderCount for row in counts) > 0
    assert all(
        r.WhiteBlunderCount + r.BlackBlunderCount == r.TotalBlunderCount for r in counts
    )
