"""Archive profiling: data volume, annotation coverage and archiving lag."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.games import null_if_unknown, start_seconds, utc_day
from flagfall.functions.movetext import (
    CLOCK_TAG,
    has_eval,
    is_analysed,
    contains_marker,
    movetext_length,
)
from flagfall.functions.periods import ALL_TIME, month_number, year_label, extract_year
from flagfall.operators.aggregates import group_share
from flagfall.operators.frames import union_by_name
from flagfall.operators.games import with_time_control, with_year
from flagfall.sources.archive import (
    MonthlyArchive,
    repartition_by_month_if_needed,
    write_by_month,
)
from flagfall.sources.scratch import scratch_folder
from flagfall.sources.tables import load_games


def period_inventory(archive: MonthlyArchive) -> DataFrame:
    """Count games, analysed games, distinct sites and text volume per month, per year and overall.

    The three scopes read the datasets by name, by year and by wildcard, so their totals can also
    be reconciled to check that every read method returns the same rows.
    """
    months = archive.months()
    month = F.col("archive_month")

    def with_scope(name: str, games: DataFrame, period: Column) -> DataFrame:
        return games.withColumns({"read_scope": F.lit(name), "period": period})

    scoped_dfs = [
        with_scope("month", archive.read_months(months), month),
        with_scope(
            "year",
            archive.read_years(int(name[:4]) for name in months),
            year_label(month),
        ),
        with_scope("all", archive.read_matching("*"), F.lit(ALL_TIME)),
    ]
    return (
        union_by_name(scoped_dfs)
        .select(
            "read_scope",
            "period",
            null_if_unknown(F.col("site")).alias("site"),
            is_analysed(F.col("moves")).alias("analysed"),
            movetext_length(F.col("moves")).alias("n_chars"),
        )
        .groupBy("read_scope", "period")
        .agg(
            F.count("*").alias("n_games"),
            F.count_if("analysed").alias("n_analysed"),
            F.count_distinct("site").alias("n_sites"),
            F.sum("n_chars").alias("moves_chars"),
        )
    )


def eval_coverage(games: DataFrame) -> DataFrame:
    """Count games with analysis, clock annotations or both, per month and speed."""
    has_analysis = is_analysed(F.col("moves"))
    has_clock = contains_marker(F.col("moves"), CLOCK_TAG)
    return (
        with_time_control(games)
        .withColumns({"analysed": has_analysis, "clocked": has_clock})
        .groupBy("archive_month", "speed")
        .agg(
            F.count("*").alias("n_games"),
            F.count_if(has_eval(F.col("moves"))).alias("n_has_eval"),
            F.count_if("analysed").alias("n_analysed"),
            F.count_if("clocked").alias("n_clocked"),
            F.count_if(F.col("analysed") & F.col("clocked")).alias("n_usable"),
        )
        .withColumn("analysed_share", F.col("n_analysed") / F.col("n_games"))
    )


def filing_lag(games: DataFrame) -> DataFrame:
    """Count each year's games by the lag in calendar months from start date to archive month.

    Reports use the archive month, so `n_other_year` counts games reported under a year they were
    not played in. `months_late` is null if the start time cannot be parsed.
    """
    start_date = F.date_from_unix_date(
        utc_day(start_seconds(F.col("utcdate"), F.col("utctime")))
    )
    months_late = month_number(F.col("archive_month")) - month_number(F.col("played"))
    return (
        with_year(games)
        .withColumn("played", start_date.cast("string"))
        .groupBy("year", months_late.alias("months_late"))
        .agg(
            F.count("*").alias("n_games"),
            F.count_if(extract_year(F.col("played")) != F.col("year")).alias(
                "n_other_year"
            ),
        )
        .withColumn("year_share", group_share("n_games", "year"))
    )


def run_filing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag in months between when games were played and archived, per year."""
    return filing_lag(load_games(spark, data_dir))


def run_archive_period_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the games partitioned by month and report the counts from each read method."""
    root = scratch_folder(spark, "archive")
    write_by_month(repartition_by_month_if_needed(load_games(spark, data_dir)), root)
    return period_inventory(MonthlyArchive(spark, root))


def run_eval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games with the evals and clocks required for analysis, per month and speed."""
    return eval_coverage(load_games(spark, data_dir))
