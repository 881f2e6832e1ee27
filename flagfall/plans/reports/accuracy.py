"""Move accuracy by thinking time.

By default these reports use their legacy definitions, so that periods stay comparable:

- Every move is scored from White's perspective, so **a blunder by Black scores 100**.
  `perspective="mover"` corrects that.
- Thinking time ignores the increment, so fast moves get negative times and are filtered out.
  `add_increment=True` corrects that.

`n_moves` includes plies with a null accuracy, such as those around a mate score. Averages must
therefore not be merged with `n_moves` as weights; `rollup` merges periods correctly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.games import game_key
from flagfall.functions.periods import report_period
from flagfall.functions.ratings import (
    LEVEL_NAMES_LOWER,
    LEVEL_RANGES,
    rating_band,
    rating_level,
)
from flagfall.functions.stages import STANDARD_STAGES, StageRule
from flagfall.operators.games import filter_analysed_games, with_year
from flagfall.operators.plies import (
    Perspective,
    build_ply_facts,
    filter_rated_plies,
    filter_by_think_time,
)
from flagfall.plans.reports.report import Report
from flagfall.sources.tables import load_games

STAGE_REPORT_KEY = ("year", "elo_band", "time_bin", "game_stage")
NARROW_BAND_WIDTH = 200


def accuracy_report_plies(
    games: DataFrame,
    perspective: Perspective = "white",
    add_increment: bool = False,
    stages: StageRule = STANDARD_STAGES,
) -> DataFrame:
    """Return the accuracy reports' input: analysed plies made by a rated mover in 0..60 seconds."""
    plies = build_ply_facts(
        filter_analysed_games(games),
        perspective=perspective,
        add_increment=add_increment,
        stages=stages,
    )
    return filter_by_think_time(filter_rated_plies(plies))


def stage_report_plies(
    games: DataFrame,
    perspective: Perspective = "white",
    add_increment: bool = False,
    stages: StageRule = STANDARD_STAGES,
) -> DataFrame:
    """Return `accuracy_report_plies` with the `STAGE_REPORT_KEY` columns and `game_key`."""
    keyed_games = with_year(games).withColumn(
        "game_key", game_key(F.col("site"), F.col("utcdate"), F.col("utctime"))
    )
    return accuracy_report_plies(
        keyed_games, perspective, add_increment, stages
    ).withColumn("elo_band", rating_level(F.col("player_elo"), LEVEL_NAMES_LOWER))


def _accuracy_aggregates() -> list[Column]:
    return [F.avg("accuracy").alias("avg_accuracy"), F.count("*").alias("n_moves")]


def accuracy_by_time(
    games: DataFrame,
    *,
    by: Sequence[str] = (),
    band_width: int | None = None,
    perspective: Perspective = "white",
    add_increment: bool = False,
) -> DataFrame:
    """Compute mean accuracy by rating band, thinking time in seconds and the game columns in `by`.

    Bands are `band_width` points wide if it is set, and the three rating levels otherwise.
    """
    rating = F.col("player_elo")
    band = (
        rating_band(rating, band_width)
        if band_width
        else rating_level(rating, LEVEL_RANGES)
    )
    return (
        accuracy_report_plies(games, perspective, add_increment)
        .groupBy(*by, band.alias("elo_band"), "time_bin")
        .agg(*_accuracy_aggregates())
    )


def with_report_period(games: DataFrame) -> DataFrame:
    """Add `period`: the year for the archive's early years, and the quarter for later years."""
    return games.withColumn("period", report_period(F.col("archive_month")))


def accuracy_by_period(games: DataFrame) -> DataFrame:
    """Compute `accuracy_by_time` for each period assigned by `with_report_period`."""
    return accuracy_by_time(with_report_period(games), by=["period"])


def accuracy_by_narrow_band(games: DataFrame) -> DataFrame:
    """Compute `accuracy_by_time` in 200-point rating bands."""
    return accuracy_by_time(games, band_width=NARROW_BAND_WIDTH)


def accuracy_by_stage(
    games: DataFrame,
    *,
    perspective: Perspective = "white",
    add_increment: bool = False,
    distinct_games: bool = False,
    stages: StageRule = STANDARD_STAGES,
) -> DataFrame:
    """Compute mean accuracy by year, rating level, thinking time in seconds and game stage.

    `total_games` equals `n_moves` by default. With `distinct_games`, it counts distinct game keys,
    which are shuffled as 128-bit hashes, a third of their size as strings.
    """
    key = game_key(F.col("site"), F.col("utcdate"), F.col("utctime"))
    key_hashes = {f"key_hash_{seed}": F.xxhash64(F.lit(seed), key) for seed in (0, 1)}
    total_games = F.count_distinct(*key_hashes) if distinct_games else F.count("*")
    return (
        stage_report_plies(
            games.withColumns(key_hashes), perspective, add_increment, stages
        )
        .groupBy(*STAGE_REPORT_KEY)
        .agg(*_accuracy_aggregates(), total_games.alias("total_games"))
    )


ACCURACY_BY_TIME = Report(
    name="accuracy_by_time",
    build=accuracy_by_period,
    schema="period string, elo_band string, time_bin bigint, avg_accuracy double, n_moves bigint",
    order=("elo_band", "time_bin"),
    split_by="period",
    with_split=with_report_period,
)
ACCURACY_BY_TIME_200 = Report(
    name="accuracy_by_time_200",
    build=accuracy_by_narrow_band,
    schema="elo_band int, time_bin bigint, avg_accuracy double, n_moves bigint",
    order=("elo_band", "time_bin"),
)
ACCURACY_BY_STAGE = Report(
    name="accuracy_by_stage",
    build=accuracy_by_stage,
    schema="year int, elo_band string, time_bin bigint, game_stage string, avg_accuracy double, "
    "n_moves bigint, total_games bigint",
    order=STAGE_REPORT_KEY,
    single_file=False,
)


def run_accuracy_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return accuracy by period and thinking time, in three rating bands."""
    return ACCURACY_BY_TIME.run(spark, data_dir)


def run_accuracy_by_time_200(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return accuracy by thinking time, in 200-point rating bands."""
    return ACCURACY_BY_TIME_200.run(spark, data_dir)


def run_accuracy_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return accuracy by thinking time for each year, level and stage."""
    return ACCURACY_BY_STAGE.run(spark, data_dir)


def run_accuracy_by_stage_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage report using the mover's perspective, increments and distinct game counts."""
    return accuracy_by_stage(
        load_games(spark, data_dir),
        perspective="mover",
        add_increment=True,
        distinct_games=True,
    )
