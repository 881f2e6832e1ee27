"""Export the move table as Parquet and CSV for downstream tools."""

from collections.abc import Callable
from functools import partial
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.movetext import has_plies
from flagfall.operators.frames import ensure_parallelism, union_by_name
from flagfall.operators.games import filter_analysed_games
from flagfall.plans.moves.from_games import move_facts
from flagfall.session import create_isolated_session
from flagfall.sources.csv_files import read_report, write_moves
from flagfall.sources.files import file_sizes, join_path
from flagfall.sources.scratch import scratch_folder
from flagfall.sources.tables import load_games

STAGED_EXPORT_FILES = 200

# Minimum games per file for repartitioning whole games to produce evenly sized files.
_GAMES_PER_FILE = 50
# Prevent file splitting, and set the open cost to the partition size so files are never combined.
_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.maxPartitionNum": 2**31 - 1,
    "spark.sql.files.openCostInBytes": "1t",
}
# Exclude marker and checksum files, as Spark's readers do.
_DATA_FILE_GLOB = "[^_.]*"


def export_move_facts(
    games: DataFrame, output_dir: str, stages: bool = False, files: int | None = None
) -> DataFrame:
    """Overwrite `moves.parquet` and `moves.csv` in `output_dir`, and return the stored table.

    `stages` adds the stage and year. With `files`, each copy has that many files of about equal
    size, at the cost of one shuffle for both. The CSV copy is made from the Parquet one, so the
    movetext is not parsed again.
    """
    spark = games.sparkSession
    games = ensure_parallelism(filter_analysed_games(games))
    moves = (
        _build_partitioned_moves(games, stages, files)
        if files
        else move_facts(games, stages=stages)
    )
    parquet_path = join_path(output_dir, "moves.parquet")
    write_moves(moves, parquet_path, "parquet", files, dealt=True)
    parquet_df = csv_source_df = spark.read.schema(moves.schema).parquet(parquet_path)
    if files:
        csv_source_df = (
            _whole_file_session(spark).read.schema(moves.schema).parquet(parquet_path)
        )
    write_moves(
        csv_source_df, join_path(output_dir, "moves.csv"), "csv", files, dealt=True
    )
    return parquet_df


def _build_partitioned_moves(
    games: DataFrame, stages: bool, n_partitions: int
) -> DataFrame:
    """Build `move_facts` for analysed games in `n_partitions` partitions.

    Games are repartitioned before parsing: they are much smaller than their exploded plies, and
    keeping a game's plies together improves compression. Plies are repartitioned instead only when
    there are too few games to balance the partitions.
    """
    games = games.filter(has_plies(F.col("moves")))
    if _has_at_least(games, _GAMES_PER_FILE * n_partitions):
        return move_facts(games.repartition(n_partitions), stages=stages)
    return move_facts(games, stages=stages).repartition(n_partitions)


def _has_at_least(df: DataFrame, n_rows: int) -> bool:
    """Check whether `df` has at least `n_rows` rows, stopping early to avoid a full count."""
    return bool(df.select().offset(n_rows - 1).take(1))


def _whole_file_session(spark: SparkSession) -> SparkSession:
    """Create an isolated session in which each scan task reads exactly one file."""
    session = create_isolated_session(spark)
    for key, value in _ONE_FILE_PER_TASK.items():
        session.conf.set(key, value)
    return session


def reconcile_export(parquet_df: DataFrame, output_dir: str) -> DataFrame:
    """Compute totals per year and game stage for both export formats, which should match.

    `n_files` is the total number of non-empty files written in that format.
    """
    spark = parquet_df.sparkSession
    readers = {
        "parquet": spark.read.schema(parquet_df.schema).parquet,
        "csv": partial(read_report, spark, schema=parquet_df.schema),
    }
    csv_df = readers["csv"](join_path(output_dir, "moves.csv"))

    def compute_totals(file_format: str, moves: DataFrame) -> DataFrame:
        folder = join_path(output_dir, f"moves.{file_format}")
        n_files = _count_nonempty_files(spark, folder, readers[file_format])
        return moves.groupBy(
            F.lit(file_format).alias("file_format"), "year", "game_stage"
        ).agg(
            F.count("*").alias("n_moves"),
            F.count_distinct("game_id").alias("n_games"),
            F.count("accuracy").alias("n_scored"),
            F.avg("accuracy").alias("avg_accuracy"),
            F.sum("time_spent").alias("total_time_spent"),
            F.lit(n_files).alias("n_files"),
        )

    return union_by_name(
        [compute_totals("parquet", parquet_df), compute_totals("csv", csv_df)]
    )


def _count_nonempty_files(
    spark: SparkSession, folder: str, read: Callable[[str], DataFrame]
) -> int:
    """Count the data files in `folder` that contain at least one row.

    An empty file holds only a header or footer, so it is smaller than any non-empty file. Files
    are therefore read in ascending size order, stopping at the first non-empty one.
    """
    sizes = file_sizes(spark, join_path(folder, _DATA_FILE_GLOB))
    nonempty_paths = dropwhile(
        lambda path: read(path).isEmpty(), sorted(sizes, key=sizes.get)
    )
    return len(list(nonempty_paths))


def run_move_facts_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the move table as Parquet and CSV, and return the Parquet table."""
    return export_move_facts(
        load_games(spark, data_dir), scratch_folder(spark, "move-facts")
    )


def run_staged_move_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export moves with game stages to 200 Parquet and 200 CSV files, and return their totals."""
    games = load_games(spark, data_dir)
    output_dir = scratch_folder(spark, "staged-moves")
    parquet_df = export_move_facts(
        games, output_dir, stages=True, files=STAGED_EXPORT_FILES
    )
    return reconcile_export(parquet_df, output_dir)
