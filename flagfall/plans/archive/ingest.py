"""Ingest raw PGN exports into the monthly Parquet archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flagfall.operators.frames import broadcast_if_small
from flagfall.sources.archive import repartition_by_month
from flagfall.sources.pgn import parse_records, split_records
from flagfall.sources.schemas import GAMES_SCHEMA
from flagfall.sources.scratch import materialize, scratch_folder
from flagfall.sources.screened import ACCEPTED, ValidationTables
from flagfall.sources.tables import load_pgn_dumps

RECORD_KEY = ["dump_id", "record_no"]
STORED_RECORDS_SCHEMA = (
    StructType(list(GAMES_SCHEMA))
    .add("dump_id", "long")
    .add("record_no", "integer")
    .add("reason", "string")
    .add("rejected_text", "string")
)


def parse_for_storage(records: DataFrame) -> DataFrame:
    """Parse `split_records` output to `STORED_RECORDS_SCHEMA`, keeping rejected records' text."""
    rejected_text = F.when(F.isnotnull("reason"), F.col("record"))
    parsed = parse_records(records).withColumn("rejected_text", rejected_text)
    return parsed.select(*STORED_RECORDS_SCHEMA.names)


def ingest_pgn(dumps: DataFrame, root: str) -> ValidationTables:
    """Append the games in `dumps` to the archive at `root`.

    Invalid records are quarantined with their `reason` and `rejected_text`. Existing records are
    skipped, so the job is idempotent and a rerun completes an interrupted load.
    """
    tables = ValidationTables(dumps.sparkSession, root, STORED_RECORDS_SCHEMA)
    records = split_records(dumps)
    if tables.exist():
        existing_keys = (
            tables.read().join(dumps, "dump_id", "left_semi").select(*RECORD_KEY)
        )
        records = records.join(
            broadcast_if_small(materialize(existing_keys)), RECORD_KEY, "left_anti"
        )
    # Parse after the shuffle to distribute a very large dump across tasks.
    tables.write(
        parse_for_storage(repartition_by_month(records)),
        F.isnull("reason"),
        append=True,
    )
    return tables


def run_pgn_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest PGN exports by month, quarantine invalid records and return the accepted games."""
    tables = ingest_pgn(
        load_pgn_dumps(spark, data_dir), scratch_folder(spark, "ingested")
    )
    return tables.read(ACCEPTED).select(*RECORD_KEY, *GAMES_SCHEMA.names)
