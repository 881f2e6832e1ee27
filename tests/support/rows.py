"""Builders for small test input tables. All games, players and messages are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flagfall.sources.schemas import GAMES_SCHEMA, TABLE_SCHEMAS


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp `seconds` after 2024-01-01 00:00 UTC, or None if `seconds` is None."""
    return (
        None
        if seconds is None
        else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(0, seconds)
    )


def ply(
    move_index: int, move: str = "e4", evaluation=None, clock: int | None = None
) -> str:
    """Format a ply as PGN, with a comment holding optional evaluation and clock tags."""
    tags = "" if evaluation is None else f"[%eval {evaluation}] "
    if clock is not None:
        tags += f"[%clk {clock // 3600}:{clock // 60 % 60:02d}:{clock % 60:02d}] "
    return f"{move_index // 2 + 1}{'...' if move_index % 2 else '.'} {move} {{ {tags}}}"


def build_movetext(*plies: tuple, result: str = "1-0") -> str:
    """Build PGN movetext from one `(move, evaluation, clock)` tuple per ply."""
    return " ".join(
        [*(ply(move_index, *fields) for move_index, fields in enumerate(plies)), result]
    )


def game(site: str | None = "g", **columns) -> dict:
    """Build a valid game record, with optional column overrides."""
    return {
        "site": site,
        "utcdate": "2023.01.15",
        "utctime": "12:00:00",
        "white": "Ann",
        "black": "Bo",
        "result": "1-0",
        "whiteelo": 1500,
        "blackelo": 1600,
        "timecontrol": "180+2",
        "termination": "Normal",
        "moves": build_movetext(("e4", 0.2, 180), ("e5", 0.3, 180), ("Qh5??", -3, 170)),
        "archive_month": "2023-01",
        **columns,
    }


def make_revision(
    revision_id: int, site: str, made: float, received=None, delete=False, **columns
):
    """Build a revision record that either upserts a valid game or deletes one."""
    return {
        "revision_id": revision_id,
        "change_type": "delete" if delete else "upsert",
        "revised_at": at(made),
        "received_at": at(made if received is None else received),
        **(
            {"site": site, "archive_month": "2023-01"}
            if delete
            else game(site, **columns)
        ),
    }


def message(
    message_id: int,
    site: str,
    move_index: int,
    text,
    played=0,
    received=None,
    **columns,
):
    """Build a live feed message, with optional column overrides."""
    return {
        "message_id": message_id,
        "site": site,
        "move_index": move_index,
        "username": "Bo" if move_index % 2 else "Ann",
        "player_elo": 1500,
        "timecontrol": "180+2",
        "move_text": text,
        "result": None,
        "played_at": at(played),
        "received_at": at((played or 0) if received is None else received),
        **columns,
    }


def create_arrow_table(rows, schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, rows, schema: StructType = GAMES_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table: str = "games") -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
