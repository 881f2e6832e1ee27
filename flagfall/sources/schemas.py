"""Input table schemas and schema validation."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_INSTANT = TimestampType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


GAMES_SCHEMA = _build_schema(
    site=_TEXT,
    utcdate=_TEXT,
    utctime=_TEXT,
    white=_TEXT,
    black=_TEXT,
    result=_TEXT,
    whiteelo=_INT,
    blackelo=_INT,
    timecontrol=_TEXT,
    termination=_TEXT,
    moves=_TEXT,
    archive_month=_TEXT,
)
GAME_REVISIONS_SCHEMA = StructType(
    _build_schema(
        revision_id=_LONG, change_type=_TEXT, revised_at=_INSTANT, received_at=_INSTANT
    ).fields
    + GAMES_SCHEMA.fields
)
REVISED_GAMES_SCHEMA = StructType(
    [*GAMES_SCHEMA.fields, GAME_REVISIONS_SCHEMA["revision_id"]]
)
LIVE_PLIES_SCHEMA = _build_schema(
    message_id=_LONG,
    site=_TEXT,
    move_index=_INT,
    username=_TEXT,
    player_elo=_INT,
    timecontrol=_TEXT,
    move_text=_TEXT,
    result=_TEXT,
    played_at=_INSTANT,
    received_at=_INSTANT,
)
PGN_DUMPS_SCHEMA = _build_schema(dump_id=_LONG, archive_month=_TEXT, pgn=_TEXT)
ACCOUNTS_SCHEMA = _build_schema(username=_TEXT, title=_TEXT, assisted=_INT)
OPENINGS_SCHEMA = _build_schema(
    opening_id=_LONG, eco=_TEXT, opening_name=_TEXT, moves=_TEXT
)

TABLE_SCHEMAS = {
    "games": GAMES_SCHEMA,
    "game_revisions": GAME_REVISIONS_SCHEMA,
    "live_plies": LIVE_PLIES_SCHEMA,
    "pgn_dumps": PGN_DUMPS_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "openings": OPENINGS_SCHEMA,
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_columns(actual: StructType, required: StructType, table: str) -> None:
    """Raise `SchemaError` listing all mismatches, ignoring column order, case and extra columns."""
    actual_types = {field.name.lower(): field.dataType for field in actual}
    errors = []
    for field in required:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif actual_type != field.dataType:
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
