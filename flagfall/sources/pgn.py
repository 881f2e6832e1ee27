"""Split PGN export text into game records and parse their tags."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.movetext import RESULT_TOKEN
from flagfall.functions.periods import MONTH_PATTERN

# PGN tags that populate the archive columns of the same name.
TAGS = (
    "Site",
    "UTCDate",
    "UTCTime",
    "White",
    "Black",
    "Result",
    "WhiteElo",
    "BlackElo",
    "TimeControl",
    "Termination",
)
_RATING_TAGS = ("WhiteElo", "BlackElo")

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_RECORD_BREAK = r'\n(?=\[Event ")'
# The `d` flag (UNIX_LINES) makes line feed the only line terminator; by default Java has several.
_TAG_LINE = r'(?dm)^\[{name} "(.*)"\]$'
_MAX_RESULT_LENGTH = len("1/2-1/2")


def read_pgn_files(spark: SparkSession, path: str, month: str) -> DataFrame:
    """Read PGN files of any size as one dump per record, with `archive_month` set to `month`.

    Files are split at record boundaries, so large files are read in parallel. `dump_id` is a hash
    of the month and the text, so it is deterministic across runs.
    """
    if not re.fullmatch(MONTH_PATTERN, month):
        raise ValueError(f"month must be yyyy-MM, not {month!r}")
    record_prefix, chunk = "[Event ", F.col("value")
    pgn = F.when(
        chunk.startswith('"'), F.concat(F.lit(record_prefix), chunk)
    ).otherwise(chunk)
    return spark.read.text(path, lineSep=f"\n{record_prefix}").select(
        F.xxhash64(F.lit(month), pgn).alias("dump_id"),
        F.lit(month).alias("archive_month"),
        F.concat(pgn, F.lit("\n")).alias("pgn"),
    )


def split_records(dumps: DataFrame) -> DataFrame:
    """Explode each dump's `pgn` into one row per `record`, with a 1-based `record_no`.

    Any text before the first record becomes record 0.
    """
    pgn = F.col("pgn")
    text = F.when(pgn.startswith(_BYTE_ORDER_MARK), F.substr(pgn, F.lit(2))).otherwise(
        pgn
    )
    # Prepend a line feed so chunk 0 is always the text before the first record, even if empty.
    chunks = F.split(
        F.concat(F.lit("\n"), F.regexp_replace(text, "\r\n", "\n")), _RECORD_BREAK
    )
    records = dumps.select("*", F.posexplode(chunks).alias("record_no", "record")).drop(
        "pgn"
    )
    return records.filter(F.col("record").rlike(r"\S"))


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each `record` and add the archive columns.

    `reason` holds the rejection reason for invalid records and is null for valid ones.
    """
    tag_pattern = _TAG_LINE.format(name=r"\w+")
    tag_lines = F.regexp_extract_all("record", F.lit(tag_pattern), 0)
    movetext = F.regexp_replace("record", tag_pattern, "")
    trimmed_lines = F.regexp_extract_all(movetext, F.lit(r"(?d)\S(?:.*\S)?"), 0)
    records = records.withColumns(
        {
            "tag_lines": F.array_join(tag_lines, "\n"),
            "moves": F.array_join(trimmed_lines, " "),
        }
    ).withColumns({tag.lower(): _tag_value(F.col("tag_lines"), tag) for tag in TAGS})
    moves_suffix = F.right("moves", F.lit(_MAX_RESULT_LENGTH))
    reason = (
        F.when(F.col("record_no") == 0, "text_before_first_record")
        .when(F.col("site").isNull(), "no_site_tag")
        .when(~moves_suffix.rlike(rf"(?:{RESULT_TOKEN})\z"), "no_result_token")
    )
    return records.withColumn("reason", reason).drop("tag_lines")


def _tag_value(tag_lines: Column, tag: str) -> Column:
    """Extract the tag's first value, or null if absent. An empty value does not count as absent."""
    value = F.get(
        F.regexp_extract_all(tag_lines, F.lit(_TAG_LINE.format(name=tag)), 1), 0
    )
    if tag in _RATING_TAGS:
        return F.get(F.regexp_extract_all(value, F.lit(r"\A-?\d{1,9}\z"), 0), 0).cast(
            "int"
        )
    return value
