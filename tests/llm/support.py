"""Test helpers and small inputs for the training-data operators. All texts are synthetic."""

import io
import random
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from flagfall.llm.tokenizing import Vocabulary

SYLLABLES = "ka lo mi ne su ta ri vo ble str en on är é ñu".split()
# Names that the operators use for intermediate and output columns.
CLASHING_NAMES = (
    "bin cell component count counts decision digest encoded hash host ids kept key key_range "
    "label level license lines node page part parts path probe range rule scope score segment "
    "shard size slot sort_key start statistics step unit value verdict weight _salt a.b"
).split()


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate a line of synthetic words that shares no passage with that of another seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def edge_case_documents() -> list[tuple]:
    """Return nulls, empty and very long texts, unusual characters, and duplicate rows and ids."""
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\r\n\x0b\x0c "),
        (-2, "one"),
        (
            -1,
            "Ünï İ ǅ \u00a0cödé\u2003 e\u0301 語語 🙂\x00 it's  two   spaces \n\nNew.\nline, end  ",
        ),
        (None, "a text without an id"),
        (None, None),
        (9001, "the same row twice"),
        (9001, "the same row twice"),
        (9002, "one id"),
        (9002, "for two texts <|endoftext|> here"),
        (
            2**62,
            "\n".join(generate_text(9000 + line % 40, 100) for line in range(4000)),
        ),
    ]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    names = [name for name in CLASHING_NAMES if name not in rows.columns]
    return rows.withColumns(dict.fromkeys(names, F.lit("extra")))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ids and texts, with extra columns to expose name collisions."""
    return with_clashing_columns(table(spark, rows, "doc_id long, text string"))


def explain_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        rows.select("*").explain()
    return stdout.getvalue()


def is_single_pass(rows: DataFrame) -> bool:
    """Return whether the plan sends the texts to Python once and has no join or exchange."""
    plan = explain_plan(rows)
    return (
        plan.count("in_chunks(") == 1 and "Exchange" not in plan and "Join" not in plan
    )


def read_table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(Path(data_dir, f"{name}.parquet"))
    return list(zip(*(rows[column].to_pylist() for column in columns)))


@cache
def plain_ids(vocabulary: Vocabulary, text: str | None) -> tuple[int, ...]:
    """Tokenize the whole text in one call and append the end-of-text id."""
    encoding = _tokenizer(vocabulary.path).encode(text or "", add_special_tokens=False)
    return (*encoding.ids, vocabulary.end_id)


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)
