"""The game archive: one Parquet dataset per month, with the month stored only in the path."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, StructType

from flagfall.functions.periods import MONTH_PATTERN
from flagfall.operators.frames import union_by_name
from flagfall.session import map_concurrently
from flagfall.sources.files import join_path, list_matching_names
from flagfall.sources.schemas import GAMES_SCHEMA, require_columns

DEFAULT_LAYOUT = "archive_month={month}"
FILES_PER_TASK_OR_MONTH = 2

_RATINGS = ("whiteelo", "blackelo")
_CASTABLE_TYPES = {
    "utcdate": DateType,
    **dict.fromkeys(_RATINGS, (NumericType, StringType)),
}
STORED_COLUMNS = tuple(name for name in GAMES_SCHEMA.names if name != "archive_month")
REPORT_COLUMNS = ("site", "utcdate", "utctime", *_RATINGS, "timecontrol", "moves")


class MissingMonthError(FileNotFoundError):
    """Raised when an explicitly requested month is not in the archive."""


class MonthlyArchive:
    """Reader for the monthly datasets under `root`.

    `layout` is a dataset name template with a `{month}` placeholder for `yyyy-MM`, such as
    `rated_games_{month}.parquet`. Every read validates that each dataset has the `required`
    columns, resolves columns by name and derives `archive_month` from the dataset's path.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: str = DEFAULT_LAYOUT,
        required: Sequence[str] = REPORT_COLUMNS,
    ):
        if layout.count("{month}") != 1:
            raise ValueError("layout must contain {month} exactly once")
        self._spark = spark
        self._root = root
        self._layout = layout
        self._required = required
        self._name_pattern = f"({MONTH_PATTERN})".join(
            map(re.escape, layout.split("{month}"))
        )
        self._checked_schemas: dict[str, StructType] = {}

    def path(self, month: str) -> str:
        """Return the path of a month's dataset."""
        return join_path(self._root, self._layout.replace("{month}", month))

    def months(self, pattern: str = "*") -> list[str]:
        """List the stored months matching a glob such as `2021-0[1-3]`, in ascending order."""
        names = list_matching_names(self._spark, self.path(pattern))
        return [
            match[1]
            for name in names
            if (match := re.fullmatch(self._name_pattern, name))
        ]

    def is_empty(self) -> bool:
        """Return whether the archive has been written but contains no games."""
        return list_matching_names(self._spark, join_path(self._root, "*")) == [
            "_SUCCESS"
        ]

    def read_month(self, year: int, month: int) -> DataFrame:
        """Read a single month, which must exist."""
        return self.read_months([f"{year:04d}-{month:02d}"])

    def read_months(self, months: Iterable[str]) -> DataFrame:
        """Read each of the given `yyyy-MM` months once. All of them must exist."""
        requested = set(months)
        if missing := requested.difference(self.months()):
            raise MissingMonthError(
                f"{self._root} has no dataset for {', '.join(sorted(missing))}"
            )
        return self._scan(sorted(requested))

    def read_years(self, years: Iterable[int]) -> DataFrame:
        """Read all available months of the given years."""
        requested = set(years)
        return self._scan(
            [month for month in self.months() if int(month[:4]) in requested]
        )

    def read_matching(self, pattern: str = "*") -> DataFrame:
        """Read the months matching a glob pattern, by default the whole archive."""
        return self._scan(self.months(pattern))

    def _scan(self, months: Sequence[str]) -> DataFrame:
        """Read `months` with one scan per distinct schema. Usually all months share one schema."""
        if not months:
            return self._spark.createDataFrame([], GAMES_SCHEMA)
        unvalidated_months = [
            month for month in months if month not in self._checked_schemas
        ]
        schemas = map_concurrently(
            self._spark, self._checked_schema, unvalidated_months
        )
        self._checked_schemas.update(zip(unvalidated_months, schemas))

        paths_by_schema = defaultdict(list)
        for month in months:
            paths_by_schema[self._checked_schemas[month]].append(self.path(month))
        return union_by_name(
            _cast_to_games_schema(self._tagged(schema, paths))
            for schema, paths in paths_by_schema.items()
        )

    def _tagged(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(
            StructType([*schema.fields, GAMES_SCHEMA["archive_month"]])
        )
        if self._layout == DEFAULT_LAYOUT:
            return reader.option("basePath", self._root).parquet(*paths)
        file_path = F.url_decode(
            F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
        )
        month = F.regexp_extract(file_path, rf"\A.*/{self._name_pattern}(?:/|\z)", 1)
        return reader.parquet(*paths).withColumn("archive_month", month)

    def _checked_schema(self, month: str) -> StructType:
        schema = self._spark.read.parquet(self.path(month)).schema
        _validate_games_schema(schema, self._required, self.path(month))
        known_fields = [
            field for field in schema if field.name.lower() in STORED_COLUMNS
        ]
        return StructType(sorted(known_fields, key=lambda field: field.name))


def _validate_games_schema(
    schema: StructType, required: Sequence[str], table: str
) -> None:
    """Validate the required columns, allowing the types that `_cast_to_games_schema` converts."""
    cast_fields = [
        (
            GAMES_SCHEMA[field.name.lower()]
            if isinstance(field.dataType, _CASTABLE_TYPES.get(field.name.lower(), ()))
            else field
        )
        for field in schema
    ]
    require_columns(
        StructType(cast_fields),
        StructType([GAMES_SCHEMA[name] for name in required]),
        table,
    )


def _cast_to_games_schema(df: DataFrame) -> DataFrame:
    columns = {
        name.lower(): (
            F.date_format(name, "yyyy.MM.dd") if dtype == "date" else F.col(name)
        )
        for name, dtype in df.dtypes
    }
    return df.select(
        [
            columns.get(f.name, F.lit(None)).try_cast(f.dataType).alias(f.name)
            for f in GAMES_SCHEMA
        ]
    )


def read_games(
    spark: SparkSession, path: str, required: Sequence[str] = REPORT_COLUMNS
) -> DataFrame:
    """Read games from a Parquet path or glob. Only the `required` columns must be present."""
    df = spark.read.parquet(path)
    _validate_games_schema(df.schema, required, path)
    return _cast_to_games_schema(df)


def list_archive_months(df: DataFrame) -> list[str]:
    """Return the distinct `archive_month` values in ascending order."""
    return sorted(df.agg(F.collect_set("archive_month")).first()[0])


def repartition_by_month(df: DataFrame) -> DataFrame:
    """Rebalance by month so a partitioned write produces few files. Large months are split."""
    return df.hint("rebalance", "archive_month")


def repartition_by_month_if_needed(df: DataFrame) -> DataFrame:
    """Scan the months of stored data and repartition only if its partitions span many months."""
    task_id = F.spark_partition_id().alias("task")
    task_months = (
        df.select(task_id, "archive_month")
        .groupBy("task")
        .agg(F.collect_set("archive_month"))
    )
    months = F.explode(task_months.columns[1]).alias("month")
    count_exprs = F.count("*"), F.max("task") + 1, F.size(F.collect_set("month"))
    n_files, n_tasks, n_months = (
        task_months.select("task", months).agg(*count_exprs).first()
    )
    needs_repartition = n_files > FILES_PER_TASK_OR_MONTH * ((n_tasks or 0) + n_months)
    return repartition_by_month(df) if needs_repartition else df


def write_by_month(df: DataFrame, root: str) -> None:
    """Write `df` to the new directory `root`, partitioned by `archive_month` (the default layout).

    Each task writes one file per month it holds, so the input should be clustered by month.
    """
    df.write.partitionBy("archive_month").parquet(root)
