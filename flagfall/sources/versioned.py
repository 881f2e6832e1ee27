"""A monthly archive in which any set of files can be replaced atomically."""

import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flagfall.sources.archive import write_by_month
from flagfall.sources.files import (
    file_sizes,
    join_path,
    list_matching_names,
    read_marker,
    write_marker,
)
from flagfall.sources.schemas import GAME_REVISIONS_SCHEMA, REVISED_GAMES_SCHEMA

STORED_GAMES_SCHEMA = StructType(
    [*REVISED_GAMES_SCHEMA.fields, GAME_REVISIONS_SCHEMA["revised_at"]]
)
# Sentinel `archive_month` for tombstone rows, which only record that a `site` was deleted.
DELETED = "deleted"


def file_name(path: str) -> str:
    """Return the manifest key for `path`: its write directory, month partition and base name."""
    return "/".join(path.split("/")[-3:])


def month_of(name: str) -> str:
    """Extract the month from a manifest key returned by `file_name`."""
    return name.split("/")[1].removeprefix("archive_month=")


@dataclass(frozen=True)
class Manifest:
    """The files in one version of the archive, with their sizes in bytes."""

    version: int = 0
    files: dict[str, int] = field(default_factory=dict)

    def months(self) -> list[str]:
        """Return the months that contain games, in ascending order."""
        return sorted(set(map(month_of, self.files)) - {DELETED})


class VersionedArchive:
    """An archive that stages files in a new directory, then commits them through a manifest.

    Files are immutable, so readers never see a partial write, and an interrupted writer leaves the
    archive unchanged. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._games = join_path(root, "games")
        self._manifests = join_path(root, "manifests")

    def manifest(self) -> Manifest:
        """Return the latest manifest, or an empty version 0 if nothing has been committed."""
        names = list_matching_names(self.spark, join_path(self._manifests, "*.json"))
        return Manifest(
            **read_marker(self.spark, self._manifests, names[-1]) if names else {}
        )

    def unused_files(self) -> list[str]:
        """List files that were replaced or never committed. This class never deletes them.

        They are safe to delete once no writer is running and no reader is using an older version.
        """
        unreferenced = self._written("write=*").keys() - self.manifest().files.keys()
        return [join_path(self._games, name) for name in sorted(unreferenced)]

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read the games for `months` (all by default), each with its latest `revision_id`."""
        manifest = self.manifest()
        selected_months = set(manifest.months() if months is None else months)
        file_names = [
            name for name in manifest.files if month_of(name) in selected_months
        ]
        return self.read_files(file_names).select(*REVISED_GAMES_SCHEMA.names)

    def read_files(self, file_names: Iterable[str]) -> DataFrame:
        """Read the given archive files using `STORED_GAMES_SCHEMA`."""
        reader = self.spark.read.schema(STORED_GAMES_SCHEMA).option(
            "basePath", self._games
        )
        return reader.parquet(
            *(join_path(self._games, name) for name in sorted(file_names))
        )

    def write_files(self, games_df: DataFrame) -> dict[str, int]:
        """Stage uncommitted files with `STORED_GAMES_SCHEMA` and return their manifest entries."""
        write_dir = f"write=w{uuid.uuid4().hex}"
        write_by_month(
            games_df.select(*STORED_GAMES_SCHEMA.names),
            join_path(self._games, write_dir),
        )
        return self._written(write_dir)

    def commit(self, manifest: Manifest) -> None:
        """Commit `manifest` as the current version. Fails if that version already exists."""
        write_marker(
            self.spark,
            self._manifests,
            f"{manifest.version:010d}.json",
            asdict(manifest),
        )

    def _written(self, write_glob: str) -> dict[str, int]:
        sizes = file_sizes(
            self.spark, join_path(self._games, write_glob, "archive_month=*", "part-*")
        )
        return {file_name(path): size for path, size in sizes.items()}
