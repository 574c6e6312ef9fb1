"""Versioned storage for job outputs.

Nothing is overwritten. Every write goes to a new version directory and is committed by adding a marker file, so
readers see the previous version until the new one is complete, even on object stores::

    <output_dir>/clean_listings/0000/00/01.3fa9c1d2/            committed
    <output_dir>/clean_listings/0000/00/02.77b0e4a5/            interrupted: no marker, never read
    <output_dir>/clean_listings/0000/00/03.c45d9e08-<label>/    committed, and the current version

Version numbers are split across three directory levels, so finding the latest of a million versions lists only a few
hundred entries.

A full-refresh table is its latest committed version. An append-only table is the union of the committed versions from
the latest ``-compacted`` one onward, and supports one writer at a time. Expiring the other versions is left to the
storage's retention policy.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.schema import to_ddl
from rooftally.sources import folders
from rooftally.sources.tables import empty_table

_COMMIT_MARKER = "_COMPLETE"
_COMPACTED = "compacted"

# A stream appends one directory per micro-batch, and listing thousands of them would take longer than the batch.
MAX_APPENDED_FOLDERS = 100


class ConcurrentWriteError(RuntimeError):
    """Another job modified the store concurrently. Nothing was committed, so the job can be retried."""


class VersionedOutput:
    """Manages the version directories of one output."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _started(self, prefix: str = "") -> Iterator[str]:
        """Yield the relative paths of all versions, committed or not, newest first. Levels are listed lazily."""
        # Flat-layout directories, named with their full version number, are older than the nested ones.
        for name in reversed(
            sorted(
                folders.names_in(self.spark, f"{self.path}/{prefix}"), key=str.isdigit
            )
        ):
            if name.isdigit():
                yield from self._started(f"{prefix}{name}/")
            elif name.partition(".")[0].isdigit():
                yield prefix + name

    def _newest_first(self, label: str | None = None) -> Iterator[str]:
        """Yield the paths of committed versions, newest first, optionally filtered by ``label``."""
        for name in self._started():
            path = f"{self.path}/{name}"
            if (not label or name.endswith(f"-{label}")) and folders.exists(
                self.spark, f"{path}/{_COMMIT_MARKER}"
            ):
                yield path

    def ends_with(self, label: str) -> bool:
        """Return whether the latest committed version, ignoring compactions, has the given ``label``."""
        committed_paths = (
            path for path in self._newest_first() if not path.endswith(f"-{_COMPACTED}")
        )
        return next(committed_paths, "").endswith(f"-{label}")

    def latest(self, label: str | None = None) -> str | None:
        """Return the path of the latest committed version, if any, optionally filtered by ``label``."""
        return next(self._newest_first(label), None)

    def appended(self) -> list[str]:
        """Return the paths of an append-only table's active versions: the latest compaction and all later ones."""
        paths = []
        for path in self._newest_first():
            paths.append(path)
            if path.endswith(f"-{_COMPACTED}"):
                break
        return paths

    def parts(self, *names: str) -> list[str]:
        """Return the named subdirectories of the active versions. An empty part may be absent."""
        paths = (f"{path}/{name}" for path in self.appended() for name in names)
        return [path for path in paths if folders.exists(self.spark, path)]

    @contextmanager
    def new(self, label: str | None = None) -> Iterator[str]:
        """Yield the path of a new version, and commit it if the block exits without an error.

        ``label`` identifies the unit of work, so that a restarted job can detect that it is already committed.
        """
        last_version = next(self._started(), "0").partition(".")[0].replace("/", "")
        version = f"{int(last_version) + 1:08d}"
        path = (
            f"{self.path}/{version[:4]}/{version[4:6]}/{version[6:]}.{uuid4().hex[:8]}"
            + (f"-{label}" if label else "")
        )
        yield path
        folders.write_text_file(self.spark, f"{path}/{_COMMIT_MARKER}", "")

    @contextmanager
    def append(self, label: str | None = None) -> Iterator[str]:
        """Like :meth:`new`, but with an optimistic concurrency check for writes that depend on the existing data.

        This detects overlapping jobs but is not a lock: two jobs that commit at the same instant both succeed.
        """
        snapshot = self.appended()
        with self.new(label) as path:
            yield path
            if self.appended() != snapshot:
                raise ConcurrentWriteError(f"Another job has written to {self.path}")

    def read_all(self, schema: Mapping[str, str], *parts: str) -> DataFrame:
        """Read all rows of the named Parquet parts across the active versions."""
        paths = self.parts(*parts)
        return (
            self.spark.read.schema(to_ddl(schema)).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )

    def compact(self, write_compacted: Callable[[str], None], max_folders: int) -> None:
        """Compact the active versions into one with ``write_compacted`` if there are more than ``max_folders``."""
        if len(self.appended()) > max_folders:
            with self.append(_COMPACTED) as path:
                write_compacted(path)


class OutputStore:
    """A directory of named, versioned outputs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self, name: str) -> VersionedOutput:
        """Return the :class:`VersionedOutput` for ``name``."""
        return VersionedOutput(self.spark, f"{self.path}/{name}")

    def publish(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        label: str | None = None,
    ) -> DataFrame:
        """Replace the named Parquet table with a new version and read it back. Idempotent for a given ``label``."""
        versions = self.versions(name)
        if not (path := label and versions.latest(label)):
            with versions.new(label) as path:
                folders.write_parquet(df, path, partition_by)
        return folders.read_back(df, path)

    def publish_parts(
        self,
        name: str,
        df: DataFrame,
        part: Column,
        excluded_columns: Mapping[str, Sequence[str]],
        label: str | None = None,
    ) -> dict[str, DataFrame]:
        """Like :meth:`publish`, but split rows by ``part`` into several tables, each without its ``excluded_columns``.

        The parts are written in one pass as partitions of a single table and committed atomically. Excluded columns
        are null in a part's files, and each part's schema is saved in a sidecar file.
        """
        versions = self.versions(name)
        if not (path := label and versions.latest(label)):
            output_df = df.withColumn("part", part)
            for part_name, columns in excluded_columns.items():
                output_df = output_df.withColumns(
                    {
                        column: F.when(F.col("part") != part_name, F.col(column))
                        for column in columns
                    }
                )
            with versions.new(label) as path:
                folders.write_parquet(output_df, path, "part")
                for part_name, columns in excluded_columns.items():
                    folders.write_text_file(
                        self.spark,
                        f"{path}/_{part_name}.schema",
                        to_ddl(dict(df.drop(*columns).dtypes)),
                    )
        return {
            part_name: self._read_part(path, part_name)
            for part_name in excluded_columns
        }

    def _read_part(self, path: str, part: str) -> DataFrame:
        reader = self.spark.read.schema(
            folders.read_text_file(self.spark, f"{path}/_{part}.schema")
        )
        partition_path = f"{path}/part={part}"
        return (
            reader.parquet(partition_path)
            if folders.exists(self.spark, partition_path)
            else reader.parquet()
        )

    def read(self, name: str, part: str = "") -> DataFrame:
        """Read the latest version of a published table, or one of its parts or subdirectories."""
        path = self.versions(name).latest()
        if path is None:
            raise FileNotFoundError(
                f"Nothing has been published as {name} in {self.path}"
            )
        if folders.exists(self.spark, f"{path}/_{part}.schema"):
            return self._read_part(path, part)
        return self.spark.read.parquet(f"{path}/{part}")

    def read_appended(self, name: str) -> DataFrame:
        """Read all rows of an append-only table written by a stream's micro-batches."""
        return self.spark.read.parquet(*self.versions(name).appended())
