"""Versioned Parquet tables with atomic, exactly-once multi-table commits.

A transaction writes new folders and then commits a small manifest listing every table's folders and the
inputs applied so far. If a job fails before the commit, its writes are invisible to readers; if it fails
afterwards, its input is already recorded as applied. Files are never overwritten, so earlier versions
remain readable. A store supports only one writer at a time.
"""

import json
import posixpath
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide.sources.filesystem import Location
from tagtide.sources.scratch import scratch_scope

_DAY_PARTITION_COLUMN = "on_day"
_NULL_DAY_PARTITION = "unknown"
# Number of path segments, relative to the store root, of a data file in a day-partitioned table.
_FILE_PATH_PARTS = 4
# Appended folders are compacted once their total size reaches this multiple of the oldest one's size.
_COMPACTION_GROWTH_FACTOR = 6


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def _filter_day_partitions(
    folders: list[str], days: Collection[date | None]
) -> list[str]:
    partition_names = {
        f"{_DAY_PARTITION_COLUMN}={day or _NULL_DAY_PARTITION}" for day in days
    }
    return [
        folder for folder in folders if partition_names.intersection(folder.split("/"))
    ]


def _exclude_files(
    root: Location, paths: Collection[str], excluded_files: Collection[str]
) -> list[str]:
    """Return ``paths`` without ``excluded_files``, expanding each affected folder into its remaining files."""
    affected_folders = {
        posixpath.dirname(file) for file in excluded_files
    }.intersection(paths)
    expanded_files = (
        f"{folder}/{name}"
        for folder in affected_folders
        for name in (root / folder).names()
    )
    return sorted({*paths, *expanded_files} - affected_folders - set(excluded_files))


def cluster_by_day(df: DataFrame, day_col: Column) -> DataFrame:
    """Rebalance rows by day to avoid small files, while still splitting large days across tasks."""
    return (
        df.withColumn(_DAY_PARTITION_COLUMN, day_col)
        .hint("rebalance", _DAY_PARTITION_COLUMN)
        .drop(_DAY_PARTITION_COLUMN)
    )


class Snapshot:
    """One version of a store: its tables, the labels of the applied inputs and the job's metadata (``facts``)."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict) -> None:
        self._spark = spark
        self._root = root
        self._tables: dict[str, dict] = manifest["tables"]
        self.applied: set[str] = set(manifest["applied"])
        self.facts: dict[str, object] = manifest.get("facts", {})

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self._tables

    def read(
        self,
        name: str,
        fallback_schema: StructType | str | None = None,
        *,
        days: Collection[date | None] | None = None,
    ) -> DataFrame:
        """Read a table, optionally pruning a day-partitioned table to the given ``days``.

        If the table does not exist, return an empty DataFrame with ``fallback_schema``, or raise if none is given.
        """
        if not self.has(name):
            if fallback_schema is None:
                raise FileNotFoundError(
                    f"no table {name!r} has been committed to {self._root}"
                )
            return _create_empty_df(
                self._spark,
                (
                    StructType.fromDDL(fallback_schema)
                    if isinstance(fallback_schema, str)
                    else fallback_schema
                ),
            )
        table = self._tables[name]
        folders = (
            table["folders"]
            if days is None
            else _filter_day_partitions(table["folders"], days)
        )
        return self._scan(folders, StructType.fromJson(table["schema"]))

    def read_with_files(self, name: str) -> DataFrame:
        """Read a day-partitioned table, adding a ``file`` column with the relative path of each row's data file."""
        file_path = (
            F.col("_metadata.file_path") if self._tables[name]["folders"] else F.lit("")
        )
        return self.read(name).withColumn(
            "file", F.substring_index(file_path, "/", -_FILE_PATH_PARTS)
        )

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return _create_empty_df(self._spark, schema)
        paths = (posixpath.join(self._root, folder) for folder in folders)
        return self._spark.read.schema(schema).parquet(*paths)


class StoreTransaction(Snapshot):
    """The uncommitted next version of a store. Each write returns a DataFrame that reads back the written rows."""

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df``."""
        return self._write(name, df, None, kept=[])

    def append(
        self,
        name: str,
        df: DataFrame,
        *,
        by_day: Column | None = None,
        clustered: bool = False,
    ) -> DataFrame:
        """Append rows to a table, optionally partitioned by the date expression ``by_day``.

        Set ``clustered`` to skip the shuffle when the rows are already clustered by day.
        """
        output_df = df if by_day is None or clustered else cluster_by_day(df, by_day)
        return self._write(name, output_df, by_day, kept=self._folders(name))

    def accumulate(
        self, name: str, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Append partial aggregates that must be merged on read. ``merge_fn`` must be valid for any grouping of them.

        The newest folders are compacted into one only when their total size is several times that of the
        oldest among them. Each row is therefore rewritten a logarithmic number of times, and a small batch
        does not force a rewrite of a large table.
        """
        appended_df = self.append(name, df)
        folders = self._folders(name)
        if len(folders) >= _COMPACTION_GROWTH_FACTOR:
            sizes = [
                Location(self._spark, posixpath.join(self._root, folder)).size()
                for folder in folders
            ]
            compaction_starts = (
                index
                for index, size in enumerate(sizes)
                if sum(sizes[index:]) >= _COMPACTION_GROWTH_FACTOR * size
            )
            if (start_index := next(compaction_starts, None)) is not None:
                self._write(
                    name,
                    merge_fn(self._scan(folders[start_index:], df.schema)),
                    None,
                    kept=folders[:start_index],
                )
        return appended_df

    def take_out(self, name: str, files: list[str]) -> DataFrame:
        """Logically remove ``files``, as reported by ``read_with_files``, from a table and return their rows."""
        table = self._tables[name]
        table["folders"] = _exclude_files(
            Location(self._spark, self._root), table["folders"], files
        )
        return self._scan(files, StructType.fromJson(table["schema"]))

    def manifest(self) -> dict:
        """Return the manifest to commit for this version."""
        return {
            "applied": sorted(self.applied),
            "facts": self.facts,
            "tables": self._tables,
        }

    def _folders(self, name: str) -> list[str]:
        return self._tables[name]["folders"] if name in self._tables else []

    def _write(
        self, name: str, df: DataFrame, by_day: Column | None, kept: list[str]
    ) -> DataFrame:
        folder = f"{name}/{uuid.uuid4().hex}"
        path = posixpath.join(self._root, folder)
        if by_day is None:
            df.write.parquet(path)
            new_folders = [folder]
        else:
            with_day_df = df.withColumn(
                _DAY_PARTITION_COLUMN,
                F.coalesce(by_day.cast("string"), F.lit(_NULL_DAY_PARTITION)),
            )
            with_day_df.write.partitionBy(_DAY_PARTITION_COLUMN).parquet(path)
            new_folders = [
                f"{folder}/{partition}"
                for partition in Location(self._spark, path).names()
            ]
        self._tables[name] = {
            "schema": df.schema.jsonValue(),
            "folders": kept + new_folders,
        }
        return self._scan(new_folders, df.schema)


class VersionedStore:
    """A folder of tables with numbered versions. Version 0 is the empty store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._manifests = Location(spark, posixpath.join(root, "versions"))

    def version(self) -> int:
        """Return the latest committed version number."""
        return max(
            (int(name.removesuffix(".json")) for name in self._manifests.names()),
            default=0,
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the given version, defaulting to the latest."""
        manifest = self._manifest(self.version() if version is None else version)
        return Snapshot(self._spark, self._root, manifest)

    def read(
        self, name: str, fallback_schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(name, fallback_schema)

    @contextmanager
    def update(self, *labels: str) -> Iterator[StoreTransaction]:
        """Open a transaction that, on success, commits its writes atomically and records ``labels`` as applied."""
        version = self.version()
        txn = StoreTransaction(self._spark, self._root, self._manifest(version))
        with scratch_scope():
            yield txn
        txn.applied.update(labels)
        temp_manifest = self._manifests / f"_draft-{uuid.uuid4().hex}"
        temp_manifest.write_text(json.dumps(txn.manifest()))
        temp_manifest.move_to(self._manifest_file(version + 1))

    def superseded_folders(self, keep_versions: int = 1) -> list[str]:
        """List the paths referenced only by versions older than the latest ``keep_versions``, for a retention job."""
        versions = range(1, self.version() + 1)
        retained_paths = self._folders_of(versions[-keep_versions:])
        expired_paths = self._folders_of(versions[:-keep_versions]) - retained_paths
        superseded_paths = _exclude_files(
            Location(self._spark, self._root), expired_paths, retained_paths
        )
        return [posixpath.join(self._root, path) for path in superseded_paths]

    def _folders_of(self, versions: range) -> set[str]:
        tables = (
            table
            for version in versions
            for table in self._manifest(version)["tables"].values()
        )
        return {folder for table in tables for folder in table["folders"]}

    def _manifest_file(self, version: int) -> Location:
        return self._manifests / f"{version:08d}.json"

    def _manifest(self, version: int) -> dict:
        if version == 0:
            return {"applied": [], "tables": {}}
        return json.loads(self._manifest_file(version).read_text())
