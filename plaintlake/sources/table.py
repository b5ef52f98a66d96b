"""A versioned Parquet table with constraint checks and atomic commits.

Each write goes to a new folder and is committed by a small, versioned JSON manifest that lists the active
folders. A job that fails before the commit leaves the table unchanged, so it is safe to retry. This module
never deletes data: ``superseded`` lists the paths that an external retention job may remove.
Only one writer at a time is supported per table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaintlake.operators.constraints import enforce_constraints
from plaintlake.schemas import Schema
from plaintlake.session import run_concurrently
from plaintlake.sources import catalog, filesystem

_APPENDED = "write-append_"
_REWRITTEN = "write-swap_"


@dataclass(frozen=True)
class Snapshot:
    """A table version: its active folders, the logically deleted files in them (``retired``), and the metadata
    committed with them (``notes``).

    ``appended`` lists the folders containing the rows this version added, or is None if it overwrote the table.
    """

    version: int = 0
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)
    retired: list[str] = field(default_factory=list)
    appended: list[str] | None = None


@dataclass(frozen=True)
class Partitioning:
    """Hive-style (``name=value``) partitioning on a low-cardinality integer expression."""

    name: str
    value: Callable[[], Column]
    shuffle: bool = True
    sort_by: tuple[str, ...] = ()


@dataclass
class Table:
    """A table with a declared schema under ``path``. Once registered, it can be queried in SQL as ``catalog_name``.

    A write that violates a schema constraint raises ``ConstraintViolation`` and leaves the table unchanged.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partitioning: Partitioning | None = None
    catalog_name: str | None = None
    hidden: Mapping[str, str] = field(default_factory=dict)
    _known: Snapshot = field(
        default_factory=Snapshot, init=False, repr=False, compare=False
    )

    def snapshot(self) -> Snapshot:
        """Return the current snapshot. Manifests are listed only if the cached snapshot is stale."""
        cached = self._known
        cached_exists, next_exists = (
            filesystem.exists(self.spark, self._version_file(cached.version + i))
            for i in (0, 1)
        )
        if next_exists or not cached_exists:
            manifest_json = filesystem.read_last_file(
                self.spark, f"{self.path}/_versions", "*.json"
            )
            self._known = cached = (
                Snapshot(**json.loads(manifest_json)) if manifest_json else Snapshot()
            )
        return cached

    def folders(self, partitions: Collection[int] | None = None) -> list[str]:
        """Return the active folders, optionally filtered by partition value."""
        active_folders = self.snapshot().folders
        return [
            name
            for name in active_folders
            if partitions is None or int(name.split("=")[1]) in partitions
        ]

    def read(self, relative_paths: Sequence[str] | None = None) -> DataFrame:
        """Read the declared columns from the whole table, or from the given folders or files."""
        return self.scan(relative_paths).select(self.schema.columns)

    def scan(self, relative_paths: Sequence[str] | None = None) -> DataFrame:
        """Like ``read``, but include the hidden columns and each row's ``_folder`` and ``_file``."""
        snapshot = self.snapshot()
        relative_paths = snapshot.folders if relative_paths is None else relative_paths
        types = {**self.schema.types, **self.hidden}
        if not relative_paths:
            null_columns = ", ".join(
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in types.items()
            )
            return self.spark.sql(
                f"SELECT {null_columns}, '' AS _folder, '' AS _file WHERE false"
            )
        reader = self.spark.read.schema(Schema(types).ddl)
        df = reader.parquet(
            *[filesystem.escape_glob(f"{self.path}/{name}") for name in relative_paths]
        )
        depth = 2 if self.partitioning else 1
        file_path = F.substring_index("_metadata.file_path", "/", -depth - 1)
        df = df.filter(~file_path.isin(snapshot.retired)) if snapshot.retired else df
        return df.withColumns(
            {"_folder": F.substring_index(file_path, "/", depth), "_file": file_path}
        )

    def appended_between(
        self, start_version: int, end_version: int
    ) -> DataFrame | None:
        """Return the rows appended between ``start_version`` (exclusive) and ``end_version`` (inclusive).

        Returns None if those rows can no longer be read separately from the rest of the table.
        """
        snapshot, folders = self.snapshot(), []
        intact_folders = set(snapshot.folders) - set(
            map(_parent_folder, snapshot.retired)
        )
        for version in range(start_version + 1, end_version + 1):
            manifest_json = filesystem.read_last_file(
                self.spark, *self._version_file(version).rsplit("/", 1)
            )
            appended = (
                json.loads(manifest_json).get("appended") if manifest_json else None
            )
            if appended is None or not intact_folders.issuperset(appended):
                return None
            folders += appended
        return self.read(folders)

    def stream_versions(self, versions_per_batch: int = 100) -> DataFrame:
        """Return a stream of committed ``version`` numbers."""
        reader = self.spark.readStream.schema("version bigint")
        reader = reader.options(
            **filesystem.STREAM_OPTIONS, maxFilesPerTrigger=versions_per_batch
        )
        return reader.json(f"{filesystem.escape_glob(self.path)}/_versions/*.json")

    def stream_appends(self, files_per_batch: int = 10_000) -> DataFrame:
        """Return a stream of appended rows that is unaffected by compaction and other rewrites.

        Rows appear as soon as they are written, so the stream can include writes that are never committed.
        """
        reader = self.spark.readStream.schema(self.schema.ddl)
        reader = reader.options(
            **filesystem.STREAM_OPTIONS, maxFilesPerTrigger=files_per_batch
        )
        return reader.parquet(f"{filesystem.escape_glob(self.path)}/{_APPENDED}*")

    def folders_holding(self, keys_df: DataFrame) -> list[str]:
        """Return the folders with a row that matches ``keys_df`` on all its columns. Only those columns are read."""
        if not self.folders():
            return []
        existing_df = self.scan().select("_folder", *keys_df.columns)
        if set(keys_df.columns) != set(self.schema.key):
            existing_df = existing_df.distinct()
        matched_df = (
            existing_df.join(keys_df, keys_df.columns, "left_semi")
            .select("_folder")
            .distinct()
        )
        return [row[0] for row in matched_df.collect()]

    def superseded(self) -> list[str]:
        """Return the paths of data folders and files that are not part of the current snapshot.

        These, and all manifests except the latest, can be deleted once no job or reader is using the table.
        """
        snapshot = self.snapshot()
        active_folders, stale_paths = set(snapshot.folders), list(snapshot.retired)
        active_write_folders = {name.partition("/")[0] for name in active_folders}
        for write_folder in filesystem.list_names(self.spark, self.path, "write-*"):
            if write_folder not in active_write_folders:
                stale_paths.append(write_folder)
            elif self.partitioning:
                stale_paths += [
                    folder
                    for folder in self._folders_in(write_folder)
                    if folder not in active_folders
                ]
        return [f"{self.path}/{name}" for name in stale_paths]

    def create(self) -> None:
        """Create an empty table if it doesn't exist, and register it under ``catalog_name`` if set."""
        snapshot = self.snapshot()
        if snapshot.version == 0:
            snapshot = self._commit([], [], {}, [])
        if self.catalog_name:
            catalog.register(
                self.spark,
                self.catalog_name,
                self.path,
                self.schema,
                snapshot.folders,
                snapshot.retired,
            )

    def draft(self, df: DataFrame) -> list[str]:
        """Stage ``df`` without committing it. The returned folders can be read but are not visible to streams."""
        return self._write(df, _REWRITTEN)

    def take_over(self, path: str) -> list[str]:
        """Move a newly written folder into the table, staged for ``append``. It must match the table's layout."""
        write_folder = f"{_APPENDED}{uuid.uuid4().hex[:16]}"
        filesystem.rename(self.spark, path, f"{self.path}/{write_folder}")
        return self._folders_in(write_folder)

    def append(
        self, data: DataFrame | list[str], metadata: Mapping | None = None
    ) -> list[str]:
        """Append a DataFrame or staged folders, update the snapshot metadata, and return the new folders."""
        added = data if isinstance(data, list) else self._write(data, _APPENDED)
        self._check(added, beside=self.folders())
        return self._swap([], added, metadata, added)

    def replace(
        self, data: DataFrame | list[str], metadata: Mapping | None = None
    ) -> list[str]:
        """Overwrite the whole table with a DataFrame or staged folders."""
        removed = self.folders()
        added = data if isinstance(data, list) else self._write(data, _REWRITTEN)
        self._check(added, beside=[])
        return self._swap(removed, added, metadata, None)

    def rewrite(
        self, folders: Sequence[str], df: DataFrame, metadata: Mapping | None = None
    ) -> list[str]:
        """Replace ``folders`` with ``df``, update the snapshot metadata, and return the new folders."""
        added = self._write(df, _REWRITTEN)
        self._check(added, beside=sorted(set(self.folders()) - set(folders)))
        return self._swap(folders, added, metadata, [])

    def upsert(
        self,
        files: Sequence[str],
        updates_df: DataFrame,
        inserts_df: DataFrame,
        metadata: Mapping | None = None,
    ) -> None:
        """Atomically replace ``files`` with ``updates_df`` (written without a shuffle) and append ``inserts_df``.

        The caller has already looked up the keys to separate updates from inserts, so they are not checked
        against existing rows again.
        """
        write_args = [(inserts_df, _APPENDED, True), (updates_df, _REWRITTEN, False)][
            : 2 if files else 1
        ]
        folders_per_write = run_concurrently(self.spark, self._write, *zip(*write_args))
        self._check(sum(folders_per_write, []), beside=[])
        self._swap(files, sum(folders_per_write, []), metadata, folders_per_write[0])

    def attach(self, df: DataFrame) -> str:
        """Write an auxiliary table, such as a model. Commit the returned name as metadata with the related rows."""
        name = f"attachment-{uuid.uuid4().hex[:16]}"
        df.write.parquet(f"{self.path}/{name}")
        return name

    def attachment(self, name: str, schema: Schema) -> DataFrame:
        return self.spark.read.schema(schema.ddl).parquet(
            filesystem.escape_glob(f"{self.path}/{name}")
        )

    def _write(self, df: DataFrame, prefix: str, rebalance: bool = True) -> list[str]:
        write_folder = f"{prefix}{uuid.uuid4().hex[:16]}"
        missing_columns = {
            name: F.lit(None) for name in self.hidden if name not in df.columns
        }
        types = {**self.schema.types, **self.hidden}
        df = df.withColumns(missing_columns).selectExpr(
            *[f"CAST(`{name}` AS {dtype})" for name, dtype in types.items()]
        )
        if partitioning := self.partitioning:
            df = df.withColumn(partitioning.name, partitioning.value())
            if partitioning.shuffle:
                # Unlike repartition, the rebalance hint splits skewed partitions.
                df = df.hint("rebalance", partitioning.name) if rebalance else df
                df = df.sortWithinPartitions(partitioning.name, *partitioning.sort_by)
        df.write.parquet(
            f"{self.path}/{write_folder}",
            partitionBy=partitioning and partitioning.name,
        )
        return self._folders_in(write_folder)

    def _folders_in(self, write_folder: str) -> list[str]:
        if self.partitioning is None:
            return [write_folder]
        return [
            f"{write_folder}/{name}"
            for name in filesystem.list_names(
                self.spark, f"{self.path}/{write_folder}", "*=*"
            )
        ]

    def _check(self, added: Sequence[str], beside: Sequence[str]) -> None:
        """Enforce schema constraints on the ``added`` folders, including key uniqueness against those in ``beside``."""
        schema = self.schema
        if added and (schema.not_null or schema.key or schema.allowed):
            enforce_constraints(
                self.read(added),
                schema,
                self.read(beside) if schema.key and beside else None,
            )

    def _swap(
        self,
        removed: Sequence[str],
        added: list[str],
        metadata: Mapping | None,
        appended: list[str] | None,
    ) -> list[str]:
        snapshot = self._commit(removed, added, metadata or {}, appended)
        if self.catalog_name and catalog.is_registered(
            self.spark, self.catalog_name, self.path
        ):
            catalog.switch_snapshot(
                self.spark,
                self.catalog_name,
                self.path,
                self.schema,
                snapshot.folders,
                snapshot.retired,
            )
        return added

    def _commit(
        self,
        removed: Sequence[str],
        added: Sequence[str],
        metadata: Mapping,
        appended: list[str] | None,
    ) -> Snapshot:
        current = self.snapshot()
        removed_files = {name for name in removed if name.endswith(".parquet")}
        removed_folders, affected_folders = set(removed) - removed_files, set(
            map(_parent_folder, removed_files)
        )
        if not removed_folders | affected_folders <= set(
            current.folders
        ) or removed_files.intersection(current.retired):
            raise RuntimeError(f"{self.path} was changed by another writer")
        removed_files.update(current.retired)
        for folder in affected_folders:
            names = filesystem.list_names(
                self.spark, f"{self.path}/{folder}", "*.parquet"
            )
            removed_folders |= (
                {folder}
                if removed_files.issuperset(f"{folder}/{name}" for name in names)
                else set()
            )
        active_folders = [
            *(name for name in current.folders if name not in removed_folders),
            *added,
        ]
        retired = sorted(
            name
            for name in removed_files
            if _parent_folder(name) not in removed_folders
        )
        snapshot = Snapshot(
            current.version + 1,
            active_folders,
            {**current.notes, **metadata},
            retired,
            appended,
        )
        temp_path = f"{self.path}/_versions/{uuid.uuid4().hex}.draft"
        filesystem.write_text_atomically(
            self.spark,
            temp_path,
            self._version_file(snapshot.version),
            json.dumps(asdict(snapshot)),
        )
        self._known = snapshot
        return snapshot

    def _version_file(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010d}.json"


def _parent_folder(file: str) -> str:
    return file.rpartition("/")[0]
