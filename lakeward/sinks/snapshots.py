"""A file-based table with atomic writes from batch jobs, streams and merges."""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager, ExitStack
from dataclasses import replace
from typing import Any
from weakref import WeakValueDictionary

from pyspark.sql import DataFrame, SparkSession

from lakeward import files
from lakeward.constraints import enforce_constraints
from lakeward.definitions import (
    DatasetDefinition,
    SchemaMismatch,
    choose_bucket_count,
    conform_to_schema,
)
from lakeward.sinks import catalog
from lakeward.sinks.buckets import read_bucketed_table, write_files
from lakeward.sources import lake
from lakeward.sources.lake import (
    BATCH,
    BATCH_WRITER,
    STATE,
    WRITER,
    TableSnapshot,
    StorageKind,
    ReadPosition,
    get_batch_folder,
)

MetadataProvider = Callable[[], Mapping[str, Any]]

# Added to old snapshots so that a plain Parquet read of the table root fails instead of returning duplicates.
SUPERSEDED_FILE = "SUPERSEDED"
# Only a stream's latest commit marker matters. Extras are retained so that a listing concurrent with commits finds one.
KEPT_MARKERS = 32

# Snapshot folders written by this process, which are the only ones it may delete.
_written: set[str] = set()
_locks: WeakValueDictionary[tuple[str, str], threading.RLock] = WeakValueDictionary()
_lock_registry_guard = threading.Lock()


class ConcurrentModificationError(RuntimeError):
    """Raised when a rewrite is aborted because another writer modified the table."""


def _get_lock(path: str, scope: str) -> threading.RLock:
    with _lock_registry_guard:
        return _locks.setdefault((path, scope), threading.RLock())


class SnapshotTable:
    """A versioned table where overwrites and merges create a snapshot and appends add a batch to the current one.

    Snapshots and batches are folders that become visible once their commit marker exists, so a failed write
    has no effect. A snapshot's marker stores the table definition, the commit metadata (``note``) and each
    stream's last committed batch. Any existing dataset at the path serves as the initial snapshot. Commits
    within a process are serialized; streams in other processes must be stopped before an overwrite or a merge.

    If ``keep`` is set, this instance retains only that many of the snapshots it wrote, which bounds
    the storage used by a long-running stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keep: int | None = None,
        table_format: str = "parquet",
    ):
        if keep is not None and keep < 1:
            raise ValueError("keep must be at least 1")
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.keep = keep
        self.table_format = table_format
        self._own_folders: list[str] = []
        self._own_markers: dict[str, list[str]] = {}
        self._lock = _get_lock(self.path, "commit")

    def content(self, like: DataFrame | None = None) -> TableSnapshot | None:
        """Return the current snapshot, if any. ``like`` supplies partition types for files without a definition."""
        snapshot = lake.resolve_current_snapshot(self.spark, self.path)
        if snapshot and snapshot.kind is StorageKind.DELTA:
            raise ValueError(f"{self.path} is a Delta table; pass table_format='delta'")
        return snapshot and snapshot.defined(self.spark, self.table_format, like)

    def _required(self, like: DataFrame | None = None) -> TableSnapshot:
        if (snapshot := self.content(like)) is None:
            raise FileNotFoundError(f"No table at {self.path}")
        return snapshot

    def exists(self) -> bool:
        return lake.resolve_current_snapshot(self.spark, self.path) is not None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the result as long as the snapshot is retained."""
        return self._required().read(self.spark)

    def partition_columns(self) -> list[str]:
        """Return the names of the table's partition columns."""
        return list(self._required().definition.partition_by)

    def notes(self) -> list[dict[str, Any]]:
        """Return the commit metadata of all retained snapshots, oldest first."""
        versions = lake.parse_version_numbers(
            files.list_directory(self.spark, self.path)
        )
        snapshots = [
            lake.load_snapshot(self.spark, lake.get_version_folder(self.path, version))
            for version in versions
        ]
        return [dict(snapshot.note) for snapshot in snapshots if snapshot]

    def exclusively(self) -> AbstractContextManager:
        """Return the lock that blocks commits from this process's other threads during a read-modify-write."""
        return self._lock

    def _new_state(
        self,
        definition: DatasetDefinition,
        write_snapshot: Callable[[str], None],
        note: MetadataProvider = dict,
        compacted_from: ReadPosition | None = None,
    ) -> None:
        """Populate a new snapshot folder with ``write_snapshot`` and commit it as the current snapshot."""
        if reserved_columns := {STATE, WRITER, BATCH} & {
            name.lower() for name in definition.schema.names
        }:
            raise SchemaMismatch(
                f"A lake table can't have a column named {min(reserved_columns)}"
            )
        with self._lock:
            version = (
                max(
                    lake.parse_version_numbers(
                        files.list_directory(self.spark, self.path)
                    ),
                    default=0,
                )
                + 1
            )
            folder = lake.get_version_folder(self.path, version)
            # If two processes pick the same version, only one can claim the folder.
            files.create_text_file(self.spark, f"{folder}/_STARTED", "")
        try:
            write_snapshot(folder)
        except BaseException:
            files.delete_path(self.spark, folder)
            raise
        previous = lake.resolve_current_snapshot(self.spark, self.path)
        was_versioned = previous is not None and previous.kind is StorageKind.STATES
        stream_progress = (
            {
                name: batch_id
                for name, batch_id in previous.complete.items()
                if name != BATCH_WRITER
            }
            if was_versioned
            else {}
        )
        lineage = {"state_id": uuid.uuid4().hex, "compacted_from": compacted_from}
        marker_json = json.dumps(
            {
                **definition.to_json(),
                **lineage,
                "streams": stream_progress,
                "note": note(),
            },
            default=str,
        )
        files.create_text_file(
            self.spark, f"{folder}/{lake.DEFINITION_FILE}", marker_json
        )
        _written.add(folder)
        self._own_folders.append(folder)
        self._update_names()
        if was_versioned:
            files.mark(self.spark, f"{previous.folder}/{SUPERSEDED_FILE}")
        if self.keep is not None and len(self._own_folders) > self.keep:
            self._remove_own(self._own_folders.pop(0))

    def _remove_own(self, folder: str) -> None:
        if folder in _written:
            files.delete_path(self.spark, folder)
            _written.remove(folder)

    def _update_names(self) -> None:
        if view_names := catalog.list_registered_views(self.spark, self.path):
            catalog.repoint_views(self.spark, view_names, self.path, self._required())

    def _definition_for(
        self, df: DataFrame, snapshot: TableSnapshot | None, layout: Mapping[str, Any]
    ) -> DatasetDefinition:
        overrides = {name: value for name, value in layout.items() if value}
        if snapshot is not None:
            snapshot.definition.require_partitioning(overrides.get("partition_by", ()))
        definition = replace(
            (
                snapshot.definition
                if snapshot
                else DatasetDefinition.of(df, self.table_format)
            ),
            **overrides,
        )
        if "constraints" in overrides:
            # Have Spark reject unresolvable constraints now; once stored, they would fail every write.
            enforce_constraints(conform_to_schema(df, definition.schema), definition)
        if definition.bucket_by and not definition.buckets:
            return replace(
                definition,
                buckets=int(self.spark.conf.get("spark.sql.shuffle.partitions")),
            )
        return definition

    def check(self, df: DataFrame, **layout) -> None:
        """Raise :class:`SchemaMismatch` if the batch or streaming DataFrame is incompatible with the table."""
        conform_to_schema(df, self._definition_for(df, self.content(df), layout).schema)

    def replace(
        self,
        df: DataFrame,
        note: MetadataProvider = dict,
        redefine: bool = False,
        **layout,
    ) -> None:
        """Overwrite the table with ``df`` as a new snapshot. ``note`` is called after the rows are written.

        ``layout`` holds :class:`DatasetDefinition` fields. Unless ``redefine`` is set, the table keeps its
        schema, format and partitioning, and rejects incompatible rows.
        """
        with self._lock:
            definition = self._definition_for(
                df, None if redefine else self.content(df), layout
            )
            conformed_df = conform_to_schema(df, definition.schema)
            self._new_state(
                definition,
                lambda folder: write_files(
                    conformed_df, get_batch_folder(folder), definition
                ),
                note,
            )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        note: MetadataProvider = dict,
        like: DataFrame | None = None,
        by_bucket: bool = False,
    ) -> None:
        """Rewrite the table by applying ``transform`` to its rows. Concurrently appended batches are never lost.

        Set ``by_bucket`` only if the transform keeps each row in its bucket's task. This avoids a shuffle
        unless the table is rebucketed, which happens when it needs more than twice its current bucket count.
        """
        with self._lock:
            base_snapshot = self._required(like)
            base_df = (
                read_bucketed_table(self.spark, base_snapshot)
                if by_bucket
                else base_snapshot.read(self.spark)
            )
            definition = base_snapshot.definition
            if (
                definition.bucket_by
                and (required_buckets := choose_bucket_count(base_df))
                > 2 * definition.buckets
            ):
                definition = replace(definition, buckets=required_buckets)
            self._succeed(
                base_snapshot,
                transform(base_df),
                definition,
                note,
                by_bucket and definition == base_snapshot.definition,
            )

    def _succeed(
        self,
        base_snapshot: TableSnapshot,
        df: DataFrame,
        definition: DatasetDefinition,
        note: MetadataProvider,
        in_buckets: bool = False,
    ) -> None:
        """Commit rows derived from ``base_snapshot`` as a new snapshot, failing if the table has since changed."""
        conformed_df = conform_to_schema(df, definition.schema)

        def write_snapshot(folder: str) -> None:
            write_files(
                conformed_df,
                get_batch_folder(folder),
                definition,
                in_buckets=in_buckets,
            )
            current_snapshot = lake.resolve_current_snapshot(self.spark, self.path)
            if (current_snapshot.folder, current_snapshot.complete) != (
                base_snapshot.folder,
                base_snapshot.complete,
            ):
                raise ConcurrentModificationError(
                    f"{self.path} changed while it was being rewritten; try again"
                )

        self._new_state(definition, write_snapshot, note)

    def alter(
        self,
        update_definition: Callable[[DatasetDefinition], DatasetDefinition],
        like: DataFrame | None = None,
    ) -> bool:
        """Rewrite the table if ``update_definition`` changes its definition, and return whether it did."""
        with self._lock:
            base_snapshot = self._required(like)
            if (
                definition := update_definition(base_snapshot.definition)
            ) == base_snapshot.definition:
                return False
            self._succeed(
                base_snapshot,
                base_snapshot.read(self.spark),
                definition,
                lambda: base_snapshot.note,
            )
            return True

    def compact(self, apply_layout: Callable[[DataFrame], DataFrame]) -> None:
        """Compact the table, using ``apply_layout`` to distribute rows across files.

        Appends from this process block only at the end, while their batches are copied to the new snapshot.
        A concurrent merge or overwrite takes precedence, and this raises :class:`ConcurrentModificationError`.
        """
        # Wait for any in-progress rewrite to finish.
        with self._lock:
            base_snapshot = self._required()
        if base_snapshot.kind is not StorageKind.STATES:
            self.rewrite(apply_layout)
            return

        def write_snapshot(folder: str) -> None:
            write_files(
                apply_layout(base_snapshot.read(self.spark)),
                get_batch_folder(folder),
                base_snapshot.definition,
            )
            commit_stack.enter_context(self._lock)
            current_snapshot = self._required()
            if current_snapshot.state_id != base_snapshot.state_id:
                raise ConcurrentModificationError(
                    f"{self.path} was rewritten while it was being compacted"
                )
            if (
                appended_df := current_snapshot.appended_since(
                    self.spark, base_snapshot.complete
                )
            ) is not None:
                write_files(
                    apply_layout(appended_df),
                    get_batch_folder(folder, number=1),
                    base_snapshot.definition,
                )
                files.mark(
                    self.spark, f"{folder}/{lake.COMMIT_MARKER_FOLDER}/{BATCH_WRITER}=1"
                )
            if self._required().position != current_snapshot.position:
                raise ConcurrentModificationError(
                    f"Another process wrote to {self.path} while it was being compacted"
                )

        with ExitStack() as commit_stack:
            self._new_state(
                base_snapshot.definition,
                write_snapshot,
                lambda: base_snapshot.note,
                base_snapshot.position,
            )

    def _state(self, like: DataFrame | None = None, **layout) -> TableSnapshot:
        """Return the current snapshot, first creating an empty table or migrating an unversioned dataset if needed."""
        with self._lock:
            snapshot = self._required() if like is None else self.content(like)
            if snapshot is None:
                self._new_state(
                    self._definition_for(like, None, layout), lambda folder: None
                )
            elif snapshot.kind is not StorageKind.STATES:
                self.rewrite(lambda df: df, like=like)
            else:
                return snapshot
            return self._required()

    def append(
        self,
        df: DataFrame,
        stream: str = BATCH_WRITER,
        number: int | None = None,
        **layout,
    ) -> bool:
        """Append compatible rows, creating the table with ``layout`` if needed. Return whether they were appended.

        ``stream`` identifies the writer and ``number`` is its increasing batch ID. Already committed batches are
        skipped, even if the table has since been merged or overwritten. Streams can write concurrently.
        """
        with _get_lock(self.path, stream):
            while True:
                snapshot = self._state(df, **layout)
                snapshot.definition.require_partitioning(layout.get("partition_by", ()))
                conformed_df, last_batch_id = conform_to_schema(
                    df, snapshot.definition.schema
                ), snapshot.complete.get(stream, -1)
                batch_id = last_batch_id + 1 if number is None else number
                if batch_id <= last_batch_id:
                    self._update_names()
                    return False
                write_files(
                    conformed_df,
                    get_batch_folder(snapshot.folder, stream, batch_id),
                    snapshot.definition,
                )
                with self._lock:
                    # A snapshot committed during the write lacks these rows, so retry in that case.
                    if self._required().folder == snapshot.folder:
                        self._finish_batch(
                            f"{snapshot.folder}/{lake.COMMIT_MARKER_FOLDER}/{stream}={batch_id}",
                            stream,
                        )
                        return True

    def _finish_batch(self, marker_path: str, stream: str) -> None:
        files.mark(self.spark, marker_path)
        self._update_names()
        stream_markers = self._own_markers.setdefault(stream, [])
        stream_markers.append(marker_path)
        if len(stream_markers) > KEPT_MARKERS:
            files.delete_path(self.spark, stream_markers.pop(0))

    def create_if_absent(self, df: DataFrame, **layout) -> SnapshotTable:
        """Create the table from ``df`` if it doesn't exist."""
        if not self.exists():
            self.replace(df, **layout)
        return self

    def share(
        self, name: str, database: str = "default", location: str | None = None
    ) -> str:
        """Register the table in the Spark SQL catalog as ``database.name`` and return the quoted name.

        This creates a view over an external table, so no rows are copied. Every later write repoints the view. As
        with any file-based table, a session that has already read it needs ``REFRESH TABLE`` to see changes.
        """
        with self._lock:
            return catalog.register_view(
                self.spark, self.path, self._state(), name, database, location
            )

    def stale_paths(self) -> list[str]:
        """Return the paths of superseded data: earlier snapshots and the files of the original unversioned dataset."""
        names = lake.filter_visible_names(files.list_directory(self.spark, self.path))
        current_snapshot = self._required()
        if current_snapshot.kind is not StorageKind.STATES:
            return []
        # Versions newer than the current one may belong to in-progress writes.
        [current_version] = lake.parse_version_numbers(
            [current_snapshot.folder.rpartition("/")[2]]
        )
        retained_names = {
            f"{STATE}={version}"
            for version in lake.parse_version_numbers(names)
            if version >= current_version
        }
        return [f"{self.path}/{name}" for name in sorted(set(names) - retained_names)]

    def expire(self) -> list[str]:
        """Delete superseded snapshots written by this process and return the remaining :meth:`stale_paths`.

        The library never deletes data written by an earlier run or another program, so the table's owner must
        clean up those paths. A DataFrame that still reads an expired snapshot will fail.
        """
        with self._lock:
            self._update_names()
            for path in self.stale_paths():
                self._remove_own(path)
            return self.stale_paths()
