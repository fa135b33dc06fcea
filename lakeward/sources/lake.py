"""Read the current rows at a lake path, regardless of which writer produced them.

:func:`resolve_current_snapshot` is the only place that detects the storage layout. Both readers and writers use it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from enum import Enum
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from lakeward import files
from lakeward.definitions import DatasetDefinition
from lakeward.frames import (
    to_struct_type,
    column,
    create_local_df,
    quoted,
    sql_string_literal,
)

# Table data is stored in <path>/lake_state=<number>/lake_writer=<name>/lake_batch=<number>/<table partitions>.
STATE = "lake_state"
WRITER = "lake_writer"
BATCH = "lake_batch"
# Writer name for all non-streaming writes. Its batch 0 holds the initial rows of a table version.
BATCH_WRITER = "batch"
DEFINITION_FILE = "_definition.json"
# A marker file <name>=<number> in this folder indicates that the batch is committed.
COMMIT_MARKER_FOLDER = "_complete"
# Records which stream owns a batched dataset.
OWNER_FILE = "_WRITER"

_RANK_COLUMN = "lake_rank"

# A table version's ID and the last batch ID of each writer, in JSON-serializable form.
ReadPosition = Mapping[str, Any]


class StorageKind(Enum):
    FILES = "plain files, perhaps in partition folders"
    BATCHES = "numbered batches"
    SINK_LOG = "the files that Spark's streaming file sink has logged"
    STATES = "a table that is kept in states"
    DELTA = "a Delta table"


@dataclass(frozen=True)
class TableSnapshot:
    """A point-in-time view of the data at a path.

    ``folder`` contains the current files, restricted to the paths in ``parts`` if given. ``complete`` maps each
    writer to its last committed batch, including streams whose rows were carried over into this table version.
    ``definition`` is None for externally written datasets. Each table version has a unique ``state_id``.
    If it was created by compaction, ``compacted_from`` is the :attr:`position` that was compacted.
    """

    kind: StorageKind
    folder: str
    definition: DatasetDefinition | None = None
    complete: Mapping[str, int] = field(default_factory=dict)
    note: Mapping[str, Any] = field(default_factory=dict)
    parts: Sequence[str] = ()
    has_appends: bool = False
    state_id: str | None = None
    compacted_from: ReadPosition | None = None

    @property
    def position(self) -> ReadPosition:
        """The read position after consuming this snapshot."""
        return {"state": self.state_id, "batches": dict(self.complete)}

    def file_schema(self) -> StructType:
        """Return the defined schema, plus the writer and batch partition columns for a versioned table."""
        schema = StructType([*self.definition.schema])
        return (
            schema.add(WRITER, "string").add(BATCH, "long")
            if self.kind is StorageKind.STATES
            else schema
        )

    def _is_complete(self) -> str:
        """Build a partition filter so that files from uncommitted batches are never opened."""
        last_batches = sorted(self.complete.items())
        if self.kind is StorageKind.STATES:
            return " OR ".join(
                f"({WRITER} = {sql_string_literal(name)} AND {BATCH} <= {last_id})"
                for name, last_id in last_batches
            )
        if self.kind is StorageKind.BATCHES:
            return (
                " AND ".join(
                    f"{quoted(name)} <= {last_id}" for name, last_id in last_batches
                )
                or "false"
            )
        return "true"

    def _version_rank(self) -> str | None:
        if not (self.has_appends and self.definition.newest_per):
            return None
        key = ", ".join(map(quoted, self.definition.newest_per))
        version = quoted(self.definition.version)
        return f"row_number() OVER (PARTITION BY {key} ORDER BY {version} DESC) AS {_RANK_COLUMN}"

    def current_rows(self, scan_df: DataFrame) -> DataFrame:
        """Filter a full scan of the folder to committed rows, keeping the latest per key if configured."""
        df = (
            scan_df.filter(self._is_complete())
            if self.kind in (StorageKind.STATES, StorageKind.BATCHES)
            else scan_df
        )
        if rank_expr := self._version_rank():
            df = df.selectExpr("*", rank_expr).filter(f"{_RANK_COLUMN} = 1")
        return df.selectExpr(*map(quoted, self.definition.schema.names))

    def current_rows_sql(self, table_name: str) -> str:
        """Build the SQL equivalent of :meth:`current_rows` for the given table."""
        from_clause = f"{table_name} WHERE {self._is_complete()}"
        if rank_expr := self._version_rank():
            from_clause = (
                f"(SELECT *, {rank_expr} FROM {from_clause}) WHERE {_RANK_COLUMN} = 1"
            )
        return f"SELECT {', '.join(map(quoted, self.definition.schema.names))} FROM {from_clause}"

    def _scan(
        self, spark: SparkSession, table_format: str, schema: StructType | None = None
    ) -> DataFrame:
        if self.kind is StorageKind.DELTA or table_format == "delta":
            return spark.read.format("delta").load(self.folder)
        if self.parts:
            return spark.read.load(
                list(self.parts), table_format, schema, basePath=self.folder
            )
        return spark.read.load(self.folder, table_format, schema)

    def read(self, spark: SparkSession, table_format: str = "parquet") -> DataFrame:
        """Read the snapshot. Later writes don't affect the DataFrame as long as its files are retained."""
        if self.definition is None:
            return self._scan(spark, table_format)
        return self.current_rows(
            self._scan(spark, self.definition.table_format, self.file_schema())
        )

    def appended_since(
        self, spark: SparkSession, last_read_batches: Mapping[str, int]
    ) -> DataFrame | None:
        """Read the batches appended to this table version after ``last_read_batches``, or return None if there are none.

        Only the folders of those batches are listed and read.
        """
        folders = []
        for writer, last_committed_id in self.complete.items():
            if last_committed_id > (last_read_id := last_read_batches.get(writer, -1)):
                batch_ids = _parse_partition_numbers(
                    BATCH,
                    files.list_directory(spark, f"{self.folder}/{WRITER}={writer}"),
                )
                folders += [
                    get_batch_folder(self.folder, writer, batch_id)
                    for batch_id in batch_ids
                    if last_read_id < batch_id <= last_committed_id
                ]
        return replace(self, parts=folders).read(spark) if folders else None

    def defined(
        self,
        spark: SparkSession,
        table_format: str = "parquet",
        reference_df: DataFrame | None = None,
    ) -> TableSnapshot:
        """Return this snapshot with a definition, inferring one from the files if none was stored.

        Partition values are untyped, and type inference would turn '007' into 7. Each partition column
        therefore takes its type from ``reference_df``, falling back to string.
        """
        if self.definition is not None:
            return self
        scan_df = self._scan(spark, table_format)
        sample_dir = unquote("".join(scan_df.inputFiles()[:1])).rpartition("/")[0]
        base_partition_depth = files.qualify_path(spark, self.folder).count("=")
        partition_columns = [
            unquote(name)
            for name in re.findall(r"([^/=]*)=", sample_dir)[base_partition_depth:]
        ]
        reference_types = {
            ref_field.name.lower(): ref_field.dataType
            for ref_field in (() if reference_df is None else reference_df.schema)
        }
        partition_types = {
            name: reference_types.get(name.lower(), StringType())
            for name in partition_columns
            if name in scan_df.columns
        }
        schema = StructType(
            [
                StructField(
                    scan_field.name,
                    partition_types.get(scan_field.name, scan_field.dataType),
                )
                for scan_field in scan_df.schema
            ]
        )
        return replace(
            self,
            definition=DatasetDefinition(schema, table_format, list(partition_types)),
        )


def get_version_folder(path: str, number: int) -> str:
    return f"{path.rstrip('/')}/{STATE}={number}"


def get_batch_folder(
    version_folder: str, writer: str = BATCH_WRITER, number: int = 0
) -> str:
    """Return the folder of a batch within a table version, defaulting to the initial batch."""
    return f"{version_folder}/{WRITER}={writer}/{BATCH}={number}"


def _parse_partition_numbers(partition_column: str, names: Iterable[str]) -> list[int]:
    return sorted(
        int(name.partition("=")[2])
        for name in names
        if re.fullmatch(rf"{partition_column}=\d+", name)
    )


def parse_version_numbers(names: Iterable[str]) -> list[int]:
    """Return the version numbers in a directory listing in ascending order, including uncommitted versions."""
    return _parse_partition_numbers(STATE, names)


def filter_visible_names(names: Iterable[str]) -> list[str]:
    """Return the names that Spark's readers don't treat as hidden."""
    return [
        name
        for name in names
        if not name.startswith(".") and ("=" in name or not name.startswith("_"))
    ]


def get_last_committed_batches(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the highest batch ID for each name in a folder's commit markers."""
    last_batches: dict[str, int] = {}
    for marker in filter_visible_names(
        files.list_directory(spark, f"{folder}/{COMMIT_MARKER_FOLDER}")
    ):
        name, _, batch_id = marker.rpartition("=")
        last_batches[name] = max(int(batch_id), last_batches.get(name, 0))
    return last_batches


def load_snapshot(spark: SparkSession, folder: str) -> TableSnapshot | None:
    """Load the snapshot of a table version, or return None if the version is uncommitted."""
    if not files.exists(spark, f"{folder}/{DEFINITION_FILE}"):
        return None
    metadata = json.loads(files.read_text(spark, f"{folder}/{DEFINITION_FILE}"))
    appended_batches = get_last_committed_batches(spark, folder)
    committed_batches = {BATCH_WRITER: 0, **metadata.pop("streams"), **appended_batches}
    note = metadata.pop("note")
    lineage = {
        "state_id": metadata.pop("state_id", folder),
        "compacted_from": metadata.pop("compacted_from", None),
    }
    definition = DatasetDefinition.from_json(metadata)
    return TableSnapshot(
        StorageKind.STATES,
        folder,
        definition,
        committed_batches,
        note,
        has_appends=bool(appended_batches),
        **lineage,
    )


def resolve_current_snapshot(spark: SparkSession, path: str) -> TableSnapshot | None:
    """Return the current snapshot at a path, or None if no write to it has ever completed."""
    path = path.rstrip("/")
    names = files.list_directory(spark, path)
    versions = parse_version_numbers(names)
    for version in reversed(versions):
        if snapshot := load_snapshot(spark, get_version_folder(path, version)):
            return snapshot

    definition = None
    if DEFINITION_FILE in names:
        metadata = json.loads(files.read_text(spark, f"{path}/{DEFINITION_FILE}"))
        if "streams" in metadata:
            return load_snapshot(spark, path)
        definition = DatasetDefinition.from_json(metadata)
    data_paths = [
        f"{path}/{name}"
        for name in filter_visible_names(names)
        if not name.startswith(f"{STATE}=")
    ]
    if "_delta_log" in names:
        return TableSnapshot(StorageKind.DELTA, path)
    if not data_paths and definition is None:
        return (
            TableSnapshot(StorageKind.FILES, path)
            if files.is_file(spark, path)
            else None
        )
    if "_spark_metadata" in names:
        return TableSnapshot(StorageKind.SINK_LOG, path, definition)
    # An uncommitted first version must not be mistaken for a partition.
    scan_paths = data_paths if versions else ()
    if OWNER_FILE in names:
        return TableSnapshot(
            StorageKind.BATCHES,
            path,
            definition,
            get_last_committed_batches(spark, path),
            parts=scan_paths,
        )
    return TableSnapshot(StorageKind.FILES, path, definition, parts=scan_paths)


def _read_snapshot(
    spark: SparkSession,
    snapshot: TableSnapshot,
    schema: StructType | str | None,
    table_format: str,
) -> DataFrame:
    if schema is None:
        return snapshot.read(spark, table_format)
    target_schema = to_struct_type(schema)
    if snapshot.definition is None:
        return replace(
            snapshot, definition=DatasetDefinition(target_schema, table_format)
        ).read(spark)
    df = snapshot.read(spark)
    if df.schema.simpleString() == target_schema.simpleString():
        return df
    existing_columns = {name.lower() for name in df.columns}
    exprs = {
        name: column(name) if name.lower() in existing_columns else lit(None)
        for name in target_schema.names
    }
    return df.select(
        *[
            exprs[target_field.name]
            .cast(target_field.dataType)
            .alias(target_field.name)
            for target_field in target_schema.toNullable()
        ]
    )


def read_dataset(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Read the current rows at a path, matching the columns and column order of ``schema`` if given.

    Datasets written by this library store their format and schema, and never expose partial batches. Pass a
    schema for externally written partitioned datasets, or Spark will infer the partition column types.
    """
    return _read_snapshot(
        spark,
        resolve_current_snapshot(spark, path) or TableSnapshot(StorageKind.FILES, path),
        schema,
        table_format,
    )


def read_if_present(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    table_format: str = "parquet",
) -> DataFrame:
    """Like :func:`read_dataset`, but return an empty DataFrame if nothing was ever written to the path."""
    snapshot = resolve_current_snapshot(spark, path)
    return (
        create_local_df(spark, [], schema)
        if snapshot is None
        else _read_snapshot(spark, snapshot, schema, table_format)
    )


@dataclass(frozen=True)
class Increment:
    """The rows from an incremental read and the new read ``position``. ``is_whole`` indicates a full refresh."""

    rows: DataFrame
    position: ReadPosition
    is_whole: bool


def read_increment(
    spark: SparkSession, path: str, since: ReadPosition | None = None
) -> Increment | None:
    """Read the rows added to a lake table since a read position, or return None if there are none.

    Batches appended by any job or stream are read incrementally, and compaction is transparent to a reader
    that had consumed all the compacted rows. Otherwise the full table is returned: when no position is given,
    after a merge or overwrite, and always for plain file datasets, which don't track changes.
    """
    if (snapshot := resolve_current_snapshot(spark, path)) is None:
        raise FileNotFoundError(f"No table at {path}")
    if since is None or snapshot.kind is not StorageKind.STATES:
        return Increment(snapshot.read(spark), snapshot.position, is_whole=True)
    if since["state"] == snapshot.state_id:
        appended_df = snapshot.appended_since(spark, since["batches"])
    elif since == snapshot.compacted_from:
        appended_df = snapshot.appended_since(spark, {BATCH_WRITER: 0})
    else:
        return read_increment(spark, path)
    if appended_df is None:
        return None
    # In a latest-per-key table, appends also supersede existing rows, so a full refresh is required.
    return (
        read_increment(spark, path)
        if snapshot.definition.newest_per
        else Increment(appended_df, snapshot.position, is_whole=False)
    )
