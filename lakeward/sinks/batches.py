"""Append-only Parquet datasets with idempotent batch writes and a batch number column."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from lakeward import files
from lakeward.definitions import DatasetDefinition, conform_to_schema
from lakeward.frames import to_struct_type, create_local_df
from lakeward.sinks.lake import clustered, store_definition
from lakeward.sources.lake import (
    COMMIT_MARKER_FOLDER,
    OWNER_FILE,
    StorageKind,
    get_last_committed_batches,
    read_dataset,
    resolve_current_snapshot,
)


class StreamOwnershipError(RuntimeError):
    """Raised when a dataset belongs to another stream, whose batch numbers would collide with this stream's."""


def get_current_stream_id(spark: SparkSession) -> str:
    """Return the current streaming query ID, which is stable across restarts, or an empty string outside a stream."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""


def drain_batch(batch_df: DataFrame) -> None:
    """Evaluate an already committed micro-batch with a no-op write, since streaming state and metrics depend on it."""
    batch_df.write.format("noop").mode("append").save()


class _BaseBatchedDataset:
    """Base class for batched datasets. The first stream to write owns the dataset; other streams are rejected."""

    def __init__(self, spark: SparkSession, path: str, number_column: str = "batch_id"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.number_column = number_column

    def last_complete(self) -> int | None:
        """Return the highest committed batch number, or None if no batch has been committed."""
        return get_last_committed_batches(self.spark, self.path).get(self.number_column)

    def _admit(
        self, df: DataFrame, number: int, partition_cols: Sequence[str]
    ) -> DataFrame | None:
        """Return the rows with their batch number, conformed to the dataset schema, or None if already committed."""
        numbered_df = df.withColumn(self.number_column, lit(number).cast("long"))
        owner_path = f"{self.path}/{OWNER_FILE}"
        stream_id = get_current_stream_id(self.spark)
        snapshot = resolve_current_snapshot(self.spark, self.path)
        if snapshot and snapshot.kind not in (StorageKind.FILES, StorageKind.BATCHES):
            raise StreamOwnershipError(
                f"{self.path} holds {snapshot.kind.value}, whose readers would not see this batch"
            )
        if not files.exists(self.spark, owner_path):
            if snapshot and snapshot.definition:
                raise StreamOwnershipError(
                    f"{self.path} holds {snapshot.kind.value}, which numbered batches would hide"
                )
            files.create_text_file(self.spark, owner_path, stream_id)
        elif files.read_text(self.spark, owner_path) != stream_id:
            raise StreamOwnershipError(
                f"{self.path} belongs to another stream; resume with its progress or use a new path"
            )
        if snapshot is None or snapshot.definition is None:
            store_definition(
                self.spark,
                self.path,
                DatasetDefinition.of(numbered_df, partition_by=partition_cols),
            )
            return numbered_df
        if number > snapshot.complete.get(self.number_column, -1):
            return conform_to_schema(numbered_df, snapshot.definition.schema)
        drain_batch(df)
        return None

    def _finish(self, number: int) -> None:
        files.mark(
            self.spark,
            f"{self.path}/{COMMIT_MARKER_FOLDER}/{self.number_column}={number}",
        )

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all committed batches, with the batch number as the last column."""
        read_schema = StructType([*to_struct_type(schema)]).add(
            self.number_column, "long"
        )
        if self.last_complete() is None:
            return create_local_df(self.spark, [], read_schema)
        return read_dataset(self.spark, self.path, read_schema)


class BatchedDataset(_BaseBatchedDataset):
    """Dataset that stores each batch as the partition ``<path>/<number_column>=<number>``.

    A plain append that fails during commit leaves partial output, which a retry then duplicates.
    Here uncommitted files are invisible to readers, and the retry overwrites the batch's partition.
    """

    def write(
        self, df: DataFrame, number: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a batch unless it is already committed."""
        if (
            batch_df := self._admit(df, number, [self.number_column, *partition_by])
        ) is not None:
            writer = batch_df.drop(self.number_column).write.option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(
                f"{self.path}/{self.number_column}={number}",
                "overwrite",
                list(partition_by),
            )
            self._finish(number)


class PartedBatches(_BaseBatchedDataset):
    """Like :class:`BatchedDataset`, but partitioned as ``<path>/part=<name>/batch_id=<number>``.

    Selected partitions, such as the days that a micro-batch touches, can be read without listing the others.
    """

    def write(self, df: DataFrame, number: int) -> None:
        """Write a batch whose ``part`` column holds path-safe values. A retry must contain the same partitions."""
        partition_cols = ["part", self.number_column]
        if (batch_df := self._admit(df, number, partition_cols)) is not None:
            writer = clustered(batch_df, "part").write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(self.path, "overwrite", partition_cols)
            self._finish(number)

    def read_before(
        self, number: int, partitions: Iterable[str], schema: StructType | str
    ) -> DataFrame:
        """Read the rows that batches before ``number`` wrote to the given partitions."""
        partition_dirs = [
            partition_dir
            for part in partitions
            if files.exists(self.spark, partition_dir := f"{self.path}/part={part}")
        ]
        if not partition_dirs:
            return create_local_df(self.spark, [], schema)
        read_schema = (
            StructType([*to_struct_type(schema)])
            .add("part", "string")
            .add(self.number_column, "long")
        )
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*partition_dirs)
        )
        return df.filter(col(self.number_column) < number).drop(
            "part", self.number_column
        )
