"""Read job input tables from ``<data_dir>/<name>.parquet``, which may be a file, a folder or a lake table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lakeward import files
from lakeward.frames import to_struct_type
from lakeward.schemas import TABLE_SCHEMAS
from lakeward.sources.lake import read_dataset

# Floor for the batch size limit, since an autoscaling cluster has few cores when a stream starts.
MIN_BATCH_SIZE_GB = 64


def get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, falling back to the schema of its files."""
    return read_dataset(spark, get_table_path(data_dir, name), TABLE_SCHEMAS.get(name))


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream Parquet files, reading each once as it arrives.

    A backlog is processed in micro-batches of one gigabyte per core, unless the options set another
    limit. This bounds how much data a job caches and how much it reprocesses after a failure.
    """
    struct_type, options = to_struct_type(schema), dict(options or {})
    if not {name.lower() for name in options} & {
        "maxbytespertrigger",
        "maxfilespertrigger",
    }:
        options["maxBytesPerTrigger"] = str(
            max(spark.sparkContext.defaultParallelism, MIN_BATCH_SIZE_GB) * 2**30
        )
    reader = spark.readStream.schema(struct_type).options(**options)
    if not files.is_file(spark, path):
        return reader.parquet(path).select(*struct_type.names)
    # The file source only accepts directories and globs, so match a single file with a glob.
    folder, separator, file_name = path.rpartition("/")
    return reader.parquet(f"{folder}{separator}{{{file_name}}}")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the files of a table that has a declared schema."""
    return stream_files(spark, get_table_path(data_dir, name), TABLE_SCHEMAS[name])
