"""Write lake datasets as Parquet or in a table format such as Delta."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    nullif,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lakeward import files
from lakeward.definitions import DatasetDefinition, conform_to_schema, evolve_schema
from lakeward.frames import column, create_local_df, quoted
from lakeward.operators.skew import lookup_join
from lakeward.sinks.buckets import write_files
from lakeward.sinks.catalog import ensure_database_and_qualify
from lakeward.sinks.snapshots import SnapshotTable
from lakeward.sources.lake import (
    DEFINITION_FILE,
    StorageKind,
    read_dataset,
    read_if_present,
    resolve_current_snapshot,
)

# Target decoded size per sort task. Row size is estimated as FIELD_BYTES per column plus string and binary lengths.
TASK_BYTES = 128 * 2**20
FIELD_BYTES = 16


def store_definition(
    spark: SparkSession, path: str, definition: DatasetDefinition
) -> None:
    """Write the dataset definition alongside the data files, unless one already exists."""
    if not files.exists(spark, f"{path}/{DEFINITION_FILE}"):
        files.create_text_file(
            spark, f"{path}/{DEFINITION_FILE}", json.dumps(definition.to_json())
        )


def write_dataset(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    table_format: str = "parquet",
) -> None:
    """Write a dataset in any save mode. An overwrite replaces every partition, regardless of session config.

    A new dataset is written as plain files plus a definition file. Appends use its format and partitioning and
    must conform to its schema, or :class:`SchemaMismatch` is raised before anything is written.

    Plain files are not transactional: a failed overwrite leaves them incomplete until the job is rerun, and a
    DataFrame must not overwrite its own source path. A lake table, created by :func:`store_table` or a stream,
    has neither limitation. It remains a lake table, and its definition is also enforced on overwrite.
    """
    spark, mode = df.sparkSession, mode.lower()
    definition = DatasetDefinition.of(df, table_format, partition_by=partition_by)
    snapshot = resolve_current_snapshot(spark, path)
    if table_format == "delta" or (
        mode not in ("append", "overwrite") and files.exists(spark, path)
    ):
        write_files(df, path, definition, mode)
    elif snapshot is None or snapshot.kind is StorageKind.FILES:
        if snapshot and mode == "append":
            definition = snapshot.defined(spark, table_format, df).definition
            definition.require_partitioning(partition_by)
            df = conform_to_schema(df, definition.schema)
        write_files(df, path, definition, mode)
        store_definition(spark, path, definition)
    else:
        table = SnapshotTable(spark, path, table_format=table_format)
        (table.append if mode == "append" else table.replace)(
            df, partition_by=partition_by
        )


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a write to ``path`` has ever completed."""
    return resolve_current_snapshot(spark, path) is not None


def store_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    table_format: str = "parquet",
    redefine: bool = False,
    bucket_by: Sequence[str] = (),
    buckets: int = 0,
    constraints: Mapping[str, str] | None = None,
) -> DataFrame:
    """Like :func:`store`, but atomic: readers see the previous snapshot until the new one is committed.

    Unless ``redefine`` is set, an existing table keeps its schema and partitioning and rejects incompatible
    rows. Merges on the ``bucket_by`` columns avoid shuffling the table; to limit skew, no key should have
    many more rows than a typical bucket. Delta neither supports nor needs bucketing.

    ``constraints`` maps names to SQL check conditions. They are stored with the table, and this or any later
    write is rejected entirely if a condition is false for any row.
    """
    if table_format == "delta":
        if constraints:
            raise ValueError("Give a Delta table its constraints with ALTER TABLE")
        df.write.save(
            path,
            "delta",
            "overwrite",
            list(partition_by) or None,
            overwriteSchema=redefine,
        )
        return read_dataset(df.sparkSession, path)
    table = SnapshotTable(df.sparkSession, path, table_format=table_format)
    layout = {"partition_by": partition_by, "bucket_by": bucket_by, "buckets": buckets}
    table.replace(df, redefine=redefine, constraints=dict(constraints or {}), **layout)
    return table.read()


def evolve_table(df: DataFrame, path: str) -> bool:
    """Evolve the table schema to accept ``df`` by adding columns and widening types; return whether it changed.

    The rows of ``df`` are not written, so it may be a streaming DataFrame. A schema change rewrites the table
    once, filling new columns with nulls. Writers that use the old schema continue to work.
    """
    table = SnapshotTable(df.sparkSession, path)
    return table.alter(
        lambda definition: replace(
            definition, schema=evolve_schema(df, definition.schema)
        ),
        like=df,
    )


def set_constraints(
    spark: SparkSession, path: str, constraints: Mapping[str, str]
) -> bool:
    """Replace a table's constraints and return whether they changed. The table is rewritten to validate its rows."""
    return SnapshotTable(spark, path).alter(
        lambda definition: replace(definition, constraints=dict(constraints))
    )


def store(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    table_format: str = "parquet",
) -> DataFrame:
    """Overwrite a dataset and read it back."""
    write_dataset(df, path, "overwrite", partition_by, table_format)
    return read_dataset(df.sparkSession, path)


def replace_partitions(df: DataFrame, path: str, table_format: str = "parquet") -> None:
    """Overwrite only the partitions present in ``df``, which must conform to the dataset and not be read from it.

    For plain files and Delta tables, the files of other partitions are untouched. A snapshot table gets
    a new snapshot, as with any other change.
    """
    spark = df.sparkSession
    if (snapshot := resolve_current_snapshot(spark, path)) is None:
        raise FileNotFoundError(f"No table at {path}")
    if snapshot.kind is StorageKind.DELTA:
        df.write.save(path, "delta", "overwrite", partitionOverwriteMode="dynamic")
        return
    definition = snapshot.defined(spark, table_format, df).definition
    conformed_df = conform_to_schema(df, definition.schema)
    partition_cols = list(definition.partition_by)
    if not partition_cols:
        raise ValueError(f"{path} has no partitions")
    if snapshot.kind is StorageKind.FILES:
        writer = clustered(conformed_df, *partition_cols).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.save(path, definition.table_format, "overwrite", partition_cols)
        return
    # Empty strings and nulls map to the same partition directory.
    partition_key = struct(
        *[
            nullif(column(name).cast("string"), lit("")).alias(name)
            for name in partition_cols
        ]
    )
    replaced_partitions_df = conformed_df.select(
        partition_key.alias("_folder")
    ).distinct()

    def overwrite_partitions(existing_df: DataFrame) -> DataFrame:
        unchanged_df = lookup_join(
            existing_df.withColumn("_folder", partition_key),
            replaced_partitions_df,
            ["_folder"],
            "left_anti",
        )
        return unchanged_df.drop("_folder").unionByName(conformed_df)

    SnapshotTable(spark, path, table_format=table_format).rewrite(
        overwrite_partitions, like=df
    )


def compact_table(spark: SparkSession, path: str) -> None:
    """Compact the small files left by many appended batches into a few full-sized files.

    Streams in this process can keep committing during compaction. A concurrent merge or overwrite makes it
    redundant, and it raises :class:`ConcurrentModificationError`. A bucketed table gets one file per bucket.
    """
    table = SnapshotTable(spark, path)
    partition_cols = table.partition_columns()
    is_bucketed = bool(table.content().definition.bucket_by)
    table.compact(lambda df: df if is_bucketed else clustered(df, *partition_cols))


def publish_table(
    spark: SparkSession,
    path: str,
    name: str,
    database: str = "default",
    location: str | None = None,
) -> str:
    """Create a view that tracks the table at ``path`` without copying data, and return the quoted view name.

    The database is created if needed, at ``location`` or in the warehouse.
    """
    snapshot = resolve_current_snapshot(spark, path)
    if snapshot is None or snapshot.kind is not StorageKind.DELTA:
        return SnapshotTable(spark, path).share(name, database, location)
    view = ensure_database_and_qualify(spark, name, database, location)
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM delta.{quoted(files.qualify_path(spark, path))}"
    )
    return view


def write_routed_datasets(
    df: DataFrame,
    base_path: str,
    route: Column,
    columns_by_dataset: Mapping[str, Sequence[str]],
) -> dict[str, DataFrame]:
    """Overwrite several datasets in a single pass over ``df`` and read each one back.

    ``route`` evaluates to the name of each row's target dataset, stored at ``<base_path>/dataset=<name>``.
    ``columns_by_dataset`` lists the columns to write to each dataset.
    """
    output_cols = []
    for name in df.columns:
        target_datasets = [
            dataset
            for dataset, columns in columns_by_dataset.items()
            if name in columns
        ]
        if target_datasets:
            output_cols.append(
                when(route.isin(target_datasets), column(name)).alias(name)
            )
    write_dataset(
        df.select(*output_cols, route.alias("dataset")),
        base_path,
        partition_by=["dataset"],
    )
    return {
        dataset: read_if_present(
            df.sparkSession,
            f"{base_path}/dataset={dataset}",
            df.select(*map(column, columns)).schema,
        )
        for dataset, columns in columns_by_dataset.items()
    }


def clustered(df: DataFrame, *names: str) -> DataFrame:
    """Rebalance rows by partition columns so that each partition is written as a few full-sized files.

    Unlike ``repartition``, the hint lets Spark split a large partition over many tasks.
    """
    return df.hint("rebalance", *map(column, names))


def _assign_tasks_to_folders(
    partition_sizes: Mapping[int, int], num_cores: int
) -> list[tuple[int, int, int]]:
    """Return (partition, first task, task count) tuples. Small partitions are bin-packed and never split."""
    task_capacity = min(TASK_BYTES, sum(partition_sizes.values()) / num_cores)
    assignments, total_tasks, free_bytes = [], 0, 0.0
    for partition_hash, size in sorted(
        partition_sizes.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        task_count = math.ceil(size / TASK_BYTES)
        if size > free_bytes:
            total_tasks = total_tasks + task_count
            free_bytes = task_capacity
        assignments.append((partition_hash, total_tasks - task_count, task_count))
        free_bytes -= size
    return assignments


def deduplicate_and_cluster(
    df: DataFrame, names: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Deduplicate rows, cluster them by partition columns and sort by ``key``, in tasks of about ``TASK_BYTES``.

    A first pass estimates each partition's decoded size, which row counts and file sizes do not predict.
    Large partitions are split across tasks by a hash of the key, so no single key should fill a task.
    A single sort then serves both deduplication and file ordering.
    """
    spark, sort_cols = df.sparkSession, [*names, *key]
    partition_hash = xxhash64(*map(column, names))
    byte_lengths = [
        zeroifnull(octet_length(column(name)))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    row_size = sum(byte_lengths, lit(FIELD_BYTES * len(df.columns)).cast("long"))
    partition_sizes = dict(
        df.groupBy(partition_hash.alias("_folder")).agg(F.sum(row_size)).collect()
    )
    assignments = _assign_tasks_to_folders(
        partition_sizes, spark.sparkContext.defaultParallelism
    )
    assignments_df = broadcast(
        create_local_df(spark, assignments, "_folder long, _first int, _count int")
    )
    task_id = (col("_first") + pmod(F.hash(*map(column, key)), "_count")).alias("_task")
    repartitioned_df = (
        df.join(assignments_df, partition_hash == col("_folder"), "left")
        .select(*map(column, df.columns), task_id)
        .repartitionById(
            max(
                (first_task + task_count for _, first_task, task_count in assignments),
                default=1,
            ),
            "_task",
        )
    )
    dedup_window = Window.partitionBy(
        *map(column, dict.fromkeys([*sort_cols, *repartitioned_df.columns]))
    ).orderBy("_task")
    deduplicated_df = repartitioned_df.withColumn(
        "_copy", row_number().over(dedup_window)
    ).filter(col("_copy") == 1)
    return deduplicated_df.drop("_task", "_copy").sortWithinPartitions(
        *map(column, sort_cols)
    )
