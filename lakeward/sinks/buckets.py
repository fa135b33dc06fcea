"""Partitioned and bucketed file I/O. Spark needs a catalog entry for bucketing, so a temporary table is used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeward import files
from lakeward.constraints import enforce_constraints, naming_breaches
from lakeward.definitions import DatasetDefinition
from lakeward.frames import column, quoted
from lakeward.sinks.catalog import create_external_table, passing_name
from lakeward.sources.lake import TableSnapshot


def write_files(
    df: DataFrame,
    folder: str,
    definition: DatasetDefinition,
    mode: str = "overwrite",
    in_buckets: bool = False,
) -> None:
    """Write ``df`` per ``definition``. Set ``in_buckets`` to skip the shuffle if each task already holds one bucket."""
    spark = df.sparkSession
    bucket_cols = definition.bucket_by
    df = enforce_constraints(df, definition)
    if bucket_cols and not in_buckets:
        df = df.repartition(definition.buckets, *map(column, bucket_cols))
    writer = (
        df.write.format(definition.table_format)
        .mode(mode)
        .option("partitionOverwriteMode", "static")
    )
    if definition.partition_by:
        writer = writer.partitionBy(*definition.partition_by)
    if not bucket_cols:
        with naming_breaches(definition):
            writer.save(folder)
        return
    with naming_breaches(definition), passing_name(spark) as temp_table:
        writer.bucketBy(definition.buckets, *bucket_cols).sortBy(
            *bucket_cols
        ).saveAsTable(temp_table, path=files.qualify_path(spark, folder))


def read_bucketed_table(spark: SparkSession, snapshot: TableSnapshot) -> DataFrame:
    """Read a bucketed table so that joins and aggregations on its bucket columns avoid a shuffle."""
    bucket_cols_sql = ", ".join(map(quoted, snapshot.definition.bucket_by))
    with passing_name(spark) as temp_table:
        clauses = f"CLUSTERED BY ({bucket_cols_sql}) SORTED BY ({bucket_cols_sql}) INTO {snapshot.definition.buckets} BUCKETS"
        create_external_table(spark, temp_table, snapshot, clauses)
        return snapshot.current_rows(spark.table(temp_table))
