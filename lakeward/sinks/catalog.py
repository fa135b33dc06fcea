"""Publish lake data to the catalog, as a managed copy or as a view that tracks the current snapshot."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from lakeward import files
from lakeward.frames import quoted, sql_string_literal
from lakeward.sources.lake import TableSnapshot

# Each view registered for a table is recorded as an empty marker file in this directory.
VIEW_REGISTRY_FOLDER = "_names"


def generate_database_location(lake_dir: str, database: str) -> str:
    """Return a unique lake directory for a database that is not yet in the catalog.

    Without a metastore, table metadata is lost when the session ends, and Spark cannot create
    a managed table over the leftover files.
    """
    return f"{lake_dir}/catalog/{database}-{uuid.uuid4().hex[:8]}"


def ensure_database_and_qualify(
    spark: SparkSession, table: str, database: str, location: str | None
) -> str:
    """Return the qualified table name, creating the database if needed, at ``location`` or in the warehouse."""
    location_clause = f" LOCATION {sql_string_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}{location_clause}")
    return f"{quoted(database)}.{quoted(table)}"


def publish(
    df: DataFrame,
    table: str,
    database: str = "default",
    location: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Overwrite a managed table with ``df`` and return the table as read from the catalog.

    The database is created if needed, at ``location`` or in the warehouse. The table is a copy:
    later changes to the source dataset are visible only after publishing again.
    """
    qualified_name = ensure_database_and_qualify(
        df.sparkSession, table, database, location
    )
    df.write.format(table_format).mode("overwrite").saveAsTable(qualified_name)
    return df.sparkSession.table(qualified_name)


def create_external_table(
    spark: SparkSession, name: str, snapshot: TableSnapshot, clauses: str = ""
) -> None:
    """Create an external table over a snapshot's files. Partitions are discovered at read time."""
    columns_ddl = snapshot.file_schema().toDDL()
    provider = quoted(snapshot.definition.table_format)
    location_sql = sql_string_literal(files.qualify_path(spark, snapshot.folder))
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING {provider} {clauses} LOCATION {location_sql}"
    )


@contextmanager
def passing_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for a temporary external table. The table is dropped on exit, but its files are kept."""
    name = f"lakeward_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _get_table_comment(spark: SparkSession, name: str) -> str | None:
    return (
        spark.catalog.getTable(name).description
        if spark.catalog.tableExists(name)
        else None
    )


def _build_view_comment(spark: SparkSession, path: str) -> str:
    return f"The current rows of {files.qualify_path(spark, path)}"


def _point_view_to_snapshot(
    spark: SparkSession, view: str, path: str, snapshot: TableSnapshot
) -> None:
    """Point the view's backing table at a snapshot and redefine the view over that snapshot's committed batches."""
    backing_table = f"{view.removesuffix('`')}_lake_files`"
    comment_prefix = f"The files behind {view}: "
    expected_comment = f"{comment_prefix}{snapshot.definition.table_format}, {snapshot.file_schema().simpleString()}"
    existing_comment = _get_table_comment(spark, backing_table) or ""
    if existing_comment == expected_comment:
        spark.sql(
            f"ALTER TABLE {backing_table} SET LOCATION {sql_string_literal(files.qualify_path(spark, snapshot.folder))}"
        )
    else:
        if existing_comment.startswith(comment_prefix):
            spark.sql(f"DROP TABLE {backing_table}")
        create_external_table(
            spark,
            backing_table,
            snapshot,
            f"COMMENT {sql_string_literal(expected_comment)}",
        )
    view_comment = sql_string_literal(_build_view_comment(spark, path))
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} COMMENT {view_comment} AS {snapshot.current_rows_sql(backing_table)}"
    )


def register_view(
    spark: SparkSession,
    path: str,
    snapshot: TableSnapshot,
    name: str,
    database: str,
    location: str | None,
) -> str:
    """Create a view over a snapshot, record it in the table's view registry, and return its qualified name."""
    view = ensure_database_and_qualify(spark, name, database, location)
    files.mark(spark, f"{path}/{VIEW_REGISTRY_FOLDER}/{quote(view, safe='')}")
    _point_view_to_snapshot(spark, view, path, snapshot)
    return view


def list_registered_views(spark: SparkSession, path: str) -> list[str]:
    """Return a table's registered views, excluding any that were dropped or now refer to something else."""
    registered_views = [
        unquote(name)
        for name in files.list_directory(spark, f"{path}/{VIEW_REGISTRY_FOLDER}")
        if not name.startswith(".")
    ]
    return [
        view
        for view in registered_views
        if _get_table_comment(spark, view) == _build_view_comment(spark, path)
    ]


def repoint_views(
    spark: SparkSession, views: list[str], path: str, snapshot: TableSnapshot
) -> None:
    """Point a table's views at the given snapshot."""
    for view in views:
        _point_view_to_snapshot(spark, view, path, snapshot)
