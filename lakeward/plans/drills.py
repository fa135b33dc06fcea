"""Smoke tests to run against a new storage location before using it for loads.

Object stores and their committers differ in how they overwrite, append and recover.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from lakeward.definitions import SchemaMismatch
from lakeward.frames import create_local_df, union_all
from lakeward.operators.protection import protect_columns
from lakeward.operators.tracking import SUCCESS_METRIC, create_run_log
from lakeward.plans.load import (
    RECORD_PROTECTION,
    LoadSettings,
    load_batch,
    run_load,
    count_stored_rows,
)
from lakeward.sinks.catalog import generate_database_location
from lakeward.sinks.lake import (
    clustered,
    publish_table,
    store,
    store_table,
    table_exists,
    write_dataset,
)
from lakeward.sinks.snapshots import SnapshotTable
from lakeward.sources.configured import UnsupportedSourceError
from lakeward.sources.lake import read_dataset
from lakeward.sources.tables import read_table
from lakeward.workspace import resolve_lake_dir, materialize

logger = logging.getLogger(__name__)

# The save mode and row filter for each step.
SAVE_MODE_STEPS = (
    ("ignore", "is_active"),
    ("append", "true"),
    ("ignore", "NOT is_active"),
    ("error", "NOT is_active"),
    ("overwrite", "NOT is_active"),
    ("append", "is_active IS NULL"),
)


def failed_run_recovery(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Fail a load midway with an unsupported stream source, then recover by rerunning it with valid settings."""
    settings = LoadSettings.for_tables(data_dir, resolve_lake_dir(spark, lake_dir))
    invalid_settings = replace(
        settings, stream_source={**settings.stream_source, "type": "queue"}
    )
    results = []
    for attempt, attempt_settings in enumerate((invalid_settings, settings), start=1):
        run_log = create_run_log(spark, settings.lake_dir, "lake_load")
        error_message = None
        try:
            run_load(spark, attempt_settings, run_log)
        except UnsupportedSourceError as error:
            error_message = str(error)
        row_counts = dict(
            count_stored_rows(spark, settings).select("dataset", "row_count").collect()
        )
        results.append(
            (
                attempt,
                int(run_log.stored_metric(SUCCESS_METRIC)),
                row_counts["batch_data"],
                row_counts["stream_data"],
                error_message,
            )
        )
    return create_local_df(
        spark,
        results,
        "attempt int, success int, batch_rows bigint, stream_rows bigint, error string",
    )


def run_reload_drill(
    spark: SparkSession, load_settings: Sequence[LoadSettings]
) -> DataFrame:
    """Run batch loads sequentially, continuing after failures, and report the table's state after each."""
    results = []
    for attempt, settings in enumerate(load_settings, start=1):
        run_log = create_run_log(spark, settings.lake_dir, "protected_batch_load")
        table_stats = (0, 0, None)
        with suppress(PySparkException, Py4JJavaError), run_log:
            load_batch(spark, settings, run_log)
        if table_exists(spark, settings.batch_path):
            table_df = read_dataset(
                spark, settings.batch_path, table_format=settings.table_format
            )
            table_stats = table_df.agg(
                count("*"), count_distinct("id"), F.min("id")
            ).first()
        results.append(
            (attempt, int(run_log.stored_metric(SUCCESS_METRIC)), *table_stats)
        )
    schema = "attempt int, success int, row_count bigint, distinct_ids bigint, least_id string"
    return create_local_df(spark, results, schema)


def lake_save_modes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write a partitioned table in each save mode, counting its rows after every write."""
    path = f"{resolve_lake_dir(spark, lake_dir)}/records_by_state"
    records_df = read_table(spark, data_dir, "batch_records")
    is_active = col("is_active")
    results = []
    for step_no, (mode, predicate) in enumerate(SAVE_MODE_STEPS, start=1):
        rejected = False
        try:
            write_dataset(
                records_df.filter(predicate), path, mode, partition_by=["is_active"]
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            rejected = True
        table_df = read_dataset(spark, path, records_df.schema)
        counts = table_df.agg(
            count_if(is_active), count_if(~is_active), count_if(is_active.isNull())
        ).first()
        results.append((step_no, mode, rejected, *counts))
    return create_local_df(
        spark,
        results,
        "step_no int, save_mode string, refused boolean, active_rows bigint, inactive_rows bigint, unknown_rows bigint",
    )


def partitioned_write(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write ``people`` twice, partitioned by ``branch`` and ``is_active``, and return the resulting table.

    Edge-case partition values must round-trip unchanged; only an empty string becomes null.
    """
    path = f"{resolve_lake_dir(spark, lake_dir)}/people_by_branch"
    partition_cols = ("branch", "is_active")
    people_df = clustered(read_table(spark, data_dir, "people"), *partition_cols)
    write_dataset(people_df, path, partition_by=partition_cols)
    return store(people_df, path, partition_cols).select(
        "person_id", "full_name", "salary", *partition_cols
    )


def run_write_drill(
    spark: SparkSession,
    path: str,
    writers: Sequence[Callable[[str], object]],
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run each writer against the same path in order, and ``summarize`` the table after each write.

    Each summary includes the write's ``step_no`` and whether it was ``refused`` for a schema mismatch.
    """
    summaries = []
    for step_no, write in enumerate(writers, start=1):
        rejected = False
        try:
            write(path)
        except SchemaMismatch as error:
            logger.info("Write %s to %s was refused: %s", step_no, path, error)
            rejected = True
        step_cols = lit(step_no).alias("step_no"), lit(rejected).alias("refused")
        summaries.append(summarize(read_dataset(spark, path)).select(*step_cols, "*"))
    return union_all(summaries)


def open_lake_table(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    database: str = "serving",
) -> DataFrame:
    """Publish a table, reload it with protected columns and expire its plaintext snapshots.

    Reports what external readers see at each stage, using plain SQL in a new session. The final
    stage reads all remaining data files directly.
    """
    lake_root = resolve_lake_dir(spark, lake_dir)
    records_df = read_table(spark, data_dir, "batch_records")
    path = f"{lake_root}/batch_data"

    def summarize(stage: str, df: DataFrame) -> DataFrame:
        counts = count("*").alias("row_count"), count_distinct("id").alias(
            "distinct_ids"
        )
        summary_df = df.groupBy("category").agg(*counts, F.min("id").alias("least_id"))
        return summary_df.select(lit(stage).alias("stage"), "*")

    def summarize_catalog_table(stage: str) -> DataFrame:
        return materialize(
            summarize(stage, spark.newSession().sql(f"SELECT * FROM {table_name}"))
        )

    store_table(records_df.filter("is_active"), path)
    table_name = publish_table(
        spark,
        path,
        "batch_data",
        database,
        generate_database_location(lake_root, database),
    )
    summaries = [summarize_catalog_table("loaded")]
    write_dataset(protect_columns(records_df, RECORD_PROTECTION), path)
    summaries.append(summarize_catalog_table("reloaded"))
    SnapshotTable(spark, path).expire()
    summaries.append(summarize_catalog_table("expired"))
    remaining_files_df = spark.read.schema(records_df.schema).parquet(
        path, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    return union_all([summarize("files", remaining_files_df), *summaries])
