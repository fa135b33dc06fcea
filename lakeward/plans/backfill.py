"""Backfill the daily partitions that fail validation, using an archive of the same records."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from lakeward.frames import create_local_df
from lakeward.functions.numbers import within
from lakeward.functions.text import parse_date
from lakeward.operators import checks
from lakeward.operators.skew import lookup_join
from lakeward.operators.tracking import create_run_log
from lakeward.schemas import (
    CATEGORIES,
    MAX_VALUE,
    MIN_VALUE,
    POSITION_COLUMNS,
    RECORD_COLUMNS,
    RECORD_TOPIC,
)
from lakeward.sinks.lake import (
    clustered,
    replace_partitions,
    table_exists,
    write_dataset,
)
from lakeward.sources.broker import filter_by_topic, parse_records
from lakeward.sources.lake import read_dataset
from lakeward.sources.tables import read_table
from lakeward.workspace import resolve_lake_dir, materialize, scratch_tables

logger = logging.getLogger(__name__)

MAX_INVALID_PERCENT = 10
FAILING_DAYS_SCHEMA = "day date, stored_rows bigint, stored_good bigint, archive_rows bigint, archive_good bigint, replaced boolean"


def is_valid_record() -> Column:
    return within(col("value"), MIN_VALUE, MAX_VALUE) & col("category").isin(
        *CATEGORIES
    )


def _with_day_and_source(
    records_df: DataFrame, source: str, *extra_cols: str
) -> DataFrame:
    return records_df.select(
        parse_date(col("ts")).alias("day"),
        lit(source).alias("source"),
        *RECORD_COLUMNS,
        *extra_cols,
    )


def backfill_failing_days(
    path: str,
    archive_df: DataFrame,
    is_valid: Column,
    tolerated_percent: float = MAX_INVALID_PERCENT,
) -> DataFrame:
    """Overwrite each failing ``day`` partition at ``path`` from the archive, if the archive has more valid rows for it.

    ``archive_df`` has the table's columns plus ``POSITION_COLUMNS``, on which it is deduplicated. Only its rows for
    failing days are shuffled, and only replaced days are written. Returns a report with ``FAILING_DAYS_SCHEMA``.
    """
    spark = archive_df.sparkSession
    suite = [checks.check_condition("good", is_valid, tolerated_percent)]

    def validate_by_day(df: DataFrame, prefix: str) -> DataFrame:
        valid_count = (col("evaluated") - col("unexpected")).alias(f"{prefix}_good")
        results_df = checks.validate(df.filter(isnotnull("day")), suite, ["day"])
        return results_df.select(
            "day", col("evaluated").alias(f"{prefix}_rows"), valid_count, "success"
        )

    with scratch_tables(spark) as write_scratch:
        failing_days_df = write_scratch(
            validate_by_day(read_dataset(spark, path), "stored")
            .filter(~col("success"))
            .drop("success")
        )
        if failing_days_df.isEmpty():
            return create_local_df(spark, [], FAILING_DAYS_SCHEMA)
        candidates_df = write_scratch(
            lookup_join(archive_df, failing_days_df, ["day"], "left_semi")
            .dropDuplicates(list(POSITION_COLUMNS))
            .drop(*POSITION_COLUMNS)
        )
        comparison_df = failing_days_df.join(
            validate_by_day(candidates_df, "archive").drop("success"), "day", "left"
        ).fillna(0)
        report_df = materialize(
            comparison_df.withColumn(
                "replaced", col("archive_good") > col("stored_good")
            )
        )
        replace_partitions(
            lookup_join(
                candidates_df, report_df.filter("replaced"), ["day"], "left_semi"
            ),
            path,
        )
        return report_df


def bad_day_backfill(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    tolerated_percent: float = MAX_INVALID_PERCENT,
    table_format: str = "parquet",
) -> DataFrame:
    """Backfill days of ``records_by_day`` with too many invalid records from the message archive; return the table.

    If the table does not exist, it is first loaded from the batch source. Each failing day is appended to
    ``backfill_report``, with its table and archive counts and whether it was replaced.
    """
    lake_root = resolve_lake_dir(spark, lake_dir)
    path = f"{lake_root}/records_by_day"
    messages_df = filter_by_topic(
        read_table(spark, data_dir, "broker_messages"), RECORD_TOPIC
    )
    archive_df = _with_day_and_source(
        parse_records(messages_df, *POSITION_COLUMNS), "archive", *POSITION_COLUMNS
    )
    with create_run_log(spark, lake_root, "bad_day_backfill") as run_log:
        if not table_exists(spark, path):
            batch_df = _with_day_and_source(
                read_table(spark, data_dir, "batch_records"), "batch"
            )
            write_dataset(
                clustered(batch_df, "day"),
                path,
                partition_by=["day"],
                table_format=table_format,
            )
        with run_log.stage("backfill"):
            report_df = backfill_failing_days(
                path, archive_df, is_valid_record(), tolerated_percent
            )
        write_dataset(
            report_df.withColumn("run_id", lit(run_log.run_id).cast("long")),
            f"{lake_root}/backfill_report",
            "append",
        )
        failing_count, replaced_count = report_df.agg(
            count("*"), count_if("replaced")
        ).first()
        logger.info(
            "%s days of %s failed validation, and %s of them were replaced",
            failing_count,
            path,
            replaced_count,
        )
        run_log.metric("failing_days", failing_count)
        run_log.metric("replaced_days", replaced_count)
    return read_dataset(spark, path)
