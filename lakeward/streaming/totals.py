"""Streaming aggregations, each maintaining its full result in a lake table.

Rows are grouped by time window, so state grows with the time span covered rather than with message volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    when,
    window,
)

from lakeward.functions.numbers import within
from lakeward.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    epoch_period_index,
    utc_day,
    utc_hour,
    whole_seconds_between,
)
from lakeward.operators.alerts import breaches
from lakeward.operators.skew import get_latest_per_key
from lakeward.schemas import MAX_VALUE, MIN_VALUE, RECORD_TOPIC
from lakeward.sinks.batches import PartedBatches
from lakeward.sources.broker import with_payload
from lakeward.sources.configured import SourceConfig, open_topic
from lakeward.sources.tables import read_table, stream_table
from lakeward.streaming.progress import create_job_log
from lakeward.streaming.sinks import write_foreach_batch, refresh_aggregate_table, run
from lakeward.workspace import resolve_lake_dir

PERIOD_HOURS = 6
MAX_BAD_MESSAGE_PERCENT = 10
GAP_THRESHOLD_SECONDS = 1800


def _refresh_totals(
    totals: DataFrame,
    data_dir: str,
    lake_dir: str | None,
    table_name: str,
    keep_running: bool,
    transform_batch=lambda df: df,
) -> DataFrame:
    lake_root = resolve_lake_dir(totals.sparkSession, lake_dir)
    log = create_job_log(
        totals.sparkSession, lake_root, data_dir, table_name, keep_running
    )
    return refresh_aggregate_table(
        totals,
        f"{lake_root}/{table_name}",
        f"{lake_root}/progress/{table_name}",
        transform_batch,
        keep_running,
        log,
    )


def stream_hourly_totals(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    source: SourceConfig | str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Aggregate record counts and value statistics by broker arrival hour and category."""
    messages_df = open_topic(spark, data_dir, RECORD_TOPIC, source)
    totals_df = (
        with_payload(messages_df, "value double, category string, is_active boolean")
        .filter(isnotnull("payload"))
        .groupBy(
            utc_hour(col("msg_ts")).alias("hour_start"),
            col("payload.category").alias("category"),
        )
        .agg(
            count("*").alias("records"),
            count_if("payload.is_active").alias("active_records"),
            avg("payload.value").alias("mean_value"),
            F.max("payload.value").alias("max_value"),
        )
    )
    return _refresh_totals(totals_df, data_dir, lake_dir, "hourly_totals", keep_running)


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    source: SourceConfig | str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Count invalid messages in six-hour windows that slide hourly, and alert when they exceed 10%.

    Messages are pre-aggregated by hour, and only the hourly counts are rolled up into the sliding windows.
    """
    value = col("payload.value")
    error_conditions = {
        "unparsed": isnull("payload"),
        "no_value": isnotnull("payload") & value.isNull(),
        "out_of_range": value.isNotNull() & ~within(value, MIN_VALUE, MAX_VALUE),
    }
    hourly_counts_df = (
        with_payload(open_topic(spark, data_dir, RECORD_TOPIC, source), "value double")
        .groupBy(utc_hour(col("msg_ts")).alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            *[
                count_if(condition).alias(name)
                for name, condition in error_conditions.items()
            ],
        )
    )

    def aggregate_sliding_windows(counts_df: DataFrame) -> DataFrame:
        window_start = window("hour_start", f"{PERIOD_HOURS} hours", "1 hour")["start"]
        invalid_count = sum(col(name) for name in error_conditions)
        return (
            counts_df.withColumn("period_start", window_start)
            .groupBy("period_start")
            .agg(*[F.sum(name).alias(name) for name in ("messages", *error_conditions)])
            .withColumn(
                "alert", invalid_count * 100 > col("messages") * MAX_BAD_MESSAGE_PERCENT
            )
        )

    return _refresh_totals(
        hourly_counts_df,
        data_dir,
        lake_dir,
        "stream_quality",
        keep_running,
        aggregate_sliding_windows,
    )


def stream_threshold_alerts(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Check streamed metrics against thresholds, maintaining one alert per job, metric, direction and day.

    Each micro-batch writes only the alerts it updated, partitioned by day; the latest version of each is returned.
    """
    worst_value = when(col("direction") == "above", F.max("value")).otherwise(
        F.min("value")
    )
    alerts_df = (
        breaches(
            stream_table(spark, data_dir, "run_metrics"),
            read_table(spark, data_dir, "metric_thresholds"),
        )
        .groupBy(
            "job_name", "metric", "direction", utc_day(col("logged_at")).alias("day")
        )
        .agg(
            count("*").alias("breaches"),
            F.min("logged_at").alias("first_at"),
            worst_value.alias("worst_value"),
        )
    )
    lake_root = resolve_lake_dir(spark, lake_dir)
    alert_versions = PartedBatches(spark, f"{lake_root}/daily_alerts")

    def write_updated_alerts(batch_df: DataFrame, batch_id: int) -> None:
        alert_versions.write(
            batch_df.withColumn("part", col("day").cast("string")), batch_id
        )

    log = create_job_log(
        spark, lake_root, data_dir, "stream_threshold_alerts", keep_running
    )
    run(
        write_foreach_batch(
            alerts_df,
            f"{lake_root}/progress/daily_alerts",
            write_updated_alerts,
            "update",
        ),
        keep_running,
        log,
    )
    latest_df = get_latest_per_key(
        alert_versions.read(alerts_df.schema),
        ["job_name", "metric", "direction", "day"],
        ["batch_id"],
    )
    return latest_df.drop("batch_id")


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    source: SourceConfig | str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Detect gaps of more than 30 minutes between messages in each topic partition.

    Such a gap cannot fit within a 30-minute bucket, so the state only needs each bucket's first and last
    message timestamps. A late message can still split or close a gap.
    """
    partition_cols = ("topic", "partition_no")
    bucket_bounds_df = (
        open_topic(spark, data_dir, None, source)
        .groupBy(
            *partition_cols,
            epoch_period_index(col("msg_ts"), GAP_THRESHOLD_SECONDS).alias("half_hour"),
        )
        .agg(F.min("msg_ts").alias("first_at"), F.max("msg_ts").alias("last_at"))
    )

    def find_gaps(buckets_df: DataFrame) -> DataFrame:
        gap_start = col("silent_from")
        gap_end = col("silent_until")
        previous_end = lag("last_at").over(
            Window.partitionBy(*partition_cols).orderBy("half_hour")
        )
        return (
            buckets_df.select(
                *partition_cols,
                previous_end.alias("silent_from"),
                col("first_at").alias("silent_until"),
            )
            .filter(
                micros_between(gap_start, gap_end)
                > GAP_THRESHOLD_SECONDS * MICROS_PER_SECOND
            )
            .withColumn("silent_seconds", whole_seconds_between(gap_start, gap_end))
        )

    return _refresh_totals(
        bucket_bounds_df, data_dir, lake_dir, "silences", keep_running, find_gaps
    )
