"""Alerts and reports built from the metrics logged in ``run_metrics``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, some, when

from lakeward.functions.numbers import is_finite
from lakeward.functions.times import utc_midnight, utc_week_start
from lakeward.operators.alerts import (
    breaches,
    find_breach_episodes,
    flag_threshold_breaches,
)
from lakeward.operators.ordering import compute_exact_quantiles
from lakeward.operators.tracking import STORE_STAGE, SUCCESS_METRIC
from lakeward.sinks.lake import store
from lakeward.sources.tables import read_table
from lakeward.workspace import resolve_lake_dir, materialize

STORE_DURATION_METRIC = f"{STORE_STAGE}_duration"
HISTORY_CUTOFF_DATE = "2025-03-25"
MIN_HISTORY_ROWS = 10
# Tukey's outer fences, which flag extreme outliers.
IQR_MULTIPLIER = 3


def max_metric_value(metric: str) -> Column:
    """Return an aggregate expression for the metric's maximum finite, non-negative value."""
    value = col("value")
    return F.max(
        when((col("metric") == metric) & is_finite(value) & (value >= 0), value)
    )


def run_failed() -> Column:
    """Return an aggregate expression for whether a run logged a failure (null if it logged no outcome)."""
    return some(
        when(
            (col("metric") == SUCCESS_METRIC) & col("value").isin(0, 1),
            col("value") == 0,
        )
    )


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each logged value outside its metric's configured thresholds."""
    metrics_df = read_table(spark, data_dir, "run_metrics").drop("job_name")
    return breaches(metrics_df, read_table(spark, data_dir, "metric_thresholds"))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive threshold breaches per job and metric into episodes with start and end times."""
    return find_breach_episodes(
        read_table(spark, data_dir, "run_metrics"),
        read_table(spark, data_dir, "metric_thresholds"),
    )


def run_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run outcomes and store stage durations per job and week."""
    runs_df = materialize(
        read_table(spark, data_dir, "run_metrics")
        .groupBy("job_name", "run_id")
        .agg(
            utc_week_start(F.min("logged_at")).alias("week_start"),
            run_failed().alias("failed"),
            max_metric_value(STORE_DURATION_METRIC).alias("seconds"),
        )
    )
    group_keys = ["job_name", "week_start"]
    is_failed = col("failed")
    outcomes_df = runs_df.groupBy(*group_keys).agg(
        count("*").alias("runs"),
        count_if(~is_failed).alias("succeeded"),
        count_if(is_failed).alias("failed"),
        count_if(is_failed.isNull()).alias("unfinished"),
        F.max("seconds").alias("max_seconds"),
    )
    medians_df = compute_exact_quantiles(
        runs_df, group_keys, "seconds", {"median_seconds": 0.5}
    )
    return outcomes_df.join(medians_df, group_keys, "left").select(
        *group_keys,
        "runs",
        "succeeded",
        "failed",
        "unfinished",
        "median_seconds",
        "max_seconds",
    )


def learned_alert_bounds(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    history_until: str = HISTORY_CUTOFF_DATE,
) -> DataFrame:
    """Compute and store IQR-based thresholds per job and metric, then count breaches from the cutoff date on."""
    series_keys = ["job_name", "metric"]
    metrics_df = (
        read_table(spark, data_dir, "run_metrics")
        .filter(is_finite(col("value")))
        .distinct()
    )
    is_history = col("logged_at") < utc_midnight(history_until)
    iqr_margin = (col("q3") - col("q1")) * IQR_MULTIPLIER
    thresholds_df = store(
        compute_exact_quantiles(
            metrics_df.filter(is_history),
            series_keys,
            "value",
            {"q1": 0.25, "q3": 0.75},
        )
        .filter(col("value_count") >= MIN_HISTORY_ROWS)
        .select(
            *series_keys,
            col("value_count").alias("history_rows"),
            (col("q1") - iqr_margin).alias("min_value"),
            (col("q3") + iqr_margin).alias("max_value"),
        ),
        f"{resolve_lake_dir(spark, lake_dir)}/learned_thresholds",
    )
    breach_counts_df = (
        flag_threshold_breaches(
            metrics_df.filter(~is_history), thresholds_df, series_keys, "inner"
        )
        .groupBy(*series_keys)
        .agg(count("*").alias("later_rows"), count("direction").alias("later_alerts"))
    )
    return thresholds_df.join(breach_counts_df, series_keys, "left").fillna(
        0, ["later_rows", "later_alerts"]
    )
