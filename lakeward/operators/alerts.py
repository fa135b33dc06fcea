"""Threshold-based alerting on metrics. Thresholds have ``metric``, ``min_value`` and ``max_value`` columns.

Bounds are inclusive, and a null or NaN bound means no limit. Null and NaN values never trigger an alert.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, when

from lakeward.frames import create_local_df
from lakeward.functions.numbers import nan_to_null
from lakeward.operators.ordering import with_running_total
from lakeward.operators.skew import join_settings
from lakeward.schemas import TABLE_SCHEMAS

# Maps each metric name to its "min" bound, "max" bound or both.
ThresholdConfig = Mapping[str, Mapping[str, float | None]]


def build_thresholds_df(spark: SparkSession, config: ThresholdConfig) -> DataFrame:
    """Build a thresholds DataFrame from the configured bounds."""
    rows = []
    for metric, limits in config.items():
        if not limits.keys() <= {"min", "max"}:
            raise ValueError(
                f"The bounds of {metric} can be 'min' and 'max', not {list(limits)}"
            )
        rows.append((metric, limits.get("min"), limits.get("max")))
    return create_local_df(spark, rows, TABLE_SCHEMAS["metric_thresholds"])


def direction(value: Column, min_value: Column, max_value: Column) -> Column:
    """Return 'above' or 'below' for an out-of-bounds value, otherwise null. 'above' takes precedence."""
    value = nan_to_null(value)
    return when(value > nan_to_null(max_value), "above").when(
        value < nan_to_null(min_value), "below"
    )


def flag_threshold_breaches(
    metrics: DataFrame,
    thresholds: DataFrame,
    join_keys: Sequence[str] = ("metric",),
    how: str = "left",
) -> DataFrame:
    """Add the breach ``direction`` and the breached ``bound``, both null for rows with no breach.

    ``metrics`` may be a streaming DataFrame. ``how="inner"`` drops metrics that have no threshold.
    """
    joined_df = join_settings(
        metrics, thresholds.select(*join_keys, "min_value", "max_value"), join_keys, how
    )
    flagged_df = joined_df.withColumn(
        "direction", direction(col("value"), col("min_value"), col("max_value"))
    )
    bound = when(col("direction") == "above", col("max_value")).when(
        col("direction") == "below", col("min_value")
    )
    return flagged_df.select(*metrics.columns, "direction", bound.alias("bound"))


def breaches(
    metrics: DataFrame, thresholds: DataFrame, join_keys: Sequence[str] = ("metric",)
) -> DataFrame:
    """Return the rows that breach a threshold, with ``direction``, ``bound`` and a human-readable ``message``."""
    breached_df = flag_threshold_breaches(
        metrics, thresholds, join_keys, "inner"
    ).filter(col("direction").isNotNull())
    format_args = (col("metric"), col("value"), col("bound"))
    message = when(
        col("direction") == "above",
        format_string("%s above maximum threshold (%s > %s)", *format_args),
    ).otherwise(format_string("%s below minimum threshold (%s < %s)", *format_args))
    return breached_df.withColumn("message", message)


def find_breach_episodes(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Group consecutive breaching samples into episodes per job and metric, with the resolution time if any.

    Rows with the same ``logged_at`` form one sample, which breaches if any of its values does.
    """
    series_keys = ["job_name", "metric"]
    valid_df = metrics.filter(nan_to_null(col("value")).isNotNull())
    samples_df = (
        flag_threshold_breaches(valid_df, thresholds, how="inner")
        .groupBy(*series_keys, "logged_at")
        .agg(F.min(col("direction").isNull().cast("int")).alias("passes"))
    )
    # Gaps and islands: an episode's samples and the one that resolves it share the same count of prior passes.
    running_total_df = with_running_total(
        samples_df, series_keys, ["logged_at"], "passes"
    )
    breach_time = when(col("passes") == 0, col("logged_at"))
    return (
        running_total_df.groupBy(*series_keys, "total_before")
        .agg(
            F.min(breach_time).alias("started_at"),
            F.max(breach_time).alias("last_breach_at"),
            count(breach_time).alias("samples"),
            F.min(when(col("passes") == 1, col("logged_at"))).alias("resolved_at"),
        )
        .filter(col("samples") > 0)
        .drop("total_before")
    )
