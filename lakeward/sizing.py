"""Helpers based on the Spark optimizer's DataFrame size estimates. None of them triggers a job."""

from __future__ import annotations

from pyspark.sql import DataFrame


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the file size of a stored table, or a conservatively high estimate for a derived DataFrame."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_conf_bytes(df: DataFrame, key: str) -> int:
    value = df.sparkSession.conf.get(key)
    if value.startswith("-"):
        return -1
    return (
        df.sparkSession._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            value
        )
    )


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast join threshold."""
    return estimate_size_bytes(df) <= _get_conf_bytes(
        df, "spark.sql.autoBroadcastJoinThreshold"
    )
