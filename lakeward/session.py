"""SparkSession builder with recommended defaults. The jobs also work with any other session."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# JSON objects may contain duplicate keys. Spark reads this setting only when a DataFrame is evaluated.
ALLOW_DUPLICATE_JSON_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

DEFAULT_SPARK_CONF = {
    ALLOW_DUPLICATE_JSON_KEYS_CONF: "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing a call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

DELTA_LAKE_CONF = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}

_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_lock = threading.Lock()


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    delta: bool = False,
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("lakeward")
    if master:
        builder = builder.master(master)
    conf = {
        **DEFAULT_SPARK_CONF,
        **(DELTA_LAKE_CONF if delta else {}),
        **(settings or {}),
    }
    return builder.config(map=conf).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` for config keys that are not already set on the session.

    Keys are reference-counted, so contexts may overlap across threads; the last one to exit unsets the key.
    """
    with _conf_lock:
        applied_keys = [
            key
            for key in settings
            if _conf_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, settings[key])
            _conf_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _conf_lock:
            for key in applied_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)
