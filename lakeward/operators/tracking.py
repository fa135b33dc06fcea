"""Run tracking: stores metrics, lineage, check results and alerts in tables that jobs can query."""

from __future__ import annotations

import json
import logging
import secrets
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakeward.frames import run_concurrently, create_local_df
from lakeward.operators import checks
from lakeward.operators.alerts import breaches
from lakeward.schemas import LINEAGE_LOG_SCHEMA, RUN_METRICS_SCHEMA
from lakeward.sinks.lake import write_dataset
from lakeward.sources.lake import read_if_present
from lakeward.sources.tables import get_table_path

logger = logging.getLogger(__name__)

# Stage and metric names of a batch load, as used in logs and thresholds.
INGEST_STAGE = "batch_ingestion"
STORE_STAGE = "store_delta"
ROW_COUNT_METRIC = "row_count"
SUCCESS_PERCENT_METRIC = "success_percent"
SUCCESS_METRIC = "success"

LOG_TABLE_SCHEMAS = {
    "run_metrics": RUN_METRICS_SCHEMA,
    "lineage_log": LINEAGE_LOG_SCHEMA,
    "check_results": f"run_id bigint, logged_at timestamp, dataset string, {checks.RESULT_SCHEMA}",
    "alerts": f"{RUN_METRICS_SCHEMA}, direction string, bound double, message string",
}


class RunLog:
    """Appends to the ``LOG_TABLE_SCHEMAS`` tables in ``folder``, using one partition per run.

    As a context manager, it records ``success`` as 1, or as 0 before propagating an exception, and
    flushes all buffered records on exit. Metrics that breach the ``thresholds`` are also stored as
    alerts and logged as warnings. Log records never contain cell values.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        job_name: str,
        thresholds: DataFrame | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.job_name = job_name
        self.thresholds = thresholds
        self.run_id = secrets.randbits(62)
        self._entries_made = 0
        self._last_time = datetime.now(UTC)
        self._pending: dict[str, list[tuple]] = {
            table: [] for table in LOG_TABLE_SCHEMAS
        }

    def __enter__(self) -> RunLog:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is not None:
            logger.error("Run %s of %s failed: %s", self.run_id, self.job_name, error)
        self.metric(SUCCESS_METRIC, int(error is None))
        self.flush()

    def _now(self) -> datetime:
        self._last_time = max(self._last_time, datetime.now(UTC))
        return self._last_time

    def metric(self, name: str, value: float | None) -> None:
        """Record a named metric with the current timestamp."""
        metric_value = None if value is None else float(value)
        self._pending["run_metrics"].append(
            (self.run_id, self.job_name, name, metric_value, self._now())
        )

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Record the block's duration in seconds as ``<name>_duration``, unless it raises.

        Spark evaluates lazily, so a block that triggers no action measures only planning time.
        """
        start_time = time.perf_counter()
        yield
        self.metric(f"{name}_duration", time.perf_counter() - start_time)

    def lineage(
        self,
        df: DataFrame,
        operation: str,
        metadata: Mapping[str, object] | None = None,
        row_count: int | None = None,
    ) -> None:
        """Record the columns and row count of an operation's result.

        If ``row_count`` is omitted, the DataFrame is counted, which costs an extra scan for most sources.
        A DataFrame that is being written anyway can be counted during the write with ``observe``.
        """
        num_rows = df.count() if row_count is None else row_count
        details = {
            name: value if isinstance(value, str) else json.dumps(value, default=str)
            for name, value in (metadata or {}).items()
        }
        self._entries_made += 1
        entry_id = self.run_id + self._entries_made
        self._pending["lineage_log"].append(
            (
                entry_id,
                self.run_id,
                self._now(),
                operation,
                df.columns,
                num_rows,
                details,
            )
        )

    def quality(
        self, df: DataFrame, suite: Sequence[checks.Check], dataset: str
    ) -> None:
        """Validate a DataFrame in one scan, recording each check result and the percentage of checks passed."""
        results = checks.validate(df, suite).collect()
        self._pending["check_results"] += [
            (self.run_id, self._now(), dataset, *result) for result in results
        ]
        score = checks.score(
            create_local_df(self.spark, results, checks.RESULT_SCHEMA)
        ).first()
        self.metric(SUCCESS_PERCENT_METRIC, score.success_percent)

    def _own_folder(self, table: str) -> str:
        # Each run writes its own partition because concurrent appends to one directory would conflict.
        return f"{get_table_path(self.folder, table)}/run_id={self.run_id}"

    def _append(self, table: str) -> None:
        pending_df = create_local_df(
            self.spark, self._pending[table], LOG_TABLE_SCHEMAS[table]
        )
        write_dataset(
            pending_df.drop("run_id").coalesce(1), self._own_folder(table), "append"
        )
        self._pending[table] = []

    def _raise_alerts(self) -> None:
        metrics_df = create_local_df(
            self.spark, self._pending["run_metrics"], RUN_METRICS_SCHEMA
        )
        for alert in breaches(metrics_df, self.thresholds).toArrow().to_pylist():
            logger.warning(
                "Run %s of %s: %s", self.run_id, self.job_name, alert["message"]
            )
            self._pending["alerts"].append(tuple(alert.values()))

    def flush(self) -> None:
        """Append the records buffered since the last flush to the log tables."""
        if self.thresholds is not None:
            self._raise_alerts()
        run_concurrently(
            self.spark,
            [
                partial(self._append, table)
                for table, rows in self._pending.items()
                if rows
            ],
        )

    def stored(self, table: str) -> DataFrame:
        """Read this run's rows from one of the tables in ``LOG_TABLE_SCHEMAS``."""
        run_df = read_if_present(
            self.spark, self._own_folder(table), LOG_TABLE_SCHEMAS[table]
        )
        return run_df.withColumn("run_id", lit(self.run_id).cast("bigint"))

    def stored_metric(self, name: str) -> float | None:
        """Read one of this run's metrics from the log, or return None if it is missing."""
        row = self.stored("run_metrics").filter(col("metric") == name).first()
        return row and row.value


def create_run_log(
    spark: SparkSession,
    lake_dir: str,
    job_name: str,
    thresholds: DataFrame | None = None,
) -> RunLog:
    """Create the log for a new run in the lake's ``logs`` directory."""
    return RunLog(spark, f"{lake_dir}/logs", job_name, thresholds)
