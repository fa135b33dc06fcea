"""Streaming query monitoring: record metrics for each completed micro-batch and check them against thresholds.

An idle, stalled or failed stream completes no batches, so its status is reported as metrics too.
"""

from __future__ import annotations

import logging
import queue
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from numbers import Number
from threading import Condition
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    isnotnull,
    lit,
    sort_array,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import StreamingQueryProgress

from lakeward import files
from lakeward.frames import create_local_df
from lakeward.operators.alerts import breaches
from lakeward.operators.ordering import with_running_total
from lakeward.session import default_settings
from lakeward.sinks.lake import clustered
from lakeward.sinks.snapshots import SnapshotTable
from lakeward.sources.lake import read_if_present
from lakeward.sources.tables import read_table, get_table_path

logger = logging.getLogger(__name__)

BatchHandler = Callable[[StreamingQueryProgress], object]
# Receives a stream ID and stream-level metrics that are not tied to a batch.
StatusHandler = Callable[[str, Mapping[str, float]], object]

BATCH_METRICS_SCHEMA = "job_name string, stream_id string, batch_id bigint, metric string, value double, logged_at timestamp"
STREAM_LOG_SCHEMAS = {
    "stream_metrics": BATCH_METRICS_SCHEMA,
    "stream_alerts": f"{BATCH_METRICS_SCHEMA}, direction string, bound double, message string",
}
DURATION_METRIC = "duration_seconds"
# Each micro-batch adds a small file to the log tables, so they are compacted at this interval.
COMPACTION_INTERVAL_BATCHES = 1000
RETAINED_VERSIONS = 2
# Spark drops events if its listeners fall far behind, so waiting for an event needs a timeout.
EVENT_TIMEOUT_SECONDS = 120
# The stream status is reported at this interval while no batch completes.
STATUS_INTERVAL_SECONDS = 300
# Maximum offset lag across a topic's partitions, as reported by Spark's Kafka source.
_KAFKA_LAG_METRIC = "maxOffsetsBehindLatest"


def _is_executed_batch(progress: StreamingQueryProgress) -> bool:
    """Return whether a batch actually ran. An idle stream also reports progress, using the next batch's ID."""
    return "addBatch" in progress.durationMs


class _QueueingListener(StreamingQueryListener):
    """Listener that only enqueues events, because all listeners in a session share one dispatch thread."""

    def __init__(self):
        self.events: queue.SimpleQueue[tuple[str, StreamingQueryProgress | None]] = (
            queue.SimpleQueue()
        )

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.events.put((str(event.progress.runId), event.progress))

    def onQueryTerminated(self, event) -> None:
        self.events.put((str(event.runId), None))


class RunningStream:
    """An active ``query`` whose completed batches are passed to a handler once each, in order, on a dedicated thread."""

    def __init__(
        self,
        query: StreamingQuery,
        on_batch: BatchHandler,
        on_status: StatusHandler | None = None,
    ):
        self.query = query
        self._on_batch = on_batch
        self._on_status = on_status or (lambda stream_id, metrics: None)
        self._started = self._last_batch = self._last_report = time.monotonic()
        self._handled = -1
        self._has_ended = False
        self._changed = Condition()

    def _handle(self, progress: StreamingQueryProgress) -> None:
        with self._changed:
            if _is_executed_batch(progress) and progress.batchId > self._handled:
                self._on_batch(progress)
                self._handled = progress.batchId
                self._last_batch = self._last_report = time.monotonic()
                self._changed.notify_all()

    def _next_event(
        self, listener: _QueueingListener
    ) -> tuple[str, StreamingQueryProgress | None]:
        """Wait for the next event, reporting the status when due. Other streams' events don't reset the timer."""
        while True:
            try:
                return listener.events.get(
                    timeout=max(
                        0,
                        self._last_report + STATUS_INTERVAL_SECONDS - time.monotonic(),
                    )
                )
            except queue.Empty:
                metric = (
                    "busy_seconds"
                    if self.query.status["isDataAvailable"]
                    else "idle_seconds"
                )
                self._on_status(
                    self.query.id, {metric: time.monotonic() - self._last_batch}
                )
                self._last_report = time.monotonic()

    @contextmanager
    def _reporting_outcome(self) -> Iterator[None]:
        def report_outcome(success: bool) -> None:
            self._on_status(
                self.query.id,
                {
                    "success": float(success),
                    "run_seconds": time.monotonic() - self._started,
                },
            )

        try:
            yield
        except Exception:
            try:
                report_outcome(success=False)
            except Exception:
                logger.exception(
                    "Could not record the failure of stream %s", self.query.id
                )
            raise
        report_outcome(success=self.query.exception() is None)

    def _follow(self, listener: _QueueingListener) -> None:
        """Process events until the query terminates. A handler failure stops the query so it never runs unmonitored."""
        run_id = self.query.runId
        try:
            while (event := self._next_event(listener)) != (run_id, None):
                if event[0] == run_id:
                    self._handle(event[1])
        finally:
            self.query.stop()
            with self._changed:
                self._has_ended = True
                self._changed.notify_all()

    def _await_handler(self) -> None:
        last_batch_id = max(
            (
                progress.batchId
                for progress in self.query.recentProgress
                if _is_executed_batch(progress)
            ),
            default=-1,
        )
        with self._changed:
            while self._handled < last_batch_id and not self._has_ended:
                if not self._changed.wait(EVENT_TIMEOUT_SECONDS):
                    raise TimeoutError(
                        f"Spark did not report batch {last_batch_id} of stream {self.query.id}"
                    )

    def catch_up(self) -> None:
        """Block until all available data is processed and the handler has received those batches."""
        # The first call may return based on a source listing that started before the latest data arrived.
        for _ in range(2):
            self.query.processAllAvailable()
        self._await_handler()


@contextmanager
def running(
    writer: DataStreamWriter,
    on_batch: BatchHandler,
    settings: Mapping[str, str] = MappingProxyType({}),
    on_status: StatusHandler | None = None,
) -> Iterator[RunningStream]:
    """Start a streaming query and stop it when the context exits, including on error.

    ``on_batch`` receives the progress of each committed batch and is never called for a failed one.
    ``settings`` are query defaults for configs that the session has not set; the session is left unchanged.

    ``on_status`` receives the time since the last completed batch: ``idle_seconds`` when no data is available, and
    ``busy_seconds`` otherwise. On exit it receives ``run_seconds`` and ``success``, which is 0 if the query,
    a handler or the ``with`` block failed.
    """
    spark = writer._spark
    listener = _QueueingListener()
    spark.streams.addListener(listener)
    try:
        with default_settings(spark, settings):
            stream = RunningStream(writer.start(), on_batch, on_status)
        with stream._reporting_outcome(), ThreadPoolExecutor(1) as pool:
            monitor_future = pool.submit(stream._follow, listener)
            try:
                yield stream
            finally:
                try:
                    stream.query.stop()
                    stream._await_handler()
                finally:
                    listener.events.put((stream.query.runId, None))
                monitor_future.result()
    finally:
        spark.streams.removeListener(listener)


def extract_batch_metrics(progress: StreamingQueryProgress) -> dict[str, float]:
    """Return a batch's duration (seconds from input listing to commit), input rows, state rows and observed metrics.

    Kafka sources also report ``consumer_lag``, the maximum number of unread messages in any partition.
    """
    metrics = {
        DURATION_METRIC: progress.durationMs["triggerExecution"] / 1000,
        "input_rows": progress.numInputRows,
    }
    if lags := [
        float(source.metrics[_KAFKA_LAG_METRIC])
        for source in progress.sources
        if _KAFKA_LAG_METRIC in source.metrics
    ]:
        metrics["consumer_lag"] = max(lags)
    if progress.stateOperators:
        metrics["state_rows"] = sum(
            operator.numRowsTotal for operator in progress.stateOperators
        )
        metrics["state_rows_updated"] = sum(
            operator.numRowsUpdated for operator in progress.stateOperators
        )
    for observed_metrics in progress.observedMetrics.values():
        metrics.update(observed_metrics.asDict())
    return {
        name: float(value)
        for name, value in metrics.items()
        if isinstance(value, Number)
    }


def _sum_metric(metric: str) -> Column:
    return F.sum(when(col("metric") == metric, col("value")))


class StreamLog:
    """Batch handler that idempotently appends to the ``STREAM_LOG_SCHEMAS`` lake tables in ``log_dir``.

    Metrics that breach ``thresholds`` are also stored as alerts and logged as warnings. A batch is
    reported after it commits, so a crash in between loses its metrics but none of its data.
    """

    def __init__(
        self,
        spark: SparkSession,
        log_dir: str,
        job_name: str,
        thresholds: DataFrame | None = None,
    ):
        self.spark = spark
        self.job_name = job_name
        self.thresholds = thresholds
        self._tables = {
            name: SnapshotTable(spark, get_table_path(log_dir, name), RETAINED_VERSIONS)
            for name in STREAM_LOG_SCHEMAS
        }
        self._statuses = 0

    def _record(
        self,
        stream_id: str,
        batch_id: int | None,
        metrics: Mapping[str, float],
        logged_at: datetime,
    ) -> None:
        def append_rows(table_name: str, rows: list[tuple]) -> None:
            idempotency_key = () if batch_id is None else (stream_id, batch_id)
            self._tables[table_name].append(
                create_local_df(
                    self.spark, rows, STREAM_LOG_SCHEMAS[table_name]
                ).coalesce(1),
                *idempotency_key,
            )

        rows = [
            (self.job_name, stream_id, batch_id, *metric, logged_at)
            for metric in metrics.items()
        ]
        if self.thresholds is not None:
            alerts = (
                breaches(
                    create_local_df(self.spark, rows, BATCH_METRICS_SCHEMA),
                    self.thresholds,
                )
                .toArrow()
                .to_pylist()
            )
            log_prefix = "Status" if batch_id is None else f"Batch {batch_id}"
            for alert in alerts:
                logger.warning(
                    "%s of %s: %s", log_prefix, self.job_name, alert["message"]
                )
            if alerts:
                append_rows(
                    "stream_alerts", [tuple(alert.values()) for alert in alerts]
                )
        append_rows("stream_metrics", rows)

    def _compact_after(self, append_count: int) -> None:
        if append_count % COMPACTION_INTERVAL_BATCHES == 0:
            for table in filter(SnapshotTable.exists, self._tables.values()):
                table.rewrite(clustered)

    def __call__(self, progress: StreamingQueryProgress) -> None:
        metrics = extract_batch_metrics(progress)
        completed_at = datetime.fromisoformat(progress.timestamp) + timedelta(
            seconds=metrics[DURATION_METRIC]
        )
        self._record(str(progress.id), progress.batchId, metrics, completed_at)
        self._compact_after(progress.batchId + 1)

    def status(self, stream_id: str, metrics: Mapping[str, float]) -> None:
        """Handle a status report: store its metrics with a null ``batch_id`` and check them against the thresholds."""
        self._record(stream_id, None, metrics, datetime.now(UTC))
        self._statuses += 1
        self._compact_after(self._statuses)

    def stored(self, table_name: str) -> DataFrame:
        """Return this job's rows, across all runs, from one of the ``STREAM_LOG_SCHEMAS`` tables."""
        log_df = read_if_present(
            self.spark, self._tables[table_name].path, STREAM_LOG_SCHEMAS[table_name]
        )
        return log_df.filter(col("job_name") == self.job_name)

    def _entries(self) -> DataFrame:
        """Return the union of metrics and alerts. Alert rows populate ``alert`` instead of ``metric`` and ``value``."""
        alert_label = concat("metric", lit(" "), "direction").alias("alert")
        alerts_df = self.stored("stream_alerts").select(
            "stream_id", "batch_id", "logged_at", alert_label
        )
        return self.stored("stream_metrics").unionByName(
            alerts_df, allowMissingColumns=True
        )

    def report(self, *count_metrics: str) -> DataFrame:
        """Return one row per logged batch with its ``count_metrics``, duration and ``alerts`` (e.g. 'row_count below')."""
        grouped_by_batch = (
            self._entries()
            .filter(isnotnull("batch_id"))
            .groupBy("stream_id", "batch_id")
        )
        return grouped_by_batch.agg(
            *[_sum_metric(name).cast("bigint").alias(name) for name in count_metrics],
            _sum_metric(DURATION_METRIC).alias(DURATION_METRIC),
            sort_array(collect_list("alert")).alias("alerts"),
        )

    def runs(self, *count_metrics: str) -> DataFrame:
        """Return one row per run: 1-based ``run_no``, ``success``, completed ``batches``, metric totals and ``alerts``.

        ``success`` is null for a run in progress. A run whose process was killed is counted as part of the next run.
        """
        entries_df = self._entries()
        run_ends_df = entries_df.groupBy("logged_at").agg(
            count_if(col("metric") == "success").alias("ends")
        )
        run_numbers_df = with_running_total(run_ends_df, [], ["logged_at"], "ends")
        run_numbers_df = run_numbers_df.select(
            "logged_at", (col("total_before") + 1).cast("int").alias("run_no")
        )
        grouped_by_run = entries_df.join(run_numbers_df, "logged_at").groupBy("run_no")
        return grouped_by_run.agg(
            _sum_metric("success").cast("boolean").alias("success"),
            count_if(col("metric") == DURATION_METRIC).alias("batches"),
            *[
                zeroifnull(_sum_metric(name)).cast("bigint").alias(name)
                for name in count_metrics
            ],
            sort_array(collect_set("alert")).alias("alerts"),
        )


def create_stream_log(
    spark: SparkSession,
    lake_dir: str,
    job_name: str,
    thresholds: DataFrame | None = None,
) -> StreamLog:
    """Create a log under the lake's ``logs/streams``. Each job gets its own, as jobs may run in separate processes."""
    return StreamLog(spark, f"{lake_dir}/logs/streams/{job_name}", job_name, thresholds)


def create_job_log(
    spark: SparkSession, lake_dir: str, data_dir: str, job_name: str, keep_running: bool
) -> StreamLog | None:
    """Create a log if ``keep_running`` is set, alerting on the ``metric_thresholds`` table in ``data_dir`` if present."""
    if not keep_running:
        return None
    has_thresholds = files.exists(spark, get_table_path(data_dir, "metric_thresholds"))
    thresholds = (
        read_table(spark, data_dir, "metric_thresholds") if has_thresholds else None
    )
    return create_stream_log(spark, lake_dir, job_name, thresholds)
