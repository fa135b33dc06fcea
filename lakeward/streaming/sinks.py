"""Structured Streaming sinks.

The writer functions return a writer that is ready to start. :func:`run_available_now` processes the available
data and stops; ``writer.start()`` keeps it running. Each query needs its own checkpoint directory: with a
new one, the query reprocesses its source from the beginning.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import StreamingQueryProgress

from lakeward import files
from lakeward.frames import create_local_df, union_all
from lakeward.sinks.batches import drain_batch, get_current_stream_id
from lakeward.sinks.database import append_once
from lakeward.sinks.lake import table_exists
from lakeward.sinks.snapshots import SnapshotTable
from lakeward.sources.jdbc import Database
from lakeward.sources.lake import read_dataset
from lakeward.streaming.progress import BatchHandler, StreamLog, running

PREVIEW_ROWS = 20
# Snapshot versions retained for a table that a stream updates, so that in-flight reads can finish.
RETAINED_VERSIONS = 10


def run(
    writer: DataStreamWriter,
    keep_running: bool = False,
    log: BatchHandler | None = None,
    settings: Mapping[str, str] = MappingProxyType({}),
) -> Counter[str]:
    """Process the available data or, with ``keep_running``, run until the query fails or is stopped.

    Each completed micro-batch is reported to ``log``; a :class:`StreamLog` also receives the stream's status and
    outcome. Query errors propagate. Returns the stream's observed counts, summed over this run.
    See :func:`running` for ``settings``.
    """
    totals = Counter()
    on_status = log.status if isinstance(log, StreamLog) else None

    def on_batch(progress: StreamingQueryProgress) -> None:
        for observed_metrics in progress.observedMetrics.values():
            totals.update(
                {
                    name: count
                    for name, count in observed_metrics.asDict().items()
                    if isinstance(count, int)
                }
            )
        if log is not None:
            log(progress)

    configured_writer = writer if keep_running else writer.trigger(availableNow=True)
    with running(configured_writer, on_batch, settings, on_status) as stream:
        stream.query.awaitTermination()
    return totals


def run_available_now(writer: DataStreamWriter) -> Counter[str]:
    """Process all available data, then stop. Equivalent to :func:`run` with its defaults."""
    return run(writer)


def append_batch(
    table: SnapshotTable, batch: DataFrame, number: int, **layout_options
) -> None:
    """Append the current stream's micro-batch to a table, unless an earlier attempt already committed it."""
    if not table.append(
        batch, get_current_stream_id(table.spark), number, **layout_options
    ):
        drain_batch(batch)


def write_to_lake(
    stream_df: DataFrame,
    path: str,
    checkpoint_dir: str,
    output_mode: str = "append",
    table_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataStreamWriter:
    """Append to the lake table at ``path`` exactly once across restarts, or overwrite it in 'complete' mode.

    The target is a regular table: it may already exist, and it supports other streams, batch writes, merges and
    concurrent reads. An incompatible stream is rejected up front, before any offsets are committed.
    """
    if table_format == "delta":
        writer = stream_df.writeStream.format("delta").outputMode(output_mode)
        writer = writer.partitionBy(*partition_by) if partition_by else writer
        return writer.options(path=path, checkpointLocation=checkpoint_dir)
    if output_mode not in ("append", "complete"):
        raise ValueError(
            f"A lake table takes the output modes 'append' and 'complete', not {output_mode!r}"
        )
    table = SnapshotTable(stream_df.sparkSession, path, RETAINED_VERSIONS, table_format)
    table.check(stream_df, partition_by=partition_by)

    def write_batch(batch: DataFrame, number: int) -> None:
        if output_mode == "append":
            append_batch(table, batch, number, partition_by=partition_by)
        else:
            table.replace(batch, partition_by=partition_by)

    return write_foreach_batch(stream_df, checkpoint_dir, write_batch, output_mode)


def land(
    stream_df: DataFrame,
    path: str,
    checkpoint_dir: str,
    table_format: str = "parquet",
    keep_running: bool = False,
    log: BatchHandler | None = None,
) -> DataFrame:
    """Append a stream to a lake table and return the full table."""
    spark = stream_df.sparkSession
    run(
        write_to_lake(stream_df, path, checkpoint_dir, table_format=table_format),
        keep_running,
        log,
    )
    return (
        read_dataset(spark, path)
        if table_exists(spark, path)
        else create_local_df(spark, [], stream_df.schema)
    )


def write_foreach_batch(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart."""
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
    )


def write_aggregate_table(
    totals: DataFrame,
    table: SnapshotTable,
    checkpoint_dir: str,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Overwrite a table with the complete aggregation result of each micro-batch, after applying ``transform_batch``.

    There is no watermark, so late rows still update their groups. The state store holds one row per group.
    """
    return write_foreach_batch(
        totals,
        checkpoint_dir,
        lambda batch, _: table.replace(transform_batch(batch)),
        "complete",
    )


def refresh_aggregate_table(
    totals: DataFrame,
    path: str,
    checkpoint_dir: str,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda df: df,
    keep_running: bool = False,
    log: BatchHandler | None = None,
) -> DataFrame:
    """Update the aggregate table at ``path`` with incoming data and return it."""
    spark = totals.sparkSession
    table = SnapshotTable(spark, path, RETAINED_VERSIONS)
    run(
        write_aggregate_table(totals, table, checkpoint_dir, transform_batch),
        keep_running,
        log,
    )
    return (
        table.read()
        if table.exists()
        else transform_batch(create_local_df(spark, [], totals.schema))
    )


def write_to_database(
    stream_df: DataFrame, database: Database, table: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Append to a relational table, exactly once across restarts."""

    def write_batch(batch: DataFrame, number: int) -> None:
        if not append_once(batch, database, table, number):
            drain_batch(batch)

    return write_foreach_batch(stream_df, checkpoint_dir, write_batch)


def write_to_console(
    stream_df: DataFrame, rows: int = PREVIEW_ROWS
) -> DataStreamWriter:
    """Print the first rows of each micro-batch, for inspecting a stream."""

    def show_batch(batch: DataFrame, number: int) -> None:
        print(f"Batch {number}")
        batch.show(rows)

    # The built-in console sink collects the entire batch to the driver, however few rows it prints.
    return stream_df.writeStream.foreachBatch(show_batch)


def preview(
    stream_df: DataFrame, checkpoint_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Process the available data, then print and return up to ``rows`` rows."""
    spark = stream_df.sparkSession
    arrow_tables = []

    def collect_rows(batch: DataFrame, _: int) -> None:
        remaining_rows = rows - sum(
            arrow_table.num_rows for arrow_table in arrow_tables
        )
        if remaining_rows:
            arrow_tables.append(batch.limit(remaining_rows).toArrow())

    run_available_now(write_foreach_batch(stream_df, checkpoint_dir, collect_rows))
    batch_dfs = [
        spark.createDataFrame(arrow_table, stream_df.schema)
        for arrow_table in arrow_tables
    ]
    preview_df = union_all([create_local_df(spark, [], stream_df.schema), *batch_dfs])
    preview_df.show(rows)
    return preview_df


def subscribe_at_latest(
    stream_df: DataFrame, path: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Like :func:`write_to_lake`, but a new subscription starts from the latest offsets.

    The backlog is checkpointed as processed without being written. A resumed subscription skips nothing.
    """
    marker_path = f"{checkpoint_dir}/subscribed"
    if not files.exists(stream_df.sparkSession, marker_path):
        run_available_now(
            write_to_lake(stream_df.filter(lit(False)), path, checkpoint_dir)
        )
        files.create_text_file(stream_df.sparkSession, marker_path, "")
    return write_to_lake(stream_df, path, checkpoint_dir)
