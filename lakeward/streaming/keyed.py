"""Streams that maintain per-key state and write only the keys updated in each micro-batch.

State is kept in Spark's RocksDB state store on the executors' disks, using changelog checkpointing
rather than a full snapshot per batch. There is no watermark, so late messages are never dropped.
Hot keys are pre-aggregated to one row per task before any shuffle by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from lakeward.frames import column
from lakeward.schemas import MESSAGE_ORDER, POSITION_COLUMNS, RECORD_TOPIC
from lakeward.sinks.snapshots import SnapshotTable
from lakeward.sources.broker import decode_messages, parse_records
from lakeward.sources.configured import SourceConfig, open_topic
from lakeward.sources.lake import read_if_present
from lakeward.streaming.progress import create_job_log
from lakeward.streaming.sinks import (
    RETAINED_VERSIONS,
    append_batch,
    write_foreach_batch,
    run,
)
from lakeward.workspace import resolve_lake_dir, materialized

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# Pass this config to ``run`` or ``running`` with any writer from this module.
STATE_STORE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}

ACCOUNT_FIELDS = ("value", "category", "is_active")
ACCOUNT_STATE_SCHEMA = "id string, value double, category string, is_active boolean, msg_ts timestamp, messages bigint"
COMPACTION_INTERVAL_BATCHES = 100
CHANGE_FEED_SCHEMA = (
    "batch_id bigint, topic string, msg_key string, change_kind string, msg_value string, "
    "partition_no int, msg_offset bigint"
)


def _overwrite_or_append(
    table: SnapshotTable, df: DataFrame, number: int, **layout
) -> None:
    """Overwrite the table on batch 0, since a stream without a checkpoint replays its source; otherwise append."""
    if number == 0:
        table.replace(df, **layout)
    else:
        append_batch(table, df, number, **layout)


def write_account_states(
    messages_df: DataFrame,
    table: SnapshotTable,
    progress_dir: str,
    fold_every: int = COMPACTION_INTERVAL_BATCHES,
) -> DataStreamWriter:
    """Maintain each account's latest record and message count, deduplicating redeliveries.

    Each batch appends the new state of the updated accounts, and reads return the latest row per account.
    The table is compacted every ``fold_every`` batches to drop superseded rows, which bounds read cost.
    To detect redeliveries, the state store also holds each message's position, but not its payload.
    """
    records_df = (
        parse_records(messages_df, *MESSAGE_ORDER).filter(isnotnull("id")).drop("ts")
    )
    latest_record = max_by(
        struct(*ACCOUNT_FIELDS, *MESSAGE_ORDER), struct(*MESSAGE_ORDER)
    ).alias("latest")
    states_df = (
        records_df.dropDuplicates(list(POSITION_COLUMNS))
        .groupBy("id")
        .agg(latest_record, count("*").alias("messages"))
    )

    def write_updated_states(updated_df: DataFrame, number: int) -> None:
        _overwrite_or_append(
            table, updated_df, number, newest_per=["id"], version="messages"
        )
        if number and number % fold_every == 0:
            table.rewrite(lambda df: df)

    return write_foreach_batch(
        states_df.select("id", "latest.*", "messages"),
        progress_dir,
        write_updated_states,
        "update",
    )


def classify_changes(
    latest_df: DataFrame,
    history_df: DataFrame | None,
    key_columns: Sequence[str],
    value_column: str,
) -> DataFrame:
    """Add a ``change_kind`` to each key's latest row, dropping tombstones for keys that weren't live.

    A key was live if it has more inserts than deletes in ``history_df``. Earlier updates aren't read.
    """
    key_columns = list(key_columns)
    change_kind = col("change_kind")
    flagged_df = latest_df.withColumn("_was_live", lit(False))
    if history_df is not None:
        transitions_df = history_df.filter(change_kind != "update").join(
            latest_df.select(*map(column, key_columns)), key_columns, "left_semi"
        )
        has_net_inserts = count_if(change_kind == "insert") > count_if(
            change_kind == "delete"
        )
        flagged_df = latest_df.join(
            transitions_df.groupBy(*map(column, key_columns)).agg(
                has_net_inserts.alias("_was_live")
            ),
            key_columns,
            "left",
        )
    was_live = col("_was_live").eqNullSafe(True)
    is_live = column(value_column).isNotNull()
    new_change_kind = (
        when(~was_live, "insert").when(is_live, "update").otherwise("delete")
    )
    return (
        flagged_df.filter(was_live | is_live)
        .withColumn("change_kind", new_change_kind)
        .drop("_was_live")
    )


def write_change_feed(
    df: DataFrame,
    key_columns: Sequence[str],
    value_column: str,
    order_columns: Sequence[str],
    feed_table: SnapshotTable,
    progress_dir: str,
) -> DataStreamWriter:
    """Append an 'insert', 'update' or 'delete' entry for each key in a batch, tagged with its ``batch_id``.

    Each entry holds the key's latest row by ``order_columns``. The key is live while that row's ``value_column``
    is non-null. Rows with a null in any key column are skipped. The feed is partitioned by ``change_kind``.
    """
    non_key_columns = [column(name) for name in df.columns if name not in key_columns]
    latest_record = max_by(
        struct(*non_key_columns), struct(*map(column, order_columns))
    ).alias("_latest")
    latest_df = (
        df.dropna(subset=list(key_columns))
        .groupBy(*map(column, key_columns))
        .agg(latest_record)
    )

    def append_changes(updated_df: DataFrame, number: int) -> None:
        history_df = (
            feed_table.read().filter(col("batch_id") < number) if number else None
        )
        with materialized(updated_df) as materialized_df:
            changes_df = classify_changes(
                materialized_df, history_df, key_columns, value_column
            ).withColumn("batch_id", lit(number).cast("bigint"))
            _overwrite_or_append(
                feed_table, changes_df, number, partition_by=["change_kind"]
            )

    return write_foreach_batch(
        latest_df.select(*map(column, key_columns), "_latest.*"),
        progress_dir,
        append_changes,
        "update",
    )


def kappa_replay(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    progress_dir: str | None = None,
    source: SourceConfig | str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Build each account's current state from the topic alone. A new ``progress_dir`` triggers a full replay."""
    lake_root = resolve_lake_dir(spark, lake_dir)
    table = SnapshotTable(spark, f"{lake_root}/account_states", RETAINED_VERSIONS)
    messages_df = open_topic(spark, data_dir, RECORD_TOPIC, source)
    writer = write_account_states(
        messages_df, table, f"{progress_dir or f'{lake_root}/progress'}/account_states"
    )
    run(
        writer,
        keep_running,
        create_job_log(spark, lake_root, data_dir, "kappa_replay", keep_running),
        STATE_STORE_CONFIG,
    )
    return read_if_present(spark, table.path, ACCOUNT_STATE_SCHEMA)


def keyed_change_feed(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    progress_dir: str | None = None,
    source: SourceConfig | str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Convert keyed topics into a feed of inserts, updates and deletes. A tombstone (null value) deletes its key.

    Returns the full feed. A new ``progress_dir`` rebuilds it from scratch.
    """
    lake_root = resolve_lake_dir(spark, lake_dir)
    feed_table = SnapshotTable(spark, f"{lake_root}/change_feed", RETAINED_VERSIONS)
    messages_df = decode_messages(open_topic(spark, data_dir, None, source)).drop(
        "ts_type"
    )
    checkpoint_dir = f"{progress_dir or f'{lake_root}/progress'}/change_feed"
    writer = write_change_feed(
        messages_df,
        ["topic", "msg_key"],
        "msg_value",
        MESSAGE_ORDER,
        feed_table,
        checkpoint_dir,
    )
    run(
        writer,
        keep_running,
        create_job_log(spark, lake_root, data_dir, "keyed_change_feed", keep_running),
        STATE_STORE_CONFIG,
    )
    return read_if_present(spark, feed_table.path, CHANGE_FEED_SCHEMA)
