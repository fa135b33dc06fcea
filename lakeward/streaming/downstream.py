"""Jobs that incrementally update downstream tables from streaming output, processing only new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from lakeward.frames import create_local_df
from lakeward.functions.times import utc_day
from lakeward.operators import derived
from lakeward.sinks.lake import table_exists
from lakeward.sinks.snapshots import SnapshotTable
from lakeward.sources.broker import decode_messages
from lakeward.sources.configured import SourceConfig, open_topic
from lakeward.sources.lake import read_if_present
from lakeward.streaming.keyed import keyed_change_feed
from lakeward.streaming.sinks import run_available_now, write_to_lake
from lakeward.workspace import resolve_lake_dir

LIVE_KEYS_SCHEMA = "topic string, msg_key string, msg_value string, partition_no int, msg_offset bigint"
DAILY_VOLUMES_SCHEMA = (
    "topic string, day date, messages bigint, payloads bigint, payload_bytes bigint, "
    "first_ts timestamp, last_ts timestamp"
)


def keyed_topic_mirror(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    progress_dir: str | None = None,
    source: SourceConfig | str | None = None,
) -> DataFrame:
    """Maintain a table of the live keys in all keyed topics by incrementally merging their change feed.

    Each key holds its latest message, or is deleted if that is a tombstone. Each run resumes where the last stopped.
    """
    lake_root = resolve_lake_dir(spark, lake_dir)
    keyed_change_feed(spark, data_dir, lake_root, progress_dir, source)
    feed_path = f"{lake_root}/change_feed"
    mirror_table = SnapshotTable(spark, f"{lake_root}/live_keys")
    if table_exists(spark, feed_path):
        derived.apply_change_feed(feed_path, mirror_table, ["topic", "msg_key"])
    return read_if_present(spark, mirror_table.path, LIVE_KEYS_SCHEMA)


def landed_daily_volumes(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    progress_dir: str | None = None,
    source: SourceConfig | str | None = None,
) -> DataFrame:
    """Ingest all topics and incrementally aggregate their volume per UTC day.

    Volumes are derived from the ``all_topics`` table rather than the stream, so they reflect backfills and deletions.
    """
    lake_root = resolve_lake_dir(spark, lake_dir)
    landing_path = f"{lake_root}/all_topics"
    volumes_table = SnapshotTable(spark, f"{lake_root}/daily_volumes")
    messages_df = decode_messages(open_topic(spark, data_dir, None, source))
    run_available_now(
        write_to_lake(
            messages_df,
            landing_path,
            f"{progress_dir or f'{lake_root}/progress'}/all_topics",
        )
    )
    if not table_exists(spark, landing_path):
        return create_local_df(spark, [], DAILY_VOLUMES_SCHEMA)
    aggregates = {
        "messages": derived.count_of(),
        "payloads": derived.count_of("msg_value"),
        "payload_bytes": derived.sum_of(octet_length("msg_value")),
        "first_ts": derived.min_of("msg_ts"),
        "last_ts": derived.max_of("msg_ts"),
    }
    derived.refresh_aggregates(
        landing_path,
        volumes_table,
        {"topic": col("topic"), "day": utc_day(col("msg_ts"))},
        aggregates,
    )
    return derived.read_aggregates(volumes_table)
