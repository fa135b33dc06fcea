"""Tests for compacting landed messages with bounded task sizes. All messages are synthetic."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    lpad,
    octet_length,
    spark_partition_id,
    timestamp_seconds,
)

from lakeward.frames import create_local_df
from lakeward.plans.messages import landed_stream_compaction, deduplicate_messages
from lakeward.schemas import MESSAGES_SCHEMA
from lakeward.sinks import lake

NOON = datetime(2025, 3, 8, 12, tzinfo=UTC)


def landed(spark, topic, num_messages, payload_bytes, days=1):
    offset = col("id")
    return spark.range(num_messages, numPartitions=4).select(
        lit(None).cast("binary").alias("msg_key"),
        lpad(offset.cast("string"), payload_bytes, "x")
        .cast("binary")
        .alias("msg_value"),
        lit(topic).alias("topic"),
        (offset % 3).cast("int").alias("partition_no"),
        offset.alias("msg_offset"),
        timestamp_seconds(NOON.timestamp() + offset % days * 86_400).alias("msg_ts"),
        lit(0).alias("ts_type"),
    )


def test_topic_with_large_payloads_is_split_into_bounded_partitions(spark):
    messages_df = landed(spark, "scans", 8_000, 40_000).union(
        landed(spark, "clicks", 100_000, 10, days=5)
    )
    size_aggs = count("*").alias("rows"), F.sum(octet_length("msg_value")).alias(
        "bytes"
    )
    partition_stats = (
        deduplicate_messages(messages_df)
        .groupBy(spark_partition_id())
        .agg(*size_aggs)
        .collect()
    )
    assert sum(stats.rows for stats in partition_stats) == 108_000
    assert max(stats.bytes for stats in partition_stats) <= 128 * 2**20


def test_compaction_deduplicates_split_days_and_writes_one_sorted_file_per_small_day(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lake, "TASK_BYTES", 200_000)
    messages_df = landed(spark, "busy", 3_000, 100).union(
        landed(spark, "quiet", 40, 10, days=4)
    )
    messages_df.union(messages_df.filter("msg_offset % 5 = 0")).write.parquet(
        str(tmp_path / "broker_messages.parquet")
    )
    report = (
        landed_stream_compaction(spark, str(tmp_path), str(tmp_path / "lake"))
        .drop("day")
        .collect()
    )
    assert sorted(map(tuple, report)) == [
        ("busy", 3_000, 600, 300_000, 5),
        *[("quiet", 10, 2, 100, 1)] * 4,
    ]
    for file in (tmp_path / "lake").rglob("part-*.parquet"):
        offsets = [
            (row["partition_no"], row["msg_offset"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert offsets == sorted(offsets)


def test_removes_only_exact_duplicates_even_with_null_partition_number(spark):
    rows = [
        (None, value, topic, None, 7, NOON, 0)
        for value in (b"a", b"", None)
        for topic in ("logs", None)
    ]
    deduplicated = (
        deduplicate_messages(create_local_df(spark, rows * 2, MESSAGES_SCHEMA))
        .select("msg_value", "topic")
        .collect()
    )
    assert sorted(repr(tuple(row)) for row in deduplicated) == sorted(
        repr(row[1:3]) for row in rows
    )
