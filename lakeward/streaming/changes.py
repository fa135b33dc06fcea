"""Streaming deduplication and upserts, where the output depends on previously processed rows.

Duplicates and updates can arrive arbitrarily late, so no watermark could bound a state store. State is kept
in the lake instead: storage is cheap, and each micro-batch is pre-aggregated before any shuffle,
which Spark's streaming deduplication doesn't do for heavily duplicated messages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from lakeward.definitions import choose_bucket_count
from lakeward.frames import cached
from lakeward.functions.text import parse_date
from lakeward.operators.merge import merge_into
from lakeward.operators.skew import get_latest_per_key
from lakeward.schemas import RECORD_TOPIC
from lakeward.sinks.batches import BatchedDataset, PartedBatches
from lakeward.sinks.snapshots import SnapshotTable
from lakeward.sources.broker import parse_records
from lakeward.sources.configured import SourceConfig, open_topic
from lakeward.sources.tables import read_table, stream_table
from lakeward.streaming.progress import create_job_log
from lakeward.streaming.sinks import (
    RETAINED_VERSIONS,
    run_available_now,
    write_foreach_batch,
    run,
)
from lakeward.workspace import resolve_lake_dir, materialized

PERSON_FIELDS = ("email", "branch", "salary", "is_active")
PERSON_VERSION_COLUMNS = ("updated_at", "update_id")
# Rows without a valid date are hashed across this many partitions to avoid skew.
NUM_UNDATED_PARTITIONS = 16


def _deduplicate_with_partition(
    batch_df: DataFrame, event_date: Column, dedup_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate a batch and add a ``part`` column that always maps duplicates to the same partition."""
    undated_partition = concat(
        lit("undated-"), pmod(xxhash64(*dedup_columns), lit(NUM_UNDATED_PARTITIONS))
    )
    return batch_df.distinct().withColumn(
        "part", coalesce(event_date.cast("string"), undated_partition)
    )


def unseen(
    df: DataFrame, dataset: PartedBatches, number: int, dedup_columns: Sequence[str]
) -> DataFrame:
    """Anti-join against earlier batches on ``dedup_columns`` (null-safe), reading only the partitions in ``df``."""
    if not number:
        return df
    partitions = df.agg(collect_set("part")).first()[0]
    existing_df = dataset.read_before(
        number, partitions, df.select(*dedup_columns).schema
    )
    join_key = struct(*dedup_columns)
    return df.join(
        existing_df.select(join_key.alias("seen")), join_key == col("seen"), "left_anti"
    )


def write_distinct_records(
    records_df: DataFrame, dataset: PartedBatches, checkpoint_dir: str
) -> DataStreamWriter:
    """Append each distinct record once, no matter how late its duplicates arrive."""

    def append_new_records(batch_df: DataFrame, number: int) -> None:
        with cached(
            _deduplicate_with_partition(
                batch_df, parse_date(col("ts")), batch_df.columns
            )
        ) as deduplicated_df:
            dataset.write(
                unseen(deduplicated_df, dataset, number, batch_df.columns), number
            )

    return write_foreach_batch(records_df, checkpoint_dir, append_new_records)


def upsert_latest_versions(
    changes_df: DataFrame,
    table: SnapshotTable,
    key_column: str,
    version_columns: Sequence[str],
    quarantine: BatchedDataset,
    checkpoint_dir: str,
) -> DataStreamWriter:
    """Upsert changes into a table, updating a row only if the change is newer by ``version_columns``.

    This makes the merge idempotent and independent of arrival order. Changes with a null key are quarantined.
    """

    def upsert_batch(batch_df: DataFrame, number: int) -> None:
        quarantine.write(batch_df.filter(isnull(key_column)), number)
        valid_df = batch_df.filter(isnotnull(key_column)).select(*table.read().columns)
        with materialized(
            get_latest_per_key(valid_df, [key_column], version_columns)
        ) as latest_df:
            merge_into(table, latest_df, key_column, only_if_later=version_columns)

    return write_foreach_batch(changes_df, checkpoint_dir, upsert_batch)


def stream_deduplicate(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    source: SourceConfig | str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Ingest streamed records, removing duplicates caused by broker redeliveries and producer retries."""
    lake_root = resolve_lake_dir(spark, lake_dir)
    records_df = parse_records(open_topic(spark, data_dir, RECORD_TOPIC, source))
    dataset = PartedBatches(spark, f"{lake_root}/distinct_records")
    job_log = create_job_log(
        spark, lake_root, data_dir, "stream_deduplicate", keep_running
    )
    run(
        write_distinct_records(
            records_df, dataset, f"{lake_root}/progress/distinct_records"
        ),
        keep_running,
        job_log,
    )
    return dataset.read(records_df.schema).drop("batch_id")


def stream_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert streamed updates into the people table. A late update never overwrites a newer one."""
    lake_root = resolve_lake_dir(spark, lake_dir)
    people_df = read_table(spark, data_dir, "people").withColumn(
        "update_id", lit(None).cast("bigint")
    )
    table = SnapshotTable(spark, f"{lake_root}/people_newest", RETAINED_VERSIONS)
    initial_df = people_df.select("person_id", *PERSON_FIELDS, *PERSON_VERSION_COLUMNS)
    table.create_if_absent(
        initial_df, bucket_by=["person_id"], buckets=choose_bucket_count(initial_df)
    )
    quarantine = BatchedDataset(spark, f"{lake_root}/updates_without_key")
    updates_df = stream_table(spark, data_dir, "people_updates")
    run_available_now(
        upsert_latest_versions(
            updates_df,
            table,
            "person_id",
            PERSON_VERSION_COLUMNS,
            quarantine,
            f"{lake_root}/progress/people_newest",
        )
    )
    return table.read()
