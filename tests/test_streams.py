"""Streams produce the same result regardless of micro-batch boundaries, restarts or batch replays."""

import json
import shutil
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count

from lakeward import workspace
from lakeward.frames import create_local_df
from lakeward.plans import layers, layers_sql
from lakeward.schemas import MESSAGES_SCHEMA
from lakeward.sinks.batches import BatchedDataset, PartedBatches
from lakeward.sources.broker import read_archive
from lakeward.sources.lake import read_dataset
from lakeward.sources.tables import stream_table, get_table_path
from lakeward.streaming import (
    changes,
    changes_sql,
    keyed,
    keyed_sql,
    totals,
    totals_sql,
)
from lakeward.streaming.sinks import (
    run_available_now,
    write_foreach_batch,
    preview,
    subscribe_at_latest,
    write_to_console,
    write_to_lake,
)
from tests.awkward_tables import FILES_PER_TABLE, generate_edge_case_rows, write_table
from tests.comparing import assert_matches_sql, rows_of

STREAMED_TABLES = ("broker_messages", "people_updates", "run_metrics")
ONE_FILE_PER_BATCH = {"maxFilesPerTrigger": "1"}

SQL_BY_JOB = {
    changes.stream_deduplicate: changes_sql.DISTINCT_RECORDS,
    keyed.kappa_replay: keyed_sql.ACCOUNT_STATES,
    changes.stream_upsert: changes_sql.LATEST_PEOPLE,
    totals.stream_hourly_totals: totals_sql.HOURLY_TOTALS,
    totals.stream_quality_monitor: totals_sql.BAD_MESSAGES_BY_PERIOD,
    totals.stream_threshold_alerts: totals_sql.DAILY_ALERTS,
    totals.stream_silence_alerts: totals_sql.MESSAGE_GAPS,
    layers.lambda_serving_view: layers_sql.SERVED_RECORDS,
}


class Inbox:
    """A copy of the edge-case tables in which the streamed tables are populated one file at a time."""

    def __init__(self, source: str, target_dir: Path):
        self.source = Path(source)
        self.folder = target_dir
        self.data_dir = str(target_dir)
        ignore_streamed_tables = shutil.ignore_patterns(
            *[f"{name}.parquet" for name in STREAMED_TABLES]
        )
        shutil.copytree(source, target_dir, ignore=ignore_streamed_tables)
        for name in STREAMED_TABLES:
            (target_dir / f"{name}.parquet").mkdir()

    def deliver(self, *file_numbers: int) -> None:
        for name in STREAMED_TABLES:
            for file_number in file_numbers:
                shutil.copy(
                    self.source / f"{name}.parquet" / f"part-{file_number}.parquet",
                    self.folder / f"{name}.parquet",
                )


@pytest.fixture
def inbox(awkward_dir, tmp_path) -> Inbox:
    return Inbox(awkward_dir, tmp_path / "inbox")


def delete_last_commit(base_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    (commits_dir,) = base_dir.rglob("commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdecimal()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_is_idempotent_across_restarts_and_batch_replays(
    spark, inbox, tmp_path, job
):
    lake_dir = tmp_path / "lake"
    inbox.deliver(2)
    job(spark, inbox.data_dir, str(lake_dir))
    inbox.deliver(0)
    job(spark, inbox.data_dir, str(lake_dir))
    delete_last_commit(lake_dir)
    inbox.deliver(1)
    assert_matches_sql(
        job(spark, inbox.data_dir, str(lake_dir)), SQL_BY_JOB[job], inbox.data_dir
    )


@pytest.mark.parametrize(
    "job",
    [job for job in SQL_BY_JOB if job.__module__.startswith("lakeward.streaming")],
    ids=lambda job: job.__name__,
)
def test_job_starts_with_empty_source(spark, inbox, job):
    assert job(spark, inbox.data_dir).count() == (
        len(generate_edge_case_rows("people")) if job is changes.stream_upsert else 0
    )


def test_replay_overwrites_table_built_from_other_messages(
    spark, inbox, awkward_dir, tmp_path
):
    lake_dir = str(tmp_path / "lake")
    keyed.kappa_replay(spark, awkward_dir, lake_dir)
    inbox.deliver(0)
    replayed_df = keyed.kappa_replay(
        spark, inbox.data_dir, lake_dir, progress_dir=str(tmp_path / "fresh")
    )
    assert_matches_sql(replayed_df, keyed_sql.ACCOUNT_STATES, inbox.data_dir)


def test_updates_with_null_key_are_quarantined(spark, awkward_dir, tmp_path):
    changes.stream_upsert(spark, awkward_dir, str(tmp_path))
    quarantined_df = read_dataset(spark, str(tmp_path / "updates_without_key")).drop(
        "batch_id"
    )
    assert_matches_sql(
        quarantined_df,
        "SELECT * FROM people_updates WHERE person_id IS NULL",
        awkward_dir,
    )


def test_stream_upsert_leaves_shared_directory_empty(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "_shared_folder", lambda _: str(tmp_path / "shared"))
    changes.stream_upsert(spark, awkward_dir, str(tmp_path / "lake"))
    assert not list((tmp_path / "shared").iterdir())


def test_batched_dataset_rejects_second_stream(spark, awkward_dir, tmp_path):
    metrics_df = stream_table(spark, awkward_dir, "run_metrics")
    dataset = BatchedDataset(spark, str(tmp_path / "rows"))
    run_available_now(
        write_foreach_batch(metrics_df, str(tmp_path / "one"), dataset.write)
    )
    with pytest.raises(StreamingQueryException, match="belongs to another stream"):
        run_available_now(
            write_foreach_batch(
                metrics_df.limit(1), str(tmp_path / "other"), dataset.write
            )
        )
    assert dataset.read(metrics_df.schema).count() == len(
        generate_edge_case_rows("run_metrics")
    )


def test_deduplication_reads_only_date_partitions_in_batch(spark, tmp_path):
    dedup_state = PartedBatches(spark, str(tmp_path))
    schema = "n int, part string"
    dedup_state.write(
        create_local_df(spark, [(1, "2025-03-01"), (2, "2025-03-02")], schema), 0
    )
    batch_df = create_local_df(
        spark, [(2, "2025-03-02"), (3, "2025-03-02"), (4, "2025-03-03")], schema
    )
    new_df = changes.unseen(batch_df, dedup_state, 1, ["n"])
    assert rows_of(new_df.select("n")) == [(3,), (4,)]
    assert {Path(file).parents[1].name for file in new_df.inputFiles()} == {
        "part=2025-03-02"
    }


def test_only_new_subscription_skips_existing_messages(spark, tmp_path):
    rows = generate_edge_case_rows("broker_messages")
    output_path = str(tmp_path / "received")

    def subscribe():
        messages_df = read_archive(
            spark, get_table_path(str(tmp_path), "broker_messages")
        )
        return subscribe_at_latest(messages_df, output_path, str(tmp_path / "progress"))

    write_table(tmp_path, "broker_messages", rows[:10])
    subscription = subscribe()
    write_table(tmp_path, "broker_messages", rows[10:15], first_file=1)
    run_available_now(subscription)
    write_table(tmp_path, "broker_messages", rows[15:22], first_file=2)
    run_available_now(subscribe())
    received_rows = read_dataset(spark, output_path, MESSAGES_SCHEMA).collect()
    assert sorted(row.msg_offset for row in received_rows) == sorted(
        row[4] for row in rows[10:22]
    )


def test_observed_counts_are_summed_across_batches(spark, awkward_dir, tmp_path):
    messages_df = read_archive(
        spark,
        get_table_path(awkward_dir, "broker_messages"),
        options=ONE_FILE_PER_BATCH,
    )
    observed_df = messages_df.observe("written", count("*").alias("rows"))
    metrics = run_available_now(
        write_to_lake(observed_df, str(tmp_path / "lake"), str(tmp_path / "progress"))
    )
    assert metrics == {"rows": len(generate_edge_case_rows("broker_messages"))}


def test_failing_stream_raises_and_stops(spark, awkward_dir, tmp_path):
    with pytest.raises(StreamingQueryException):
        run_available_now(
            write_foreach_batch(
                stream_table(spark, awkward_dir, "run_metrics"),
                str(tmp_path),
                lambda df, batch_id: 1 / 0,
            )
        )
    assert not spark.streams.active


def test_preview_collects_rows_from_multiple_batches(spark, tmp_path):
    write_table(
        tmp_path,
        "broker_messages",
        generate_edge_case_rows("broker_messages")[:30],
        files=10,
    )
    messages_df = read_archive(
        spark,
        get_table_path(str(tmp_path), "broker_messages"),
        options=ONE_FILE_PER_BATCH,
    )
    assert preview(messages_df, str(tmp_path / "progress"), rows=7).count() == 7


def test_console_sink_prints_each_batch(spark, awkward_dir, capsys):
    messages_df = read_archive(
        spark,
        get_table_path(awkward_dir, "broker_messages"),
        options=ONE_FILE_PER_BATCH,
    )
    run_available_now(write_to_console(messages_df, rows=2))
    assert capsys.readouterr().out.count("only showing top 2 rows") == FILES_PER_TABLE
