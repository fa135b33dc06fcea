"""Tests for path-based lake tables across loads, merges and failures, and for the files that jobs persist."""

import time
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from lakeward import workspace
from lakeward.frames import create_local_df
from lakeward.functions.privacy import digest
from lakeward.operators import merge
from lakeward.operators.merge import upsert_path
from lakeward.operators.tracking import create_run_log
from lakeward.plans import curation, load, monitoring, privacy, retention, upserts
from lakeward.plans.load import LoadSettings
from lakeward.sinks.catalog import publish
from lakeward.sinks.lake import store, store_table, write_dataset
from lakeward.sinks.snapshots import SnapshotTable
from lakeward.sources.configured import open_batch
from lakeward.sources.lake import read_dataset
from tests.awkward_tables import HOT_ID
from tests.comparing import rows_of
from tests.test_load_and_storage import read_stored_text

SCHEMA = "k int, v string"


@pytest.fixture
def shared(tmp_path, monkeypatch):
    shared_dir = tmp_path / "shared"
    shared_dir.mkdir()
    monkeypatch.setattr(workspace, "_shared_folder", lambda _: str(shared_dir))
    return shared_dir


def run_load(spark, df, lake_dir):
    df.createOrReplaceTempView("delivery")
    source_config = {"type": "table", "params": {"name": "delivery"}}
    settings = replace(
        LoadSettings.for_tables("unused", lake_dir),
        batch_source=source_config,
        batch_protection={},
    )
    with create_run_log(spark, lake_dir, "load") as log:
        load.load_batch(spark, settings, log)
    return log


@pytest.mark.parametrize(
    ("write", "table_format"), [(store, "parquet"), (store_table, "orc")]
)
def test_table_path_supports_write_upsert_append_read_and_publish(
    spark, tmp_path, write, table_format
):
    path = str(tmp_path / "table")
    write(
        create_local_df(spark, [(1, "a"), (2, "b")], SCHEMA), path, ["v"], table_format
    )
    upsert_path(
        path, create_local_df(spark, [(2, "x"), (3, "c")], SCHEMA), "k", table_format
    )
    write_dataset(create_local_df(spark, [(4, "d")], SCHEMA), path, "append")
    for params in ({"path": path}, {"path": path, "schema": SCHEMA}):
        source_df = open_batch(spark, {"type": "lake", "params": params})
        assert rows_of(source_df) == [(1, "a"), (2, "x"), (3, "c"), (4, "d")]
    assert SnapshotTable(spark, path).partition_columns() == ["v"]
    assert rows_of(
        publish(source_df, "one_path", table_format, str(tmp_path / "catalog"))
    ) == rows_of(source_df)


def test_delta_upsert_delegates_to_native_merge(spark, monkeypatch):
    merge_calls = []
    monkeypatch.setattr(
        merge, "upsert_delta", lambda path, source, key: merge_calls.append((path, key))
    )
    upsert_path("/lake/people", create_local_df(spark, [], SCHEMA), "k", "delta")
    assert merge_calls == [("/lake/people", "k")]


def test_unavailable_table_format_raises(spark, awkward_dir):
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        curation.lake_table_corrections(spark, awkward_dir, table_format="delta")


def test_failed_load_preserves_existing_rows_and_logs_lineage(spark, tmp_path):
    lake_dir = str(tmp_path)
    run_load(spark, spark.range(3), lake_dir)
    with pytest.raises(PySparkException, match="broke off"):
        run_load(
            spark,
            spark.range(5).select(raise_error("broke off").cast("long").alias("id")),
            lake_dir,
        )
    assert rows_of(read_dataset(spark, f"{lake_dir}/batch_data")) == [(0,), (1,), (2,)]
    lineage_df = read_dataset(spark, f"{lake_dir}/logs/lineage_log.parquet").select(
        "operation", "row_count"
    )
    assert rows_of(lineage_df) == [
        ("batch_ingestion", 3),
        ("batch_ingestion", 5),
        ("store", 3),
    ]


def test_ingestion_duration_includes_source_latency(spark, tmp_path):
    def delay_batches(batches):
        time.sleep(2)
        yield from batches

    log = run_load(
        spark,
        spark.range(1, numPartitions=1).mapInArrow(delay_batches, "id long"),
        str(tmp_path),
    )
    assert log.stored_metric("batch_ingestion_duration") > 2


@pytest.mark.parametrize(
    "job",
    [
        upserts.people_upsert,
        upserts.protected_upsert,
        upserts.upsert_and_publish,
        upserts.upsert_batches_in_order,
        retention.retention_erasure,
    ],
    ids=lambda job: job.__name__,
)
def test_pii_jobs_clean_up_temp_tables_and_limit_retained_snapshots(
    spark, awkward_dir, tmp_path, shared, job
):
    job(spark, awkward_dir, str(tmp_path / "lake"))
    assert not list(shared.iterdir())
    assert len(list(tmp_path.glob("lake/*/lake_state=*"))) <= upserts.RETAINED_SNAPSHOTS


def test_conflict_check_leaves_no_temp_data(spark, awkward_dir, shared):
    assert not upserts.upsert_conflict_check(spark, awkward_dir).isEmpty()
    assert not list(shared.iterdir())


def test_rejects_only_batches_with_duplicate_keys(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path)).create_if_absent(
        create_local_df(spark, [], "person_id bigint")
    )
    updates_df = create_local_df(
        spark,
        [(1, 7), (2, 8), (2, 8), (3, None), (3, None)],
        "batch_no int, person_id bigint",
    )
    assert upserts.find_rejected_batches(table, updates_df) == [2]
    assert rows_of(table.read()) == [(7,), (None,), (None,)]


def test_curated_load_quarantines_rows_from_every_source_and_stores_no_plaintext_ids(
    spark, awkward_dir, tmp_path
):
    curation.all_sources_curated_load(spark, awkward_dir, str(tmp_path))
    quarantine_df = read_dataset(
        spark, str(tmp_path / "deliveries" / "dataset=quarantine")
    )
    assert rows_of(quarantine_df.select("source").distinct()) == [
        ("api",),
        ("batch",),
        ("csv",),
        ("stream",),
    ]
    assert (
        read_dataset(spark, str(tmp_path / "logs" / "lineage_log.parquet")).count() == 5
    )
    assert HOT_ID not in read_stored_text(tmp_path)


def test_salt_rotation_does_not_persist_salts_or_plaintext_ids(spark, tmp_path, shared):
    # The salts and IDs are synthetic test values.
    ids_df = create_local_df(spark, [("CLEAR-1",), ("CLEAR-2",)], "id string")
    original_df, expected_df = (
        ids_df.select(digest(col("id"), salt).alias("id"))
        for salt in ("old-salt", "new-salt")
    )
    rotated_df = privacy.rotate_salt(
        original_df, "id", ids_df, "old-salt", "new-salt", str(tmp_path / "rotated")
    )
    assert rows_of(rotated_df.select("id")) == rows_of(expected_df)
    assert not any(
        secret in read_stored_text(tmp_path) for secret in ("CLEAR", "-salt")
    )


def test_learned_alert_bounds_are_persisted(spark, awkward_dir, tmp_path):
    report_df = monitoring.learned_alert_bounds(spark, awkward_dir, str(tmp_path))
    (output_dir,) = [path for path in tmp_path.iterdir() if path.name != "logs"]
    key_columns = ["job_name", "metric"]
    assert rows_of(
        read_dataset(spark, str(output_dir)).select(*key_columns)
    ) == rows_of(report_df.select(*key_columns))
