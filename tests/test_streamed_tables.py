"""Batch writes, streams and merges share one table path, and all readers see the same committed batches."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count, lit, raise_error

from lakeward import cli, files
from lakeward.definitions import SchemaMismatch
from lakeward.frames import create_local_df
from lakeward.operators.merge import upsert_path
from lakeward.plans import load
from lakeward.sinks import snapshots
from lakeward.sinks.batches import BatchedDataset, StreamOwnershipError
from lakeward.sinks.lake import (
    compact_table,
    publish_table,
    store,
    store_table,
    write_dataset,
)
from lakeward.sinks.snapshots import ConcurrentModificationError, SnapshotTable
from lakeward.sources.lake import COMMIT_MARKER_FOLDER, read_dataset
from lakeward.sources.tables import stream_files
from lakeward.streaming.sinks import run_available_now, land, write_to_lake
from tests.comparing import rows_of
from tests.test_load_and_storage import read_stored_text
from tests.test_streams import delete_last_commit

SCHEMA = "k bigint, v string"


class LandingFixture:
    """A target table and a file stream that can be ingested into it."""

    def __init__(self, spark, base_dir: Path):
        self.spark, self.folder = spark, base_dir
        self.path = str(base_dir / "a table")
        self.progress = str(base_dir / "progress")
        (base_dir / "inbox").mkdir()
        self.stream = stream_files(spark, str(base_dir / "inbox"), SCHEMA)

    def frame(self, *rows):
        return create_local_df(self.spark, rows, SCHEMA)

    def deliver(self, *rows) -> None:
        table = pa.table(list(map(list, zip(*rows))), ["k", "v"])
        pq.write_table(table, self.folder / "inbox" / f"{rows[0][0]}.parquet")

    def land(self, *rows) -> None:
        if rows:
            self.deliver(*rows)
        land(self.stream, self.path, self.progress)

    def rows(self):
        return rows_of(read_dataset(self.spark, self.path).select("k", "v"))

    def rows_by_name(self, view_name: str):
        return rows_of(self.spark.newSession().sql(f"SELECT * FROM {view_name}"))


@pytest.fixture
def landing(spark, tmp_path) -> LandingFixture:
    return LandingFixture(spark, tmp_path)


def by_the_file_sink(landing: LandingFixture) -> None:
    store(landing.frame((1, "007")), str(landing.folder / "earlier"))
    writer = stream_files(
        landing.spark, str(landing.folder / "earlier"), SCHEMA
    ).writeStream.partitionBy("v")
    run_available_now(
        writer.options(
            path=landing.path, checkpointLocation=str(landing.folder / "other progress")
        )
    )


INITIAL_TABLE_SETUPS = {
    "a table": lambda landing: store_table(
        landing.frame((1, "007")), landing.path, ["v"]
    ),
    "a bucketed table": lambda landing: store_table(
        landing.frame((1, "007")), landing.path, bucket_by=["k"]
    ),
    "plain files": lambda landing: store(
        landing.frame((1, "007")), landing.path, ["v"]
    ),
    "a stream": lambda landing: landing.land((1, "007")),
    "numbered batches": lambda landing: BatchedDataset(
        landing.spark, landing.path
    ).write(landing.frame((1, "007")), 0),
    "a file sink's log": by_the_file_sink,
}


@pytest.mark.parametrize("beginning", INITIAL_TABLE_SETUPS)
def test_same_path_supports_streams_merges_and_batch_writes(landing, beginning):
    INITIAL_TABLE_SETUPS[beginning](landing)
    landing.land((2, "secret"), (3, "c"))
    assert landing.rows() == [(1, "007"), (2, "secret"), (3, "c")]
    upsert_path(
        landing.path,
        landing.frame((2, None), (4, "d")).withColumn("batch_id", lit(0)),
        "k",
    )
    write_dataset(landing.frame((5, "e")), landing.path, "append")
    delete_last_commit(Path(landing.progress))
    landing.land((6, "f"))
    assert landing.rows() == [
        (1, "007"),
        (2, None),
        (3, "c"),
        (4, "d"),
        (5, "e"),
        (6, "f"),
    ]

    write_dataset(landing.frame((7, "g")), landing.path)
    delete_last_commit(Path(landing.progress))
    landing.land((8, "h"))
    assert landing.rows() == [(7, "g"), (8, "h")]


def test_stream_with_mismatched_schema_is_rejected_before_checkpointing(landing):
    store_table(landing.frame().withColumn("v", lit(1)), landing.path)
    with pytest.raises(SchemaMismatch, match="column v"):
        landing.land((1, "a"))
    assert not Path(landing.progress).exists()


def test_uncommitted_batch_is_not_visible_by_path_or_view(landing, monkeypatch):
    landing.land((1, "a"))
    view_name = publish_table(landing.spark, landing.path, "unfinished")
    original_mark = files.mark

    def fail_before_commit_marker(spark, path):
        if COMMIT_MARKER_FOLDER in path:
            raise OSError("crashed")
        original_mark(spark, path)

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patched.setattr(files, "mark", fail_before_commit_marker)
        landing.land((2, "half"))
    assert "half" in read_stored_text(Path(landing.path))
    assert landing.rows() == landing.rows_by_name(view_name) == [(1, "a")]
    landing.land()
    assert landing.rows() == landing.rows_by_name(view_name) == [(1, "a"), (2, "half")]


def test_replayed_batch_preserves_files_used_by_existing_readers(landing):
    landing.land((1, "a"))
    pre_replay_df = read_dataset(landing.spark, landing.path)
    delete_last_commit(Path(landing.progress))
    landing.land()
    assert rows_of(pre_replay_df) == landing.rows() == [(1, "a")]


def test_long_running_stream_prunes_commit_markers_and_retains_all_batches(
    landing, monkeypatch
):
    monkeypatch.setattr(snapshots, "KEPT_MARKERS", 2)
    table = SnapshotTable(landing.spark, landing.path)
    table.append(landing.frame((9, "quiet")), "quiet", 0)
    assert [
        table.append(landing.frame((k, "busy")), "busy", k) for k in (0, 1, 2, 3, 0)
    ] == [*[True] * 4, False]
    assert [k for k, _ in landing.rows()] == [0, 1, 2, 3, 9]
    markers = Path(landing.path).glob(f"*/{COMMIT_MARKER_FOLDER}/[!.]*")
    assert sorted(path.name for path in markers) == ["busy=2", "busy=3", "quiet=0"]


def test_reading_batched_dataset_by_path_returns_only_committed_batches(landing):
    dataset = BatchedDataset(landing.spark, landing.path)
    dataset.write(landing.frame((1, "a")), 0)
    shutil.copytree(f"{landing.path}/batch_id=0", f"{landing.path}/batch_id=1")
    dataset.write(landing.frame((9, "repeated")), 0)
    assert landing.rows() == [(1, "a")]
    upsert_path(landing.path, read_dataset(landing.spark, landing.path), "k")
    with pytest.raises(StreamOwnershipError):
        dataset.write(landing.frame((2, "unseen")), 1)


def test_merges_and_compaction_preserve_rows_from_running_stream(landing):
    store_table(landing.frame(), landing.path)
    query = (
        write_to_lake(landing.stream, landing.path, landing.progress)
        .trigger(processingTime="50 milliseconds")
        .start()
    )
    try:
        for k in range(1, 5):
            write_dataset(
                landing.frame((k, "streamed")), str(landing.folder / "inbox"), "append"
            )
            upsert_path(landing.path, landing.frame((-k, "merged")), "k")
        query.processAllAvailable()
        compact_table(landing.spark, landing.path)
    finally:
        query.stop()
    assert sorted(k for k, _ in landing.rows()) == [-4, -3, -2, -1, 1, 2, 3, 4]
    assert len(read_dataset(landing.spark, landing.path).inputFiles()) == 1


def test_append_is_retried_after_concurrent_snapshot_commit(landing, monkeypatch):
    store_table(landing.frame((1, "a")), landing.path)
    original_write_files = snapshots.write_files

    def write_with_concurrent_upsert(*args):
        monkeypatch.undo()
        original_write_files(*args)
        with ThreadPoolExecutor(1) as pool:
            pool.submit(
                upsert_path, landing.path, landing.frame((1, "merged")), "k"
            ).result()

    monkeypatch.setattr(snapshots, "write_files", write_with_concurrent_upsert)
    write_dataset(landing.frame((2, "b")), landing.path, "append")
    assert landing.rows() == [(1, "merged"), (2, "b")]


def test_rewrite_fails_on_concurrent_append(landing):
    table = SnapshotTable(landing.spark, landing.path).create_if_absent(
        landing.frame((1, "a"))
    )

    def truncate_with_concurrent_append(rows):
        table.append(landing.frame((2, "b")), "another process", 0)
        return rows.limit(0)

    with pytest.raises(ConcurrentModificationError):
        table.rewrite(truncate_with_concurrent_append)
    assert landing.rows() == [(1, "a"), (2, "b")]


def test_complete_mode_overwrites_table_and_update_mode_is_rejected(landing):
    counts_df = landing.stream.groupBy("v").agg(count("*").alias("k"))
    for row in ((1, "a"), (2, "a")):
        landing.deliver(row)
        run_available_now(
            write_to_lake(counts_df, landing.path, landing.progress, "complete")
        )
    assert landing.rows() == [(2, "a")]
    with pytest.raises(ValueError, match="update"):
        write_to_lake(counts_df, landing.path, landing.progress, "update")


@pytest.mark.parametrize("partition_by", [[], ["v"]], ids=len)
def test_published_view_reflects_every_change_without_copying_data(
    landing, partition_by
):
    spark = landing.spark
    path = landing.path
    warehouse = landing.folder / "catalog"
    store_table(landing.frame((1, "007")), path, partition_by)
    view_name = publish_table(
        spark, path, "current", f"serving_{len(partition_by)}", str(warehouse)
    )
    operations = [
        lambda: None,
        lambda: write_dataset(landing.frame((2, "010")), path),
        lambda: landing.land((3, "7")),
        lambda: upsert_path(path, landing.frame((3, None)), "k"),
        lambda: write_dataset(landing.frame((4, "a/b")), path, "append"),
        lambda: SnapshotTable(spark, path).expire(),
    ]
    for operation in operations:
        operation()
        assert (
            landing.rows_by_name(view_name)
            == rows_of(spark.table(view_name))
            == landing.rows()
        )
    assert landing.rows() == [(2, "010"), (3, None), (4, "a/b")]
    store_table(spark.range(1), path, redefine=True)
    assert landing.rows_by_name(view_name) == [(0,)]
    assert not list(warehouse.rglob("*.parquet"))


def test_failed_overwrite_preserves_view_and_leaves_no_orphan_files(landing):
    store_table(landing.frame((1, "a")), landing.path)
    view_name = publish_table(landing.spark, landing.path, "survivor")
    with pytest.raises(Exception, match="broke off"):
        write_dataset(
            landing.spark.range(1).select(
                raise_error("broke off").cast("long").alias("k")
            ),
            landing.path,
        )
    assert landing.rows_by_name(view_name) == [(1, "a")]
    assert len(list(Path(landing.path).glob("lake_state=*"))) == 1


def test_dropped_or_reassigned_view_is_not_refreshed(landing):
    spark = landing.spark
    other_path = str(landing.folder / "other")
    for path in (landing.path, other_path):
        store_table(landing.frame((1, path)), path)
        publish_table(spark, path, "given_away")
    spark.sql(f"DROP VIEW {publish_table(spark, landing.path, 'dropped')}")
    store_table(landing.frame((2, "b")), landing.path)
    assert landing.rows_by_name("given_away") == [(1, other_path)]
    assert not spark.catalog.tableExists("dropped")


def test_direct_parquet_read_returns_current_rows_or_fails(landing):
    def read_parquet_directly():
        return rows_of(
            landing.spark.read.schema(SCHEMA).parquet(landing.path).select("k", "v")
        )

    store_table(landing.frame((1, "overwritten")), landing.path)
    landing.land((2, "b"))
    assert read_parquet_directly() == landing.rows()
    store_table(landing.frame((3, "c")), landing.path)
    with pytest.raises(Exception, match="CONFLICTING"):
        read_parquet_directly()
    assert SnapshotTable(landing.spark, landing.path).expire() == []
    assert read_parquet_directly() == [(3, "c")]
    assert "overwritten" not in read_stored_text(Path(landing.path))


def test_stale_files_from_other_runs_are_listed_but_not_deleted(
    landing, monkeypatch, capsys
):
    landing.frame((1, "a")).write.partitionBy("v").parquet(landing.path)
    upsert_path(landing.path, landing.frame((2, "b")), "k")
    monkeypatch.setattr(snapshots, "_written", set())
    for k in (3, 4):
        upsert_path(landing.path, landing.frame((k, "c")), "k")
    stale_paths = SnapshotTable(landing.spark, landing.path).expire()
    assert [Path(path).name for path in stale_paths] == ["lake_state=1", "v=a"]
    cli.main(["stale", landing.path])
    assert capsys.readouterr().out.splitlines() == stale_paths
    assert len(landing.rows()) == 4


def test_load_publishes_both_tables_and_requires_redefine_to_change_schema(
    spark, awkward_dir, tmp_path
):
    settings = replace(
        load.LoadSettings.for_tables(awkward_dir, str(tmp_path)), share_in="loaded"
    )
    simulated_settings = replace(
        settings, batch_source={"type": "simulated", "params": {"num_records": 7}}
    )
    row_counts = dict(
        load.load_and_report(spark, settings).select("dataset", "row_count").collect()
    )
    assert {
        name: spark.newSession().table(f"loaded.{name}").count() for name in row_counts
    } == row_counts
    with pytest.raises(SchemaMismatch, match="timestamp"):
        load.load_and_report(spark, simulated_settings)
    load.load_and_report(
        spark, replace(simulated_settings, redefine=True, share_in=None)
    )
    assert spark.newSession().table("loaded.batch_data").count() == 7
