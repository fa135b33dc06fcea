"""Tests for upserts and the underlying snapshot table."""

import random
import re
from collections import Counter
from functools import partial
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql.functions import lit, raise_error, upper

from lakeward import definitions
from lakeward.frames import create_local_df
from lakeward.operators.merge import (
    DuplicateMergeKeyError,
    get_latest_changes,
    merge_into,
    upsert,
    upsert_delta,
)
from lakeward.plans.upserts import apply_batches
from lakeward.sinks import snapshots
from lakeward.sinks.snapshots import SnapshotTable
from tests.comparing import rows_of
from tests.test_query_plans import count_operators, get_query_plan

SCHEMA = "k int, v string"


@pytest.fixture
def table_of(spark, tmp_path):
    def create_table(rows, schema=SCHEMA):
        return SnapshotTable(spark, str(tmp_path / "table")).create_if_absent(
            create_local_df(spark, rows, schema)
        )

    return create_table


@pytest.mark.parametrize(
    ("target", "source", "merged", "updated", "inserted"),
    [
        pytest.param(
            [(1, "a"), (2, "b")],
            [(2, "x"), (3, "c")],
            [(1, "a"), (2, "x"), (3, "c")],
            1,
            1,
            id="plain",
        ),
        pytest.param([(2, "b")], [(2, None)], [(2, None)], 1, 0, id="null overwrites"),
        pytest.param(
            [(None, "a")],
            [(None, "b")] * 2,
            [(None, "a"), (None, "b"), (None, "b")],
            0,
            2,
            id="null keys",
        ),
        pytest.param(
            [(4, "a"), (4, "b")],
            [(4, "x")],
            [(4, "x"), (4, "x")],
            2,
            0,
            id="repeated target key",
        ),
        pytest.param([], [(1, "a")], [(1, "a")], 0, 1, id="empty target"),
        pytest.param([(1, "a")], [], [(1, "a")], 0, 0, id="empty source"),
    ],
)
def test_upsert(spark, table_of, target, source, merged, updated, inserted):
    table = table_of(target)
    counts = upsert(table, create_local_df(spark, source, SCHEMA), "k")
    assert rows_of(table.read()) == merged
    assert counts == {
        "updated": updated,
        "inserted": inserted,
        "table_rows": len(merged),
    }


def test_upsert_is_idempotent(spark, table_of, as_if_large):
    table = table_of([(1, "a"), (2, "b")])
    source_df = create_local_df(spark, [(2, "x"), (3, "c")], SCHEMA)
    for _ in range(2):
        upsert(table, source_df, "k")
        assert rows_of(table.read()) == [(1, "a"), (2, "x"), (3, "c")]


def test_upsert_resolves_columns_by_name_and_casts_to_target_schema(spark, table_of):
    table = table_of([(1, "a")])
    upsert(
        table,
        create_local_df(spark, [("extra", "x", 1)], "other string, v string, k bigint"),
        "k",
    )
    assert table.read().dtypes == [("k", "int"), ("v", "string")]
    assert rows_of(table.read()) == [(1, "x")]


def test_duplicate_source_key_raises_and_leaves_table_unchanged(spark, table_of):
    table = table_of([(1, "a")])
    with pytest.raises(DuplicateMergeKeyError):
        upsert(table, create_local_df(spark, [(1, "x"), (1, "x")], SCHEMA), "k")
    assert rows_of(table.read()) == [(1, "a")]


def test_merge_write_failure_leaves_table_unchanged(spark, table_of):
    table = table_of([(1, "a")])
    failing_df = spark.range(1).select(
        lit(2).alias("k"), raise_error("disk full").cast("string").alias("v")
    )
    with pytest.raises(Exception, match="disk full"):
        merge_into(table, failing_df, "k")
    assert rows_of(table.read()) == [(1, "a")]
    upsert(table, create_local_df(spark, [(2, "b")], SCHEMA), "k")
    assert rows_of(table.read()) == [(1, "a"), (2, "b")]


def test_merge_ignores_stale_updates(spark, table_of):
    table = table_of([(1, "b"), (2, "b"), (3, None), (4, "b")])
    merge_into(
        table,
        create_local_df(spark, [(1, "a"), (2, "c"), (3, "a"), (4, None)], SCHEMA),
        "k",
        only_if_later=["v"],
    )
    assert rows_of(table.read()) == [(1, "b"), (2, "c"), (3, "a"), (4, "b")]


def test_reads_have_snapshot_isolation(spark, table_of):
    table = table_of([(1, "a")])
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("v", upper("v")))
    assert (rows_of(snapshot_df), rows_of(table.read())) == ([(1, "a")], [(1, "A")])


def test_writer_expires_only_its_own_snapshots_beyond_retention_limit(spark, table_of):
    table = SnapshotTable(spark, table_of([(0, "earlier run")]).path, keep=2)
    for version in range(1, 5):
        table.replace(
            create_local_df(spark, [(version, "own")], SCHEMA),
            partial(dict, number=version),
        )
    assert [metadata.get("number") for metadata in table.notes()] == [None, 3, 4]
    assert rows_of(table.read()) == [(4, "own")]


def test_upsert_into_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        upsert(
            SnapshotTable(spark, str(tmp_path / "absent")),
            create_local_df(spark, [], SCHEMA),
            "k",
        )


def test_get_latest_changes_keeps_distinct_null_key_rows(spark):
    changes_df = create_local_df(
        spark, [(1, 1), (1, 2), (None, 3), (None, 3), (None, 4)], "k int, no int"
    )
    assert rows_of(get_latest_changes(changes_df, ["k"], ["no"])) == [
        (1, 2),
        (None, 3),
        (None, 4),
    ]


def test_apply_batches_resumes_without_reprocessing(spark, table_of):
    table = table_of([], "person_id bigint, salary decimal(12,2)")
    schema = "update_id bigint, batch_no int, person_id bigint, salary decimal(12,2)"
    updates_df = create_local_df(
        spark, [(batch_no, batch_no, None, None) for batch_no in (1, 2, 3)], schema
    )
    for max_batches, expected_count in ((1, 1), (1, 2), (None, 3), (None, 3)):
        apply_batches(SnapshotTable(spark, table.path), updates_df, max_batches)
        assert table.read().count() == expected_count
    assert [metadata.get("batch_no") for metadata in table.notes()] == [None, 1, 2, 3]
    table.replace(table.read())
    apply_batches(table, updates_df)
    assert table.read().count() == 3


def test_delta_merge_statement_parses_with_special_characters_in_identifiers(spark):
    source_df = create_local_df(spark, [(1,)], "`odd {key}``` int")
    with pytest.raises(AnalysisException) as exc_info:
        upsert_delta("/lake/{odd} `table`", source_df, "odd {key}`")
    assert not isinstance(exc_info.value, ParseException)


@pytest.fixture
def merge_plans(monkeypatch) -> list[str]:
    """Capture the query plan of each table write, or a placeholder if the data is not already bucketed."""
    plans, original_write = [], snapshots.write_files

    def capture_and_write(df, *args, in_buckets=False):
        plans.append(get_query_plan(df) if in_buckets else "dealt into buckets again")
        original_write(df, *args, in_buckets=in_buckets)

    monkeypatch.setattr(snapshots, "write_files", capture_and_write)
    return plans


@pytest.mark.parametrize("partition_by", [[], ["v"]], ids=len)
def test_merge_does_not_shuffle_bucketed_target(
    spark, tmp_path, as_if_large, merge_plans, partition_by
):
    rng = random.Random(1)
    table = SnapshotTable(spark, str(tmp_path))
    expected, null_key_rows = {(k, k % 3): "007" for k in range(60)}, []
    schema = "k int, j int, v string"
    initial_df = create_local_df(
        spark, [(*key, v) for key, v in expected.items()], schema
    )
    table.replace(
        initial_df, partition_by=partition_by, bucket_by=["k", "j"], buckets=4
    )
    for batch_no in range(3):
        table.append(create_local_df(spark, [(100 + batch_no, 0, "x")], schema))
        changes = {
            (k, k % 3): rng.choice(["7", "x", None]) for k in rng.sample(range(90), 30)
        } | {(100, 0): "y"}
        null_key_rows.append((None, batch_no, "x"))
        source_df = create_local_df(
            spark,
            [*[(*key, v) for key, v in changes.items()], null_key_rows[-1]],
            schema,
        )
        upsert(table, source_df, ["j", "k"])
        expected |= {(100 + batch_no, 0): "x"} | changes
        assert Counter(rows_of(table.read())) == Counter(
            [(*key, v) for key, v in expected.items()] + null_key_rows
        )

        plan = merge_plans[-1]
        assert "Bucketed: true" in plan and count_operators(plan, "Scan parquet") == 1
        (shuffled_columns,) = re.findall(r"Exchange\nInput \[\d+\]: (.*)", plan)
        assert "_offer" in shuffled_columns and "_held" not in shuffled_columns
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("lakeward")
    ]


def test_merge_writes_one_sorted_file_per_bucket_and_rebuckets_as_table_grows(
    spark, tmp_path, monkeypatch
):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(0, 3000, 2), bucket_by=["id"], buckets=2)
    upsert(table, spark.range(3000), "id")
    ids_per_file = [
        pq.ParquetFile(urlparse(file).path).read()["id"].to_pylist()
        for file in table.read().inputFiles()
    ]
    assert len(ids_per_file) == 2 and all(ids == sorted(ids) for ids in ids_per_file)

    monkeypatch.setattr(definitions, "BUCKET_BYTES", 500)
    for end in (3100, 3200):
        upsert(table, spark.range(2900, end), "id")
        assert table.content().definition.buckets == len(table.read().inputFiles()) > 4
        assert rows_of(table.read()) == rows_of(spark.range(end))
