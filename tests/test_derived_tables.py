"""Tests for incremental reads, compaction with concurrent writers, and derived table refreshes."""

import random
import re
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from lakeward import definitions
from lakeward.frames import create_local_df
from lakeward.operators import derived
from lakeward.operators.derived import RefreshResult
from lakeward.operators.merge import merge_into, upsert_path
from lakeward.sinks import snapshots
from lakeward.sinks.lake import (
    compact_table,
    evolve_table,
    publish_table,
    store_table,
    write_dataset,
)
from lakeward.sinks.snapshots import ConcurrentModificationError, SnapshotTable
from lakeward.sources.lake import get_batch_folder, read_dataset, read_increment
from tests.comparing import rows_of
from tests.conftest import LARGE_DATA_CONFIG, session_settings
from tests.test_streamed_tables import LandingFixture
from tests.test_streams import delete_last_commit

SALES_SCHEMA = "shop string, day int, amount decimal(6,2)"
CHANGE_FEED_SCHEMA = "k int, v int, change_kind string, batch_id long"


@pytest.fixture
def landing(spark, tmp_path) -> LandingFixture:
    return LandingFixture(spark, tmp_path)


def compact_with_concurrent_action(table: SnapshotTable, action) -> None:
    """Compact the table, running `action` to completion in another thread after the table has been read."""
    pending_actions = [action]

    def run_action_and_coalesce(df):
        if pending_actions:
            ThreadPoolExecutor(1).submit(pending_actions.pop()).result(timeout=120)
        return df.coalesce(1)

    table.compact(run_action_and_coalesce)


def test_incremental_read_returns_only_new_complete_batches(landing):
    spark = landing.spark
    table = SnapshotTable(landing.spark, landing.path)
    store_table(landing.frame((1, "a")), landing.path, partition_by=["v"])
    first = read_increment(spark, landing.path)
    assert (rows_of(first.rows), first.is_whole) == ([(1, "a")], True)
    assert read_increment(spark, landing.path, first.position) is None

    landing.land((2, "007"))
    table.append(landing.frame((3, None)))
    landing.frame((9, "unfinished")).write.partitionBy("v").parquet(
        get_batch_folder(table.content().folder, number=2)
    )
    second = read_increment(spark, landing.path, first.position)
    assert (rows_of(second.rows), second.is_whole, len(second.rows.inputFiles())) == (
        [(2, "007"), (3, None)],
        False,
        2,
    )

    upsert_path(landing.path, landing.frame((1, "b")), "k")
    third = read_increment(spark, landing.path, second.position)
    assert (rows_of(third.rows), third.is_whole) == (
        [(1, "b"), (2, "007"), (3, None)],
        True,
    )


@pytest.mark.parametrize(
    "layout", [{"partition_by": ["v"]}, {"bucket_by": ["k"], "buckets": 2}], ids=str
)
def test_writes_during_compaction_are_neither_lost_nor_duplicated(landing, layout):
    spark = landing.spark
    table = SnapshotTable(landing.spark, landing.path)
    store_table(landing.frame((1, "a")), landing.path, **layout)
    table_name = publish_table(spark, landing.path, "compacted")
    stale_position = table.content().position
    landing.land((2, "a"))
    caught_up_position = table.content().position

    def append_rows() -> None:
        landing.land((3, "b"))
        write_dataset(landing.frame((4, "b")), landing.path, "append")

    compact_with_concurrent_action(table, append_rows)
    assert table.expire() == []
    delete_last_commit(landing.folder / "progress")
    landing.land((5, "c"))
    table.append(landing.frame((6, "c")))
    assert (
        landing.rows()
        == landing.rows_by_name(table_name)
        == list(zip(range(1, 7), "aabbcc"))
    )
    assert (
        rows_of(read_increment(spark, landing.path, caught_up_position).rows)
        == landing.rows()[2:]
    )
    assert read_increment(spark, landing.path, stale_position).is_whole


def test_concurrent_merge_commits_and_aborts_compaction(landing):
    store_table(landing.frame((1, "a")), landing.path)
    table = SnapshotTable(landing.spark, landing.path)
    with pytest.raises(ConcurrentModificationError):
        compact_with_concurrent_action(
            table, lambda: upsert_path(landing.path, landing.frame((1, "merged")), "k")
        )
    assert (landing.rows(), table.expire()) == ([(1, "merged")], [])


def test_version_appended_during_compaction_supersedes_older_version(landing):
    table = SnapshotTable(landing.spark, landing.path)
    table.replace(landing.frame((1, "a"), (2, "a")), newest_per=["k"], version="v")
    position = table.content().position
    compact_with_concurrent_action(table, lambda: table.append(landing.frame((1, "b"))))
    assert landing.rows() == [(1, "b"), (2, "a")]
    assert read_increment(landing.spark, landing.path, position).is_whole


@pytest.mark.parametrize(
    ("settings", "layout"),
    [
        ({}, {}),
        (LARGE_DATA_CONFIG, {}),
        (LARGE_DATA_CONFIG, {"bucket_by": ["k"], "buckets": 2}),
    ],
    ids=["looked up", "joined", "bucketed"],
)
def test_merge_delete_removes_matching_rows_and_is_never_inserted(
    spark, tmp_path, settings, layout
):
    target_rows = [(1, 1), (1, 2), (2, 9), (3, 1), (4, 1), (None, 1)]
    changes = [
        (1, 5, True),
        (2, 5, True),
        (3, 5, None),
        (5, 5, True),
        (6, 5, False),
        (None, 5, True),
        (None, 6, False),
    ]
    table = SnapshotTable(spark, str(tmp_path)).create_if_absent(
        create_local_df(spark, target_rows, "k int, at int"), **layout
    )
    with session_settings(spark, settings):
        source_df = create_local_df(spark, changes, "k int, at int, gone boolean")
        counts = merge_into(
            table, source_df, "k", only_if_later=["at"], delete_where=col("gone")
        )
    assert rows_of(table.read()) == [
        (2, 9),
        (3, 5),
        (4, 1),
        (6, 5),
        (None, 1),
        (None, 6),
    ]
    assert counts == {"updated": 1, "inserted": 2, "table_rows": 6}


def test_apply_change_feed_matches_reference_dict(spark, tmp_path, as_if_large):
    feed, mirror = (
        SnapshotTable(spark, str(tmp_path / name)) for name in ("feed", "mirror")
    )
    rng, expected, results = random.Random(5), {}, []
    for batch_id in range(6):
        changes = [(None, 1, "insert", batch_id)]
        for k in rng.sample(range(20), 12):
            if k in expected and rng.random() < 0.5:
                changes.append((k, expected.pop(k), "delete", batch_id))
            else:
                changes.append(
                    (k, batch_id, "update" if k in expected else "insert", batch_id)
                )
                expected[k] = batch_id
        feed.append(
            create_local_df(spark, changes, CHANGE_FEED_SCHEMA).coalesce(1),
            partition_by=["change_kind"],
        )
        if batch_id in (0, 3, 5):
            results += [
                derived.apply_change_feed(feed.path, mirror, ["k"]) for _ in range(2)
            ]
            assert sorted(rows_of(mirror.read())) == sorted(expected.items())
    assert results == [
        "rebuilt",
        "unchanged",
        "advanced",
        "unchanged",
        "advanced",
        "unchanged",
    ]


def test_new_source_columns_propagate_to_derived_table(spark, tmp_path):
    feed, mirror = (
        SnapshotTable(spark, str(tmp_path / name)) for name in ("feed", "mirror")
    )
    feed.append(create_local_df(spark, [(1, 1, "insert", 0)], CHANGE_FEED_SCHEMA))
    derived.apply_change_feed(feed.path, mirror, ["k"])
    evolved_df = create_local_df(
        spark, [(2, 2, "insert", 1, "new")], f"{CHANGE_FEED_SCHEMA}, remark string"
    )
    evolve_table(evolved_df, feed.path)
    feed.append(evolved_df)
    derived.apply_change_feed(feed.path, mirror, ["k"])
    assert rows_of(mirror.read()) == [(1, 1, None), (2, 2, "new")]


class SalesFixture:
    """A source table of random sales and a derived table of aggregates by shop and day."""

    def __init__(self, spark, base_dir):
        self.spark, self.dice = spark, random.Random(7)
        self.source, self.table = (
            SnapshotTable(spark, str(base_dir / name)) for name in ("sales", "totals")
        )
        agg_funcs = {
            "given": derived.count_of,
            "sum": derived.sum_of,
            "least": derived.min_of,
            "most": derived.max_of,
        }
        self.totals = {
            "rows": derived.count_of(),
            **{name: func("amount") for name, func in agg_funcs.items()},
        }

    def sell(self, num_rows: int = 12) -> None:
        choices = (
            [None, "", "a"],
            [None, 1, 2],
            [None, None, Decimal("9999.99"), Decimal("-0.01")],
        )
        rows = [tuple(map(self.dice.choice, choices)) for _ in range(num_rows)]
        self.source.append(create_local_df(self.spark, rows, SALES_SCHEMA).coalesce(1))

    def refresh(self) -> RefreshResult:
        group_by = {name: col(name) for name in ("shop", "day")}
        result = derived.refresh_aggregates(
            self.source.path, self.table, group_by, self.totals
        )
        agg_exprs = [spec.aggregate.alias(name) for name, spec in self.totals.items()]
        expected_df = (
            read_dataset(self.spark, self.source.path)
            .groupBy(*group_by)
            .agg(*agg_exprs)
        )
        actual_df = derived.read_aggregates(self.table)
        assert (actual_df.dtypes, rows_of(actual_df)) == (
            expected_df.dtypes,
            rows_of(expected_df),
        )
        return result


def test_aggregates_match_full_recompute_after_append_compaction_and_erasure(
    spark, tmp_path
):
    sales = SalesFixture(spark, tmp_path)
    sales.sell(0)
    assert sales.refresh() is RefreshResult.REBUILT
    for table in (sales.source, sales.table):
        compact_table(spark, table.path)
        sales.sell()
        assert sales.refresh() is RefreshResult.ADVANCED
    sales.source.rewrite(lambda df: df.filter("shop IS DISTINCT FROM 'a'"))
    assert [sales.refresh(), sales.refresh()] == [
        RefreshResult.REBUILT,
        RefreshResult.UNCHANGED,
    ]


def test_failed_refresh_does_not_double_count_or_shuffle_stored_aggregates(
    spark, tmp_path, as_if_large, monkeypatch
):
    sales = SalesFixture(spark, tmp_path)
    original_write = snapshots.write_files
    plans = []
    sales.sell()
    sales.refresh()
    sales.sell()

    def write_then_fail(df, *args, **kwargs):
        plans.append((df._jdf.queryExecution().executedPlan().toString(), kwargs))
        original_write(df, *args, **kwargs)
        raise OSError("the storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(snapshots, "write_files", write_then_fail)
        sales.refresh()
    assert sales.refresh() is RefreshResult.ADVANCED
    [(plan, options)] = plans
    assert "Bucketed: true" in plan and options == {"in_buckets": True}
    assert re.findall(r"Exchange .*, ([A-Z_]+), ", plan) == ["REPARTITION_BY_NUM"]


def test_small_table_is_rebucketed_before_large_increment(spark, tmp_path, monkeypatch):
    sales = SalesFixture(spark, tmp_path)
    sales.sell(1)
    sales.refresh()
    sales.sell()
    monkeypatch.setattr(definitions, "BUCKET_BYTES", 500)
    assert sales.refresh() is RefreshResult.ADVANCED
    assert (
        sales.table.content().definition.buckets > 2 and len(sales.table.notes()) == 3
    )
