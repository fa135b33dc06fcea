"""A small merge shuffles few rows, even when null and hot keys rule out bucketing."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, when, xxhash64

from lakeward.frames import create_local_df
from lakeward.operators import skew
from lakeward.operators.merge import merge_rows
from lakeward.workspace import materialize
from tests.comparing import rows_of
from tests.conftest import LARGE_DATA_CONFIG, session_settings

TARGET_ROWS, HOT_KEY = 60_000, -1
# Disable AQE so that the plan we inspect is the one that was executed.
AQE_DISABLED_CONFIG = {"spark.sql.adaptive.enabled": "false"}


@pytest.fixture(scope="module")
def target(spark):
    """Return a skewed merge target with its rows split evenly among one hot key, null keys and unique keys."""
    key = when(col("id") % 3 == 0, col("id")).when(col("id") % 3 == 1, HOT_KEY)
    return materialize(
        spark.range(TARGET_ROWS, numPartitions=4).select(
            key.alias("key"), xxhash64("id").alias("n")
        )
    )


def count_shuffled_rows(plan) -> int:
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def compute_reference_merge(target: list[tuple], source: list[tuple]) -> Counter:
    """Compute the expected merge result in plain Python. A negative ``n`` in the source deletes its key."""
    source_by_key = {key: n for key, n in source if key is not None}
    target_keys = {key for key, _ in target} - {None}
    matched = [
        (key, source_by_key[key], "deleted" if source_by_key[key] < 0 else "updated")
        for key, _ in target
        if key in source_by_key
    ]
    unchanged = [(key, n, "kept") for key, n in target if key not in source_by_key]
    return Counter(
        matched
        + unchanged
        + [
            (key, n, "inserted")
            for key, n in source
            if key not in target_keys and n >= 0
        ]
    )


@pytest.mark.parametrize(
    "settings, hot_offers",
    [
        ({}, [(HOT_KEY, 1)]),
        (LARGE_DATA_CONFIG, []),
        (LARGE_DATA_CONFIG, [(HOT_KEY, 1)]),
    ],
    ids=["broadcast", "sifted", "sifted with the hot key"],
)
def test_shuffle_size_scales_with_source_not_target(
    spark, target, settings, hot_offers
):
    changes = [
        *((key, key % 7 - 1) for key in range(240)),
        (None, 5),
        (None, -5),
        *hot_offers,
    ]
    source_df = materialize(
        create_local_df(spark, changes, "key bigint, n bigint").coalesce(1)
    )
    with session_settings(spark, settings | AQE_DISABLED_CONFIG):
        merged_df = merge_rows(target, source_df, "key", delete_where=col("n") < 0)
        actual = Counter(map(tuple, merged_df.collect()))
        assert (
            0
            < count_shuffled_rows(merged_df._jdf.queryExecution().executedPlan())
            <= 6 * len(changes)
        )
    assert actual == compute_reference_merge(target.collect(), changes)


def test_saturated_bloom_filter_splits_rows_without_loss_and_excludes_null_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "SIEVE_WORDS", 1)
    keyed_rows = [(str(n), n) for n in range(300)] * 2
    null_key_rows = [(None, 1), ("1", None), (None, None)]
    df = create_local_df(spark, keyed_rows + null_key_rows, "`a.b` string, c int")
    candidates, unmatched = map(
        rows_of, skew.sifted(df, df.filter("c IS NULL OR c < 200"), ["a.b", "c"])
    )
    assert Counter(candidates + unmatched) == Counter(keyed_rows + null_key_rows)
    assert set(keyed_rows[:200]) <= set(candidates) and set(null_key_rows) <= set(
        unmatched
    )
