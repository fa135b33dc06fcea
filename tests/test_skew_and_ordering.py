"""Tests that skew-aware operators match their built-in equivalents without sending a hot key to one partition."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lit,
    percentile,
    spark_partition_id,
    struct,
)

from lakeward.frames import create_local_df
from lakeward.operators.ordering import (
    compute_exact_quantiles,
    with_previous_row,
    with_running_total,
)
from lakeward.operators.skew import (
    build_hot_key_predicate,
    get_latest_per_key,
    lookup_join,
    salted_join,
)
from tests.comparing import rows_of

pytestmark = pytest.mark.usefixtures("as_if_large")

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where about 50% of rows share one key and 10% have a null key; ``place`` is unique."""
    rng = random.Random(3)
    keys = ["hot"] * 5 + [None]
    rows = [
        (rng.choice(keys + [f"k{rng.randrange(3000)}"] * 4), i, rng.randrange(-3, 9))
        for i in range(NUM_ROWS)
    ]
    rng.shuffle(rows)
    return create_local_df(spark, rows, "key string, place bigint, amount bigint")


def get_max_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_sketch_detects_hot_keys_including_null(skewed):
    assert {"hot", None} <= {
        row.key
        for row in skewed.filter(build_hot_key_predicate(skewed, ["key"])).collect()
    }


def test_lookup_join_uses_single_join_without_hot_keys(spark, skewed):
    assert build_hot_key_predicate(skewed, ["place"]) is None
    assert build_hot_key_predicate(skewed.limit(0), ["key"]) is None
    joined_df = lookup_join(skewed, spark.range(NUM_ROWS).toDF("place"), ["place"])
    assert "Union" not in joined_df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, how):
    keys = ["hot", None, *map("k{}".format, range(1500))]
    lookup_df = create_local_df(
        spark, [(key, str(key)) for key in keys], "key string, found string"
    )
    assert rows_of(lookup_join(skewed, lookup_df, ["key"], how)) == rows_of(
        skewed.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = create_local_df(spark, [("hot", 1), ("k1", 2)], "key string, found int")
    assert get_max_partition_fraction(skewed.join(lookup_df, "key", "left")) > 0.45
    assert get_max_partition_fraction(lookup_join(skewed, lookup_df, ["key"])) < 0.3


def test_lookup_join_supports_special_characters_in_key_names(spark):
    df = create_local_df(spark, [(1,), (2,)], "`a.b``` int")
    assert rows_of(lookup_join(df, df.withColumn("found", lit(True)), ["a.b`"])) == [
        (1, True),
        (2, True),
    ]


def test_salted_join_matches_standard_join_with_hot_keys_on_both_sides(spark, skewed):
    keys = ["hot", "hot", None, *["k7"] * 300]
    right_df = create_local_df(
        spark, [(key, i) for i, key in enumerate(keys)], "key string, no int"
    )
    joined_df = salted_join(skewed, right_df, "key")
    assert rows_of(joined_df) == rows_of(skewed.join(right_df, "key"))
    assert get_max_partition_fraction(joined_df) < 0.3


def test_get_latest_per_key_returns_whole_rows_and_treats_null_as_oldest(spark):
    rows = [("a", None, 9, "x"), ("a", 1, 1, "y"), ("a", 1, 2, None), (None, 1, 1, "z")]
    versions_df = create_local_df(
        spark, rows, "key string, major int, minor int, text string"
    )
    assert rows_of(get_latest_per_key(versions_df, ["key"], ["major", "minor"])) == [
        rows[2],
        rows[3],
    ]


def test_previous_row_matches_window_lag(skewed):
    expected_df = skewed.withColumn(
        "previous",
        lag(struct("amount")).over(Window.partitionBy("key").orderBy("place")),
    )
    actual_df = with_previous_row(skewed, ["key"], ["place"], ["amount"])
    assert rows_of(actual_df) == rows_of(expected_df)


def test_running_total_matches_window_sum(skewed):
    window = Window.partitionBy("key")
    total_before = F.sum("amount").over(window.orderBy("place")) - col("amount")
    expected_df = skewed.withColumns(
        {"total_before": total_before, "total": F.sum("amount").over(window)}
    )
    assert rows_of(with_running_total(skewed, ["key"], ["place"], "amount")) == rows_of(
        expected_df
    )


def test_hot_key_is_sorted_across_multiple_partitions(skewed):
    hot_key_df = with_previous_row(skewed, ["key"], ["place"], ["amount"]).filter(
        "key = 'hot' AND previous IS NOT NULL"
    )
    assert get_max_partition_fraction(hot_key_df) < 0.8


@pytest.mark.parametrize("value", ["place", "amount"])
def test_exact_quantiles_match_percentile(skewed, value):
    quantiles = {"least": 0, "quarter": 0.25, "half": 0.5, "most": 1}
    expected_df = skewed.groupBy("key").agg(
        count(value), *[percentile(value, float(p)) for p in quantiles.values()]
    )
    assert rows_of(
        compute_exact_quantiles(skewed, ["key"], value, quantiles)
    ) == rows_of(expected_df)
