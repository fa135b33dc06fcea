"""Skew-resistant joins and deduplication for data in which one key has a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if each side has its own shuffle, which is
not the case for a side that was just aggregated by the join key. These joins don't rely on AQE.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
)

from lakeward.frames import column, quoted
from lakeward.functions.sketches import (
    top_k_from_sketches,
    frequent_items_sketch,
    sketch_salt,
)
from lakeward.sizing import is_auto_broadcastable

# A key is hot if it has at least this fraction of the rows and at least MIN_HOT_KEY_ROWS rows. There are
# at most 1 / HOT_KEY_FRACTION such keys, and the sketch undercounts by less than half that fraction.
HOT_KEY_FRACTION = 0.001
MIN_HOT_KEY_ROWS = 100
MAX_TRACKED_KEYS = 10_000
NUM_SALTS = 64
MAX_SETTINGS_ROWS = 10_000
# Bloom filter size in 64-bit words, which gives a 5% false positive rate at five million keys.
SIEVE_WORDS = 2**19


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Build a predicate that matches the DataFrame's hot keys, or return None if there are none.

    Uses one pass with a fixed-size sketch. The predicate applies to any DataFrame with the same key types.
    """
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    sketch = frequent_items_sketch(col("key_hash"), MAX_TRACKED_KEYS).alias("sketch")
    sketches_df = (
        df.selectExpr(f"{key_hash} AS key_hash")
        .groupBy(sketch_salt())
        .agg(F.count("*").alias("rows"), sketch)
    )
    top_keys = top_k_from_sketches(
        col("sketch"), round(1 / HOT_KEY_FRACTION), MAX_TRACKED_KEYS
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would fail with no sketches to merge.
    summary_rows = (
        sketches_df.groupBy(lit("all"))
        .agg(F.sum("rows").alias("rows"), top_keys.alias("commonest"))
        .collect()
    )
    hot_hashes = [
        key
        for row in summary_rows
        for key, count in row.commonest
        if count >= max(MIN_HOT_KEY_ROWS, HOT_KEY_FRACTION * row.rows)
    ]
    return (
        expr(f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_hashes)})")
        if hot_hashes
        else None
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a lookup table of any size whose join keys are unique.

    Rows with a hot key avoid the shuffle through a broadcast join, whose size is bounded by the
    sketch. All other rows use a regular join, which is the only join if there are no hot keys.
    """
    keys = list(keys)
    is_hot = (
        None
        if rows.isStreaming or is_auto_broadcastable(table)
        else build_hot_key_predicate(rows, keys)
    )
    if is_hot is None:
        return rows.join(table, keys, how)
    return (
        rows.filter(is_hot)
        .join(broadcast(table.filter(is_hot)), keys, how)
        .unionByName(rows.filter(~is_hot).join(table.filter(~is_hot), keys, how))
    )


def join_settings(
    rows: DataFrame, settings: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a settings table like :func:`lookup_join`, but broadcast it if its row count is small."""
    if is_auto_broadcastable(settings) or settings.count() > MAX_SETTINGS_ROWS:
        return lookup_join(rows, settings, keys, how)
    return rows.join(broadcast(settings), list(keys), how)


def sifted(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be in ``keys_df`` and the rest, without shuffling either part.

    Uses a fixed-size Bloom filter so that it can be broadcast; more keys only add false positives to the first
    part. Keys containing a null always go to the second. Both DataFrames must have the same key types.
    """
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    word_idx = expr(f"pmod({key_hash}, {SIEVE_WORDS})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )
    bloom_filter_df = broadcast(
        keys_df.groupBy(word_idx.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    keys_not_null = expr(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
    might_match = (
        keys_not_null
        & (word_idx == col("_word"))
        & (bitmask.bitwiseAND(col("_bits")) == bitmask)
    )
    return rows.join(bloom_filter_df, might_match, "left_semi"), rows.join(
        bloom_filter_df, might_match, "left_anti"
    )


def salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two DataFrames of distinct rows, handling hot keys on either side.

    Rows with a hot key are salted, and the matching rows on the other side are replicated for each salt.
    """
    if is_auto_broadcastable(left) or is_auto_broadcastable(right):
        return left.join(right, key)
    salt_cols = []
    for salt_col, is_left in (("_left_salt", True), ("_right_salt", False)):
        salted_df, replicated_df = (left, right) if is_left else (right, left)
        is_hot = build_hot_key_predicate(salted_df, [key])
        if is_hot is None:
            continue
        salt_cols.append(salt_col)
        salted_df = salted_df.withColumn(
            salt_col,
            when(is_hot, pmod(F.hash(*salted_df.columns), NUM_SALTS)).otherwise(0),
        )
        replicated_df = replicated_df.withColumn(
            salt_col,
            explode(sequence(lit(0), when(is_hot, NUM_SALTS - 1).otherwise(0))),
        )
        left, right = (
            (salted_df, replicated_df) if is_left else (replicated_df, salted_df)
        )
    return left.join(right, [key, *salt_cols]).drop(*salt_cols)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Nulls sort lowest.

    Partial aggregation emits one row per key from each task, so a key's versions are never all shuffled to one task.
    """
    value_cols = [column(name) for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*map(column, order_by)))
    latest_df = df.groupBy(*map(column, keys)).agg(latest.alias("_latest"))
    return latest_df.select(*map(column, keys), "_latest.*").select(
        *map(column, df.columns)
    )
