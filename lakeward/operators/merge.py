"""Upserts by merge key: matched rows are updated with all source values, and unmatched source rows are inserted.

Null keys never match, so source rows with a null key are always inserted. Target rows with a duplicate key are
all updated. Nothing is deleted unless the caller specifies which source rows are deletes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    ifnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from lakeward.definitions import conform_to_schema
from lakeward.frames import column, quoted
from lakeward.operators.skew import (
    build_hot_key_predicate,
    get_latest_per_key,
    lookup_join,
    sifted,
)
from lakeward.sinks.snapshots import SnapshotTable
from lakeward.sizing import estimate_size_bytes, is_auto_broadcastable

ACTION_COLUMN = "_action"
_DELETE_FLAG_COLUMN = "_deletes"

# Prefiltering adds a scan. It pays off if the target is this many times the source's size and the source keys fit the filter.
PREFILTER_SIZE_RATIO = 4
MAX_PREFILTER_SOURCE_BYTES = 2**30

# A single column name, or the columns of a composite key.
MergeKey = str | Sequence[str]


class DuplicateMergeKeyError(ValueError):
    """Raised when the merge source contains duplicate keys."""


def _names(key: MergeKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _is_key_not_null(key: MergeKey) -> Column:
    return reduce(and_, (column(name).isNotNull() for name in _names(key)))


def require_unique_keys(source: DataFrame, key: MergeKey) -> None:
    """Raise :class:`DuplicateMergeKeyError` on duplicate keys. The message omits key values, which may be PII."""
    key_counts_df = (
        source.filter(_is_key_not_null(key))
        .groupBy(*map(column, _names(key)))
        .agg(count("*").alias("_rows"))
    )
    duplicate_count = key_counts_df.filter(col("_rows") > 1).count()
    if duplicate_count:
        raise DuplicateMergeKeyError(
            f"{duplicate_count} values of {key} occur more than once in the source"
        )


def get_latest_changes(
    changes_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest change per key according to ``order_by``, plus every distinct change with a null key.

    ``order_by`` must uniquely identify a change, so that redelivered changes are deduplicated.
    """
    has_null_key = lit(False)
    for key in keys:
        has_null_key |= column(key).isNull()
    tagged_df = changes_df.withColumn(
        "_own_group", when(has_null_key, struct(*map(column, order_by)))
    )
    return get_latest_per_key(tagged_df, [*keys, "_own_group"], order_by).drop(
        "_own_group"
    )


def _full_outer_join_via_lookup(
    target: DataFrame, source: DataFrame, keys: list[str], candidates_df: DataFrame
) -> DataFrame:
    """Emulate a full outer join with a lookup join plus the source rows whose key is not in ``candidates_df``."""
    unmatched_df = source.join(
        candidates_df.select(*map(column, keys)).distinct(), keys, "left_anti"
    )
    return lookup_join(target, source, keys).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def _full_outer_join_via_shuffle(
    target: DataFrame, source: DataFrame, keys: list[str]
) -> DataFrame:
    """Run a full outer join, or a lookup join if the target has hot keys, which a full outer join can't split."""
    if build_hot_key_predicate(target, keys) is None:
        return target.join(source, keys, "full_outer")
    return _full_outer_join_via_lookup(target, source, keys, target)


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    key: MergeKey,
    only_if_later: Sequence[str] = (),
    buckets: int = 0,
    delete_where: Column | None = None,
) -> DataFrame:
    """Return the merged target, with ``_action`` set to 'kept', 'updated', 'inserted' or 'deleted'.

    The source must be compatible with the target schema and have unique keys. With ``only_if_later``, a row is
    updated only if the source row is greater in those columns, with nulls ordered first.

    A source row matching ``delete_where`` marks the rows it would have updated as 'deleted', and
    is never inserted. The condition may reference columns that are not in the target.

    The join strategy depends on the source size, to minimize shuffling of the target. A small source is broadcast,
    and only the matched keys are shuffled. A larger source that is still much smaller than the target prefilters it,
    so rows that can't match bypass the join. Otherwise, the source is joined with the entire target.

    A target read as ``buckets`` buckets on the key is scanned once and never shuffled: the source
    is repartitioned to match, and each output partition corresponds to one bucket.
    """
    target_cols, keys = target.columns, _names(key)
    source = source.withColumn(
        _DELETE_FLAG_COLUMN,
        lit(False) if delete_where is None else delete_where.eqNullSafe(True),
    )
    source = conform_to_schema(
        source,
        StructType([*target.schema]).add(_DELETE_FLAG_COLUMN, "boolean"),
        merging=True,
    )
    existing_df, incoming_df = (
        df.select(*map(column, keys), struct(*map(column, df.columns)).alias(side))
        for df, side in (
            (target, "_held"),
            (source.filter(_is_key_not_null(key)), "_offer"),
        )
    )
    if buckets:
        joined_df = existing_df.join(
            incoming_df.repartition(buckets, *map(column, keys)), keys, "full_outer"
        )
    elif is_auto_broadcastable(source):
        matched_df = existing_df.join(
            broadcast(incoming_df.select(*map(column, keys))), keys, "left_semi"
        )
        joined_df = _full_outer_join_via_lookup(
            existing_df, incoming_df, keys, matched_df
        )
    elif estimate_size_bytes(source) <= min(
        MAX_PREFILTER_SOURCE_BYTES, estimate_size_bytes(target) // PREFILTER_SIZE_RATIO
    ):
        candidates_df, unmatched_df = sifted(existing_df, incoming_df, keys)
        joined_df = _full_outer_join_via_shuffle(
            candidates_df, incoming_df, keys
        ).unionByName(unmatched_df, allowMissingColumns=True)
    else:
        joined_df = _full_outer_join_via_shuffle(existing_df, incoming_df, keys)

    is_new, should_update = col("_held").isNull(), col("_offer").isNotNull()
    if only_if_later:
        source_version, target_version = (
            struct(*[col(side)[name] for name in only_if_later])
            for side in ("_offer", "_held")
        )
        should_update &= source_version > target_version
    is_deletion = col("_offer")[_DELETE_FLAG_COLUMN]
    if delete_where is not None:
        joined_df = joined_df.filter(~(is_new & is_deletion))
    merged_df = joined_df.select(
        *[
            when(is_new | should_update, col("_offer")[name])
            .otherwise(col("_held")[name])
            .alias(name)
            for name in target_cols
        ],
        when(is_new, "inserted")
        .when(~should_update, "kept")
        .when(is_deletion, "deleted")
        .otherwise("updated")
        .alias(ACTION_COLUMN),
    )
    null_key_df = source.filter(
        ~_is_key_not_null(key) & ~col(_DELETE_FLAG_COLUMN)
    ).drop(_DELETE_FLAG_COLUMN)
    return merged_df.unionByName(null_key_df.withColumn(ACTION_COLUMN, lit("inserted")))


def merge_into(
    table: SnapshotTable,
    source: DataFrame,
    key: MergeKey,
    only_if_later: Sequence[str] = (),
    note: Mapping[str, Any] | None = None,
    measures: Mapping[str, Column] | None = None,
    delete_where: Column | None = None,
) -> dict[str, Any]:
    """Merge a source with unique keys into a table. The table is left unchanged if the merge fails.

    Returns the new snapshot's commit metadata: ``note``, the ``updated``, ``inserted`` and ``table_rows`` counts,
    and ``measures``, which are aggregates over the new snapshot. All metrics are collected during the write.

    Source rows matching ``delete_where`` delete the target rows with the same key. No tombstones are kept,
    so ``only_if_later`` can't prevent an older change in a later merge from reinserting a deleted key.

    Partition directories store empty strings as null, so the two match in a key column that is also a partition column.
    """
    metrics = {
        "updated": count_if(col(ACTION_COLUMN) == "updated"),
        "inserted": count_if(col(ACTION_COLUMN) == "inserted"),
        "table_rows": count("*"),
        **(measures or {}),
    }
    observation, snapshot, buckets = Observation(), table.content(source), 0
    if snapshot and set(snapshot.definition.bucket_by) == set(_names(key)):
        key, buckets = snapshot.definition.bucket_by, snapshot.definition.buckets

    def apply_merge(target: DataFrame) -> DataFrame:
        partition_keys = set(_names(key)) & set(snapshot.definition.partition_by)
        null_to_empty = {
            name: ifnull(column(name), lit(""))
            for name in partition_keys
            if (name, "string") in target.dtypes
        }
        merged_df = merge_rows(
            target.withColumns(null_to_empty),
            source,
            key,
            only_if_later,
            buckets,
            delete_where,
        )
        if delete_where is not None:
            merged_df = merged_df.filter(col(ACTION_COLUMN) != "deleted")
        return merged_df.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        ).drop(ACTION_COLUMN)

    def build_commit_metadata() -> dict[str, Any]:
        return {**(note or {}), **observation.get}

    table.rewrite(
        apply_merge, build_commit_metadata, like=source, by_bucket=buckets > 0
    )
    return build_commit_metadata()


def upsert(
    table: SnapshotTable,
    source: DataFrame,
    key: MergeKey,
    delete_where: Column | None = None,
) -> dict[str, Any]:
    """Validate that the source has no duplicate keys, then run :func:`merge_into`."""
    require_unique_keys(source, key)
    return merge_into(table, source, key, delete_where=delete_where)


def upsert_delta(path: str, source: DataFrame, key: MergeKey) -> None:
    """Upsert into a Delta table, rewriting only the files that contain matched rows."""
    require_unique_keys(source, key)
    merge_condition = " AND ".join(
        f"target.{name} = source.{name}" for name in map(quoted, _names(key))
    )
    source.sparkSession.sql(
        f"MERGE INTO delta.{_escape_braces(quoted(path))} AS target USING {{source}} AS source "
        f"ON {_escape_braces(merge_condition)} WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *",
        source=source,
    )


def upsert_path(
    path: str, source: DataFrame, key: MergeKey, table_format: str = "parquet"
) -> None:
    """Upsert into the table at ``path``, using the implementation for its table format."""
    if table_format == "delta":
        upsert_delta(path, source, key)
    else:
        upsert(
            SnapshotTable(source.sparkSession, path, table_format=table_format),
            source,
            key,
        )


def _escape_braces(text: str) -> str:
    return text.replace("{", "{{").replace("}", "}}")
