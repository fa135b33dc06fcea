"""Incrementally maintained tables that read only the batches appended to a source lake table since the last refresh.

A derived table commits its source position atomically with its data, so a failed or repeated refresh never
double-counts. It is bucketed by its key, and a refresh never shuffles it. If the source was merged into or
replaced, the table is fully rebuilt. Refresh it from only one process at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import StrEnum
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    forall,
    greatest,
    least,
    struct,
)

from lakeward.definitions import choose_bucket_count, conform_to_schema, evolve_schema
from lakeward.frames import column
from lakeward.operators.merge import merge_into
from lakeward.operators.skew import get_latest_per_key
from lakeward.sinks.snapshots import SnapshotTable
from lakeward.sources.lake import read_increment
from lakeward.workspace import materialized

# Struct column holding an aggregate table's grouping values. Unlike plain columns, struct fields join null-safely.
GROUP = "group_key"

_SOURCE_POSITION_KEY = "source_position"


class RefreshResult(StrEnum):
    """The outcome of refreshing a derived table."""

    UNCHANGED = "unchanged"
    ADVANCED = "advanced"
    REBUILT = "rebuilt"


def _refresh_derived_table(
    source_path: str,
    table: SnapshotTable,
    key: Sequence[str],
    reduce_by_key: Callable[[DataFrame], DataFrame],
    apply_increment: Callable[[DataFrame, Mapping[str, Any]], None],
    build_initial_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> RefreshResult:
    """Refresh a derived table, using ``reduce_by_key`` to reduce the source to one row per key.

    After an incremental read, ``apply_increment`` writes those rows to the table along with the commit metadata.
    After a full read, the table is replaced with the result of ``build_initial_rows``.
    """
    with table.exclusively():
        snapshot = table.content()
        position = snapshot.note.get(_SOURCE_POSITION_KEY) if snapshot else None
        if (increment := read_increment(table.spark, source_path, position)) is None:
            return RefreshResult.UNCHANGED
        note = {_SOURCE_POSITION_KEY: increment.position}
        # The bucket count depends on the size of the reduced data, which is only known once it is written to files.
        with materialized(reduce_by_key(increment.rows)) as reduced_df:
            buckets = choose_bucket_count(reduced_df)
            if increment.is_whole:
                initial_df = build_initial_rows(reduced_df)
                if position is not None:
                    # The source schema may have new columns or widened types.
                    table.alter(
                        lambda definition: replace(
                            definition,
                            schema=evolve_schema(initial_df, definition.schema),
                        )
                    )
                table.replace(
                    initial_df, lambda: note, bucket_by=list(key), buckets=buckets
                )
                return RefreshResult.REBUILT
            if buckets > 2 * snapshot.definition.buckets:
                table.alter(lambda definition: replace(definition, buckets=buckets))
            apply_increment(reduced_df, note)
            return RefreshResult.ADVANCED


def apply_change_feed(
    feed_path: str, table: SnapshotTable, key: Sequence[str]
) -> RefreshResult:
    """Apply a change feed to a table that holds the latest row for each non-deleted key.

    The feed must be appended in batch order and contain each key at most once per ``batch_id``, with a ``change_kind``
    of 'insert', 'update' or 'delete'. All new batches are applied in a single merge. Changes with a null
    in the key are skipped. The table can safely lag behind, since the feed retains every change.
    """
    is_deletion = col("change_kind").eqNullSafe("delete")

    def get_net_changes(feed_df: DataFrame) -> DataFrame:
        keyed_df = feed_df.filter(
            forall(
                array(*[column(name).isNotNull() for name in key]),
                lambda is_set: is_set,
            )
        )
        return get_latest_per_key(keyed_df, key, ["batch_id"])

    def merge_changes(changes_df: DataFrame, note: Mapping[str, Any]) -> None:
        merge_into(table, changes_df, key, note=note, delete_where=is_deletion)

    def get_active_rows(changes_df: DataFrame) -> DataFrame:
        return changes_df.filter(~is_deletion).drop("change_kind", "batch_id")

    return _refresh_derived_table(
        feed_path, table, key, get_net_changes, merge_changes, get_active_rows
    )


@dataclass(frozen=True)
class IncrementalAggregate:
    """An aggregate expression and a function that combines two partial results, either of which may be null."""

    aggregate: Column
    combined: Callable[[Column, Column], Column]


def _null_safe_add(one: Column, other: Column) -> Column:
    return coalesce(one + other, one, other)


def count_of(value: Column | str = "*") -> IncrementalAggregate:
    return IncrementalAggregate(count(value), _null_safe_add)


def sum_of(value: Column | str) -> IncrementalAggregate:
    return IncrementalAggregate(F.sum(value), _null_safe_add)


def min_of(value: Column | str) -> IncrementalAggregate:
    return IncrementalAggregate(F.min(value), least)


def max_of(value: Column | str) -> IncrementalAggregate:
    return IncrementalAggregate(F.max(value), greatest)


def refresh_aggregates(
    source_path: str,
    table: SnapshotTable,
    by: Mapping[str, Column],
    totals: Mapping[str, IncrementalAggregate],
) -> RefreshResult:
    """Incrementally update the ``totals`` aggregates for each ``by`` group, matching a full aggregation of the source.

    Late-arriving rows update their group regardless of its age, and null is a valid grouping value. Read the table
    with :func:`read_aggregates`. A different grouping or set of aggregates requires a separate table.
    """
    group_key = struct(*[expr.alias(name) for name, expr in by.items()]).alias(GROUP)

    def aggregate_by_group(df: DataFrame) -> DataFrame:
        return df.groupBy(group_key).agg(
            *[agg.aggregate.alias(name) for name, agg in totals.items()]
        )

    def apply_increment(increment_df: DataFrame, note: Mapping[str, Any]) -> None:
        definition = table.content().definition
        new_df = conform_to_schema(
            increment_df, definition.schema, merging=True
        ).repartition(definition.buckets, GROUP)

        def combine_aggregate(name: str) -> Column:
            value = totals[name].combined(col("held")[name], col("new")[name])
            return value.cast(definition.schema[name].dataType).alias(name)

        def merge_aggregates(existing_df: DataFrame) -> DataFrame:
            left_df, right_df = (
                df.select(GROUP, struct("*").alias(side))
                for df, side in ((existing_df, "held"), (new_df, "new"))
            )
            return left_df.join(right_df, GROUP, "full_outer").select(
                GROUP, *map(combine_aggregate, totals)
            )

        table.rewrite(merge_aggregates, lambda: note, by_bucket=True)

    return _refresh_derived_table(
        source_path, table, [GROUP], aggregate_by_group, apply_increment
    )


def read_aggregates(table: SnapshotTable) -> DataFrame:
    """Read a table maintained by :func:`refresh_aggregates`, with grouping columns followed by the aggregates."""
    return table.read().select(f"{GROUP}.*", "*").drop(GROUP)
