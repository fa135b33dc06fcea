"""Erase all lake table rows that reference a given set of data subjects, such as people or accounts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array_compact, concat, count, explode, lit

from lakeward.frames import column
from lakeward.operators.skew import lookup_join
from lakeward.sinks.snapshots import SnapshotTable
from lakeward.workspace import materialized


def subject(kind: str, identifier: Column) -> Column:
    """Build a ``kind:identifier`` string so one join can match identifiers of any kind and type. Null stays null."""
    return concat(lit(f"{kind}:"), identifier.cast("string"))


@dataclass(frozen=True)
class SubjectMapping:
    """Maps a table's rows to subjects. ``add`` appends a ``subjects`` array column that must depend only on ``key``."""

    key: Sequence[str]
    add: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ErasureResult:
    """The result of an erasure. ``stale_paths`` may still contain erased rows; the table's owner must delete them."""

    removed_rows: int
    kept_rows: int
    stale_paths: Sequence[str]


def erase(
    table: SnapshotTable, mentions: SubjectMapping, subjects: DataFrame
) -> ErasureResult:
    """Delete the rows that reference any ``subject`` in ``subjects``, then expire older snapshots.

    ``subjects`` must be materialized and deduplicated. The lookup shuffles only keys and subjects, and handles
    skewed subjects separately. Full rows then go through a single join, regardless of how many columns can
    reference a subject. A table with no matching rows is not rewritten.
    """
    key_cols = list(mentions.key)
    table_df = table.read()
    references_df = mentions.add(table_df).select(
        *map(column, key_cols), explode(array_compact("subjects")).alias("subject")
    )
    matched_keys_df = (
        lookup_join(references_df, subjects, ["subject"], "left_semi")
        .select(*map(column, key_cols))
        .distinct()
    )
    initial_counts, observation = [], Observation()

    def remove_matched_rows(current_df: DataFrame) -> DataFrame:
        initial_counts.append(current_df.count())
        return lookup_join(current_df, delete_keys_df, key_cols, "left_anti").observe(
            observation, count("*").alias("rows")
        )

    with materialized(matched_keys_df) as delete_keys_df:
        if delete_keys_df.isEmpty():
            return ErasureResult(0, table_df.count(), table.expire())
        table.rewrite(remove_matched_rows)
    return ErasureResult(
        initial_counts[0] - observation.get["rows"],
        observation.get["rows"],
        table.expire(),
    )
