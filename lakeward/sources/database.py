"""Parallel, partitioned reads of relational tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeward.sources.jdbc import Database
from lakeward.sources.key_ranges import (
    SPLITTERS_BY_JDBC_TYPE,
    build_balanced_predicates,
)

FETCH_SIZE = 10_000
# Cap on database connections regardless of cluster size, unless the caller requests more partitions.
MAX_CONNECTIONS = 64


def _build_partition_predicates(
    spark: SparkSession,
    database: Database,
    table: str,
    base_predicate: str,
    split_by: str | None,
    partitions: int,
) -> list[str]:
    with database.transaction(spark) as statement:
        jdbc_types = {
            name: code
            for name, code in statement.column_types(table).items()
            if code in SPLITTERS_BY_JDBC_TYPE
        }
        requested_columns = [
            name
            for name in jdbc_types
            if split_by is not None and name.lower() == split_by.lower()
        ]
        if split_by is not None and not requested_columns:
            raise ValueError(
                f"{table} can be split by {list(jdbc_types)}, not by {split_by!r}"
            )
        ranked_columns = sorted(
            jdbc_types,
            key=lambda name: list(SPLITTERS_BY_JDBC_TYPE.values()).index(
                SPLITTERS_BY_JDBC_TYPE[jdbc_types[name]]
            ),
        )
        candidates = dict.fromkeys(
            [*requested_columns, *statement.indexed_columns(table), *ranked_columns]
        )
        split_columns = [
            (database.quote(spark, name), SPLITTERS_BY_JDBC_TYPE[jdbc_types[name]])
            for name in candidates
            if name in jdbc_types
        ]
        return build_balanced_predicates(
            statement, table, base_predicate, split_columns, partitions
        )


def read_database(
    spark: SparkSession,
    database: Database,
    table: str,
    split_by: str | None = None,
    partitions: int | None = None,
    after: int | None = None,
) -> DataFrame:
    """Read a table, or a parenthesized subquery with an alias, over JDBC.

    Up to ``partitions`` connections (one per core by default) read disjoint ranges that cover every value,
    including null. The partition column is ``split_by``, falling back to the primary key, an indexed column, or
    any numeric, date, timestamp or string column. A skewed value is split further on the next candidate column.

    Connections don't share a snapshot, so a row whose partition column changes mid-read can be missed or read
    twice; ``partitions=1`` avoids that. ``after`` selects only rows whose integer ``split_by`` exceeds it.
    """
    if after is not None and split_by is None:
        raise ValueError("after needs a split_by column")
    base_predicate = (
        "1 = 1"
        if after is None
        else f"{database.quote(spark, split_by)} > {int(after)}"
    )
    partitions = partitions or min(
        spark.sparkContext.defaultParallelism, MAX_CONNECTIONS
    )
    predicates = (
        [base_predicate]
        if partitions == 1
        else _build_partition_predicates(
            spark, database, table, base_predicate, split_by, partitions
        )
    )
    properties = {"fetchsize": str(FETCH_SIZE), **database.properties}
    return spark.read.jdbc(
        database.url, table, predicates=predicates, properties=properties
    )
