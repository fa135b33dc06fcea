"""Control statements and metadata queries over one JDBC connection. Bulk data uses Spark's reader and writer."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# One part of a qualified table name: double-quoted, backtick-quoted, bracketed or unquoted.
_IDENTIFIER_PART_PATTERN = r'"(?:[^"]|"")+"|`[^`]+`|\[[^]]+]|[\w$#]+'


def split_table_name(table: str) -> list[str]:
    """Split a name like ``sales."Order lines"`` into parts, preserving quotes. Return ``[]`` for a subquery."""
    is_identifier = re.fullmatch(
        rf"(?:{_IDENTIFIER_PART_PATTERN})(?:\.(?:{_IDENTIFIER_PART_PATTERN}))*", table
    )
    return re.findall(_IDENTIFIER_PART_PATTERN, table) if is_identifier else []


@dataclass(frozen=True)
class Database:
    """A JDBC URL with its connection properties, such as ``user`` and ``password``."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _dialect(self, spark: SparkSession):
        return getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def quote(self, spark: SparkSession, name: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        return self._dialect(spark).quoteIdentifier(name)

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Statement]:
        """Yield a :class:`Statement` in a transaction that commits on success and rolls back on error."""
        jdbc_options_cls = getattr(
            spark._jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )
        scala_properties = spark._jvm.PythonUtils.toScalaMap(dict(self.properties))
        connection = (
            self._dialect(spark)
            .createConnectionFactory(
                jdbc_options_cls(self.url, "unused", scala_properties)
            )
            .apply(-1)
        )
        try:
            connection.setAutoCommit(False)
            try:
                yield Statement(connection)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
        finally:
            connection.close()

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Run the statements in one transaction."""
        with self.transaction(spark) as statement:
            for sql in statements:
                statement.execute(sql)

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table exists and is readable. Raises if the database is unreachable."""
        with self.transaction(spark) as statement:
            try:
                return bool(statement.column_types(table))
            except Py4JJavaError:
                return False


def _fetch_string_rows(result_set, columns=None) -> list[tuple[str | None, ...]]:
    columns = columns or range(1, result_set.getMetaData().getColumnCount() + 1)
    rows = []
    while result_set.next():
        rows.append(tuple(result_set.getString(column) for column in columns))
    result_set.close()
    return rows


class Statement:
    """A JDBC statement wrapper for in-database updates and small queries."""

    def __init__(self, connection):
        self._connection = connection
        self._statement = connection.createStatement()

    def execute(self, sql: str) -> int:
        """Run a statement and return the number of affected rows."""
        return self._statement.executeLargeUpdate(sql)

    def texts(self, sql: str) -> list[tuple[str | None, ...]]:
        """Fetch a small query result as tuples of strings."""
        return _fetch_string_rows(self._statement.executeQuery(sql))

    def integers(self, sql: str) -> list[int]:
        """Fetch a small, single-column query result as integers."""
        return [int(value) for (value,) in self.texts(sql)]

    def column_types(self, table: str) -> dict[str, int]:
        """Map each column of a table or subquery to its ``java.sql.Types`` code."""
        result_set = self._statement.executeQuery(f"SELECT * FROM {table} WHERE 1 = 0")
        metadata = result_set.getMetaData()
        jdbc_types = {
            metadata.getColumnLabel(i): metadata.getColumnType(i)
            for i in range(1, metadata.getColumnCount() + 1)
        }
        result_set.close()
        return jdbc_types

    def indexed_columns(self, table: str) -> list[str]:
        """Return the primary key columns in key order, followed by the leading column of each index."""
        metadata = self._connection.getMetaData()

        def normalize_identifier(part: str) -> str:
            if part[0] in '"`[':
                return part[1:-1].replace('""', '"')
            if metadata.storesUpperCaseIdentifiers():
                return part.upper()
            return part.lower() if metadata.storesLowerCaseIdentifiers() else part

        if not (
            parts := [normalize_identifier(part) for part in split_table_name(table)]
        ):
            return []
        table_name, schema = parts.pop(), None
        if metadata.supportsSchemasInDataManipulation():
            schema = parts.pop() if parts else self._connection.getSchema()
        table_identifier = (
            parts.pop() if parts else self._connection.getCatalog(),
            schema,
            table_name,
        )
        primary_key_rows = _fetch_string_rows(
            metadata.getPrimaryKeys(*table_identifier), ("KEY_SEQ", "COLUMN_NAME")
        )
        index_rows = _fetch_string_rows(
            metadata.getIndexInfo(*table_identifier, False, True),
            ("ORDINAL_POSITION", "COLUMN_NAME"),
        )
        primary_key_columns = [
            column
            for _, column in sorted(primary_key_rows, key=lambda row: int(row[0]))
        ]
        return primary_key_columns + [
            column for position, column in index_rows if position == "1"
        ]
