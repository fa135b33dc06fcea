"""Tests for JDBC reads and writes, using a database embedded in the Spark driver process."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from lakeward.frames import create_local_df
from lakeward.sources.database import read_database
from lakeward.sources.jdbc import Database
from tests.comparing import rows_of


def ids(spark, values):
    return create_local_df(spark, [(value,) for value in values], "id bigint")


def list_tables(spark, database) -> list[str]:
    tables_df = read_database(
        spark,
        database,
        "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') own",
    )
    return [name for (name,) in rows_of(tables_df)]


def get_partition_sizes(df) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def make_failing_df(spark):
    """Return a DataFrame whose last task fails, simulating a failure after the other tasks have committed."""
    return spark.range(100, 500, numPartitions=4).select(
        when(col("id") < 499, col("id")).otherwise(raise_error("broke off")).alias("id")
    )


def test_repr_omits_credentials():
    # These are dummy credentials for the test.
    assert "secret" not in repr(
        Database("jdbc:x://host?password=secret", {"password": "secret"})
    )


KEY_TYPE_CASES = {
    "BIGINT": ("bigint", lambda n: n**3 - 500),
    "DECIMAL(20, 3)": ("decimal(20,3)", lambda n: Decimal(n * n) / 1000),
    "DATE": ("date", lambda n: date(1970, 1, 1) + timedelta(days=n + n * n // 50)),
    "TIMESTAMP": (
        "timestamp",
        lambda n: datetime(2025, 3, 1, tzinfo=UTC)
        + timedelta(microseconds=n**3 * 1001),
    ),
    "VARCHAR(40)": (
        "string",
        lambda n: ("ACCOUNT-", "it's ", "é😀", "Zz")[n % 4] + str(n * 7),
    ),
}


def test_indexed_columns_lists_primary_key_first_and_is_empty_for_subquery(
    spark, database
):
    database.execute(
        spark,
        "CREATE TABLE t (a INT, b INT, c INT, PRIMARY KEY (c, b))",
        "CREATE INDEX i ON t (a)",
    )
    with database.transaction(spark) as statement:
        assert list(dict.fromkeys(statement.indexed_columns("t"))) == ["C", "B", "A"]
        assert statement.indexed_columns("(SELECT * FROM t) s") == []


def test_string_range_partitions_read_each_row_once_with_custom_collation_and_late_inserts(
    spark, tmp_path
):
    database = Database(
        f"jdbc:derby:memory:{tmp_path.name};create=true;territory=de;collation=TERRITORY_BASED:PRIMARY"
    )
    names = [
        f"{prefix}{n}"
        for prefix in ("a", "B", "Ä", "z", "Z", "_", " ", "a\\", "ß")
        for n in range(20)
    ]
    values = ", ".join(f"('{name}')" for name in names)
    database.execute(
        spark, "CREATE TABLE t (name VARCHAR(9))", f"INSERT INTO t VALUES {values}"
    )
    df = read_database(spark, database, "t", partitions=6)
    database.execute(spark, "INSERT INTO t VALUES (NULL), (''), ('zzz'), ('M')")
    assert sorted((row.NAME for row in df.collect()), key=repr) == sorted(
        [*names, None, "", "zzz", "M"], key=repr
    )
    assert len(get_partition_sizes(df)) > 1
