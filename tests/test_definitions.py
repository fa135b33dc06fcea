"""Tests that datasets preserve their schema and partitioning, and reject incompatible data before writing."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from lakeward.definitions import SchemaMismatch, conform_to_schema
from lakeward.frames import to_struct_type, create_local_df
from lakeward.operators.merge import upsert_path
from lakeward.sinks.lake import replace_partitions, store, store_table, write_dataset
from lakeward.sinks.snapshots import SnapshotTable
from lakeward.sources.lake import read_dataset
from tests.comparing import rows_of
from tests.conftest import session_settings

SCHEMA = "k bigint, branch string, pay int"
ROWS = [(1, "007", 10), (2, "010", 20)]


def by_another_program(df, path, partition_by):
    df.write.partitionBy(*partition_by).parquet(path)


@pytest.fixture(
    params=[store, store_table, by_another_program], ids=lambda write: write.__name__
)
def path(request, spark, tmp_path) -> str:
    """A dataset partitioned by branch, below a folder that looks like a partition itself."""
    request.param(
        create_local_df(spark, ROWS, SCHEMA),
        str(tmp_path / "pay=1" / "a table"),
        ["branch"],
    )
    return str(tmp_path / "pay=1" / "a table")


def stored_rows(spark, path):
    return rows_of(read_dataset(spark, path).select("k", "branch", "pay"))


@pytest.mark.parametrize(
    ("given", "held", "fits"),
    [
        ("int", "bigint", True),
        ("bigint", "int", False),
        ("int", "double", True),
        ("bigint", "double", False),
        ("float", "double", True),
        ("double", "float", False),
        ("int", "decimal(12,2)", True),
        ("bigint", "decimal(12,2)", False),
        ("decimal(5,1)", "decimal(12,2)", True),
        ("decimal(5,3)", "decimal(12,2)", False),
        ("int", "string", False),
        ("string", "int", False),
        ("timestamp", "date", False),
        ("array<int>", "array<bigint>", True),
        ("array<string>", "array<bigint>", False),
        ("map<string,int>", "map<string,double>", True),
        ("struct<b:int>", "struct<a:int,b:bigint>", True),
        ("struct<a:int,c:int>", "struct<a:int>", False),
        ("void", "date", True),
    ],
)
def test_type_is_compatible_only_if_widening_is_lossless(spark, given, held, fits):
    df = spark.range(1).select(lit(None).cast(given).alias("amount"))
    schema = to_struct_type(f"amount {held}")
    if fits:
        assert conform_to_schema(df, schema).dtypes == [("amount", held)]
    else:
        with pytest.raises(SchemaMismatch, match="column amount"):
            conform_to_schema(df, schema)


def test_column_resolution_respects_session_case_sensitivity(spark):
    df = spark.range(1).select(col("id").alias("A.B"))
    schema = to_struct_type("`a.b` bigint")
    assert conform_to_schema(df, schema).columns == ["a.b"]
    with pytest.raises(SchemaMismatch, match="given twice"):
        conform_to_schema(df.select("*", lit(1).alias("a.b")), schema)
    with session_settings(spark, {"spark.sql.caseSensitive": "true"}), pytest.raises(
        SchemaMismatch, match="A.B"
    ):
        conform_to_schema(df, schema)


def test_incompatible_writes_are_rejected_without_creating_files(spark, path, tmp_path):
    df = create_local_df(spark, ROWS, SCHEMA)
    paths_before = set(tmp_path.rglob("*"))
    wrong_type_df = df.withColumn("pay", col("pay").cast("string"))
    invalid_writes = [
        ("column pay is string", lambda: write_dataset(wrong_type_df, path, "append")),
        ("column pay is string", lambda: upsert_path(path, wrong_type_df, "k")),
        ("column pay is string", lambda: replace_partitions(wrong_type_df, path)),
        ("column pay is missing", lambda: upsert_path(path, df.drop("pay"), "k")),
        (
            "column email is not in",
            lambda: store_table(df.withColumn("email", lit("")), path),
        ),
        ("partitioned by", lambda: write_dataset(df, path, "append", ["pay"])),
        ("partitioned by", lambda: store_table(df, path, ["pay"])),
    ]
    for expected_error, write in invalid_writes:
        with pytest.raises(SchemaMismatch, match=expected_error):
            write()
    assert set(tmp_path.rglob("*")) == paths_before


def test_append_resolves_columns_by_name_and_inherits_partitioning(spark, path):
    write_dataset(
        create_local_df(spark, [("7", 3)], "BRANCH string, k int"), path, "append"
    )
    assert stored_rows(spark, path) == [*ROWS, (3, "7", None)]
    assert all("/branch=" in file for file in read_dataset(spark, path).inputFiles())


def test_upsert_preserves_partition_values(spark, path):
    upsert_path(path, create_local_df(spark, [(3, "008", 30)], SCHEMA), "k")
    assert stored_rows(spark, path) == [*ROWS, (3, "008", 30)]
    assert SnapshotTable(spark, path).partition_columns() == ["branch"]


def test_only_partitions_present_in_input_are_replaced(spark, path):
    write_dataset(create_local_df(spark, [(3, None, 30)], SCHEMA), path, "append")
    replace_partitions(
        create_local_df(spark, [(4, "010", 40), (5, "", 50), (6, "7", 60)], SCHEMA),
        path,
    )
    replace_partitions(create_local_df(spark, [], SCHEMA), path)
    assert stored_rows(spark, path) == [
        ROWS[0],
        (4, "010", 40),
        (5, None, 50),
        (6, "7", 60),
    ]


def test_overwrite_preserves_table_definition_unless_redefined(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    store_table(create_local_df(spark, ROWS, SCHEMA), table.path, ["branch"], "orc")
    write_dataset(create_local_df(spark, [(5,)], "k int"), table.path)
    assert (rows_of(table.read()), table.partition_columns()) == (
        [(5, None, None)],
        ["branch"],
    )
    assert table.read().inputFiles()[0].endswith(".orc")
    store_table(
        create_local_df(spark, [(Decimal("1.50"),)], "pay decimal(3,2)"),
        table.path,
        redefine=True,
    )
    assert (table.read().dtypes, table.partition_columns()) == (
        [("pay", "decimal(3,2)")],
        [],
    )


@pytest.mark.parametrize(
    "write", [store, store_table], ids=lambda write: write.__name__
)
def test_empty_partitioned_dataset_preserves_schema(spark, tmp_path, write):
    write(create_local_df(spark, [], SCHEMA), str(tmp_path), ["branch"])
    assert read_dataset(spark, str(tmp_path)).dtypes == [
        ("k", "bigint"),
        ("branch", "string"),
        ("pay", "int"),
    ]


def test_internal_partition_column_names_are_reserved(spark, tmp_path):
    with pytest.raises(SchemaMismatch, match="lake_batch"):
        store_table(spark.range(1).toDF("lake_batch"), str(tmp_path))
