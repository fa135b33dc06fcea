"""Tests that table constraints are enforced on every write and that schemas evolve only on request."""

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from lakeward.constraints import ConstraintViolationError, violated_constraints
from lakeward.definitions import SchemaMismatch, evolve_schema
from lakeward.frames import to_struct_type, create_local_df
from lakeward.operators.merge import upsert_path
from lakeward.sinks.lake import (
    compact_table,
    evolve_table,
    set_constraints,
    publish_table,
    store_table,
    table_exists,
    write_dataset,
)
from lakeward.sinks.snapshots import SnapshotTable
from lakeward.sources.lake import read_dataset
from lakeward.workspace import materialize
from tests.comparing import rows_of
from tests.test_streamed_tables import LandingFixture

CONSTRAINTS = {"positive": "k > 0", "short": "length(v) < 5"}


@pytest.fixture
def landing(spark, tmp_path) -> LandingFixture:
    return LandingFixture(spark, tmp_path)


@pytest.mark.parametrize(
    "layout", [{"partition_by": ["v"]}, {"bucket_by": ["k"], "buckets": 2}], ids=str
)
def test_constraints_reject_invalid_writes_atomically_and_allow_nulls(landing, layout):
    store_table(
        landing.frame((1, "a")), landing.path, constraints=CONSTRAINTS, **layout
    )
    compact_table(landing.spark, landing.path)
    partly_invalid_df = materialize(landing.frame((1, "b"), (2, "far too long")))
    for write in (
        lambda: write_dataset(partly_invalid_df, landing.path, "append"),
        lambda: store_table(partly_invalid_df, landing.path),
        lambda: upsert_path(landing.path, partly_invalid_df, "k"),
    ):
        with pytest.raises(ConstraintViolationError, match="'short'") as exc_info:
            write()
        assert "far too long" not in f"{exc_info.value} {exc_info.value.__cause__}"
    write_dataset(landing.frame((None, None)), landing.path, "append")
    assert landing.rows() == [(1, "a"), (None, None)]


def test_rejected_micro_batch_is_committed_after_constraint_is_dropped(landing):
    store_table(landing.frame((1, "a")), landing.path, constraints=CONSTRAINTS)
    with pytest.raises(StreamingQueryException, match="'positive'"):
        landing.land((2, "b"), (-3, "c"))
    assert landing.rows() == [(1, "a")]
    assert set_constraints(landing.spark, landing.path, {})
    landing.land()
    assert sorted(landing.rows()) == [(-3, "c"), (1, "a"), (2, "b")]


def test_empty_partition_value_is_validated_as_null(landing):
    with pytest.raises(ConstraintViolationError, match="'given'"):
        store_table(
            landing.frame((1, "")),
            landing.path,
            partition_by=["v"],
            constraints={"given": "v IS NOT NULL"},
        )


def test_rows_filtered_out_by_join_do_not_violate_constraints(landing, as_if_large):
    source_df = materialize(landing.frame((1, "a"), (-1, "b"), (2, "far too long")))
    stored_df = store_table(
        source_df.join(landing.spark.range(1, 2).toDF("k"), "k"),
        landing.path,
        constraints=CONSTRAINTS,
    )
    assert rows_of(stored_df) == [(1, "a")]


def test_new_constraints_are_validated_against_schema_and_existing_rows(landing):
    with pytest.raises(AnalysisException):
        SnapshotTable(landing.spark, landing.path).append(
            landing.frame(), constraints={"odd": "absent > 0"}
        )
    assert not table_exists(landing.spark, landing.path)

    write_dataset(landing.frame((0, "a")), landing.path)
    with pytest.raises(ConstraintViolationError, match="'positive'"):
        set_constraints(landing.spark, landing.path, CONSTRAINTS)
    changed = [
        set_constraints(landing.spark, landing.path, {"given": "v IS NOT NULL"})
        for _ in range(2)
    ]
    with pytest.raises(ConstraintViolationError, match="'given'"):
        write_dataset(landing.frame((1, None)), landing.path, "append")
    assert (changed, landing.rows()) == ([True, False], [(0, "a")])


def test_violated_constraints_are_listed_in_order(landing):
    df = landing.frame((-1, "far too long"), (1, "a"), (None, None))
    violations = df.select(
        violated_constraints(CONSTRAINTS), violated_constraints({})
    ).collect()
    assert list(map(tuple, violations)) == [
        (["positive", "short"], []),
        ([], []),
        ([], []),
    ]


@pytest.mark.parametrize(
    ("held", "given", "expected"),
    [
        ("a int, b string", "c date, A bigint", "a bigint, b string, c date"),
        ("a bigint, b float", "a int, b double", "a bigint, b double"),
        (
            "a array<struct<x: int>>",
            "a array<struct<y: date, X: bigint>>",
            "a array<struct<x: bigint, y: date>>",
        ),
        (
            "a map<string, decimal(4,1)>",
            "a map<string, decimal(6,2)>",
            "a map<string, decimal(6,2)>",
        ),
        ("a bigint", "a double", None),
        ("a int", "a string", None),
        ("a int", "b int, B int", None),
    ],
)
def test_schema_evolution_allows_only_new_columns_and_lossless_widening(
    spark, held, given, expected
):
    source_df = create_local_df(spark, [], given)
    if expected is None:
        with pytest.raises(SchemaMismatch):
            evolve_schema(source_df, to_struct_type(held))
    else:
        assert evolve_schema(source_df, to_struct_type(held)) == to_struct_type(
            expected
        )


def test_schema_evolution_preserves_stream_table_name_partitioning_and_constraints(
    landing,
):
    spark = landing.spark
    store_table(
        landing.frame((1, "007")),
        landing.path,
        partition_by=["v"],
        constraints=CONSTRAINTS,
    )
    landing.land((2, "7"))
    table_name = publish_table(spark, landing.path, "evolved")
    new_column_df = create_local_df(spark, [(3, True)], "k int, new boolean")
    with pytest.raises(SchemaMismatch):
        write_dataset(new_column_df, landing.path, "append")
    assert [evolve_table(new_column_df, landing.path) for _ in range(2)] == [
        True,
        False,
    ]
    write_dataset(new_column_df, landing.path, "append")
    landing.land((4, "d"))
    with pytest.raises(ConstraintViolationError):
        write_dataset(landing.frame((0, "a")), landing.path, "append")
    expected = [(1, "007", None), (2, "7", None), (3, None, True), (4, "d", None)]
    assert (
        rows_of(read_dataset(spark, landing.path))
        == landing.rows_by_name(table_name)
        == expected
    )


def test_rows_are_rebucketed_when_bucket_key_type_widens(spark, tmp_path, as_if_large):
    store_table(
        spark.range(100).selectExpr("int(id)"),
        str(tmp_path),
        bucket_by=["id"],
        buckets=4,
    )
    bigint_df = spark.range(100).union(spark.range(2**40, 2**40 + 1))
    evolve_table(bigint_df, str(tmp_path))
    upsert_path(str(tmp_path), bigint_df, "id")
    assert rows_of(read_dataset(spark, str(tmp_path))) == rows_of(bigint_df)
