"""Data quality checks. A suite runs as a single aggregation, so it takes one scan and shuffles no input rows.

Only uniqueness checks need a shuffle. They share a second scan, which reads and shuffles only their key columns.

A failed check is reported as a result row: it neither raises an error nor filters the data. Value
checks ignore nulls; use ``not_null`` to count those.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import and_

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    col,
    count,
    count_if,
    grouping,
    inline,
    length,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from lakeward.frames import column, create_local_df
from lakeward.functions.numbers import finite_or_null, within

RESULT_SCHEMA = "check_name string, evaluated bigint, unexpected bigint, observed double, success boolean"

STATISTICS = {"min": F.min, "max": F.max, "mean": avg, "stddev": stddev_samp}


def _null_literal() -> Column:
    return lit(None)


@dataclass(frozen=True, eq=False)
class Check:
    """A check defined by aggregate expressions; ``holds`` is its row-level predicate, if it has one.

    A check with a ``key`` aggregates over the row counts per key value instead of the input rows.
    """

    name: str
    success: Column
    evaluated: Column = field(default_factory=_null_literal)
    unexpected: Column = field(default_factory=_null_literal)
    observed: Column = field(default_factory=_null_literal)
    holds: Column | None = None
    key: frozenset[str] = frozenset()

    def named(self, name: str) -> Check:
        return replace(self, name=name)


def _build_count_check(
    name: str, evaluated: Column, unexpected: Column, tolerated_percent: float
) -> Check:
    success = unexpected * 100 <= evaluated * tolerated_percent
    return Check(name, success, evaluated, unexpected, observed=unexpected)


def check_condition(
    name: str, condition: Column, tolerated_percent: float = 0
) -> Check:
    """Check that every row satisfies the condition. A null result counts as a failure."""
    is_valid = condition.eqNullSafe(True)
    return replace(
        _build_count_check(name, count("*"), count_if(~is_valid), tolerated_percent),
        holds=is_valid,
    )


def not_null(col_name: str, tolerated_percent: float = 0) -> Check:
    """Check that the column contains no nulls. Empty strings pass."""
    return check_condition(
        f"{col_name} not null", column(col_name).isNotNull(), tolerated_percent
    )


def _build_value_check(
    col_name: str, label: str, condition: Column, tolerated_percent: float
) -> Check:
    is_valid = column(col_name).isNull() | condition
    check = _build_count_check(
        f"{col_name} {label}",
        count(column(col_name)),
        count_if(~is_valid),
        tolerated_percent,
    )
    return replace(check, holds=is_valid)


def between(
    col_name: str, low: float | None, high: float | None, tolerated_percent: float = 0
) -> Check:
    """Check that numeric values are within an inclusive range. NaN is always out of range."""
    return _build_value_check(
        col_name, "in range", within(column(col_name), low, high), tolerated_percent
    )


def check_length_between(
    col_name: str, low: float | None, high: float | None, tolerated_percent: float = 0
) -> Check:
    """Check that string lengths, in code points, are within an inclusive range."""
    return _build_value_check(
        col_name,
        "length",
        within(length(column(col_name)), low, high),
        tolerated_percent,
    )


def in_set(col_name: str, allowed: Collection, tolerated_percent: float = 0) -> Check:
    """Check that each value exactly matches one of the allowed values."""
    non_null_values = [value for value in allowed if value is not None]
    return _build_value_check(
        col_name, "in set", column(col_name).isin(non_null_values), tolerated_percent
    )


def matches(col_name: str, regex: str, tolerated_percent: float = 0) -> Check:
    """Check that each value contains a match for a Java regular expression."""
    return _build_value_check(
        col_name, "matches", column(col_name).rlike(regex), tolerated_percent
    )


def _copies(key: Collection[str]) -> str:
    return f"copies of {sorted(key)}"


def unique(*col_names: str, tolerated_percent: float = 0) -> Check:
    """Check for duplicate keys. Rows beyond the first per key are unexpected; keys containing a null are ignored."""
    rows_per_key = column(_copies(set(col_names)))
    total_rows = zeroifnull(F.sum(rows_per_key))
    check = _build_count_check(
        f"{', '.join(col_names)} unique",
        total_rows,
        total_rows - count(rows_per_key),
        tolerated_percent,
    )
    return replace(check, key=frozenset(col_names))


def _build_range_check(
    name: str, observed: Column, low: float | None, high: float | None
) -> Check:
    return Check(
        name, observed.isNotNull() & within(observed, low, high), observed=observed
    )


def row_count(low: float | None = None, high: float | None = None) -> Check:
    """Check that the row count is within an inclusive range."""
    return _build_range_check("row count", count("*"), low, high)


def check_statistic(
    statistic: str, col_name: str, low: float | None = None, high: float | None = None
) -> Check:
    """Check that the 'min', 'max', 'mean' or 'stddev' of the finite values is in range. Fails if it is undefined."""
    return _build_range_check(
        f"{col_name} {statistic}",
        STATISTICS[statistic](finite_or_null(column(col_name))),
        low,
        high,
    )


def _build_constant_check(name: str, passed: bool) -> Check:
    return Check(name, lit(passed), observed=lit(int(passed)))


def check_column_exists(schema: StructType, col_name: str) -> Check:
    """Check that the schema has a column with exactly this name."""
    return _build_constant_check(f"{col_name} exists", col_name in schema.names)


def check_column_type(schema: StructType, col_name: str, data_type: DataType) -> Check:
    """Check that the column exists and has the given data type."""
    return _build_constant_check(
        f"{col_name} type",
        col_name in schema.names and schema[col_name].dataType == data_type,
    )


@dataclass(frozen=True)
class Rule:
    """The configuration of a check, from a row of ``quality_rules`` or an entry in a load's settings.

    Supported kinds are 'not_null', 'unique', 'between', 'length', 'in_set' and 'matches'.
    """

    rule_id: int | str
    kind: str
    column_name: str | None
    suite: str | None = None
    min_value: float | None = None
    max_value: float | None = None
    allowed_values: Sequence[str | None] | None = None
    regex: str | None = None
    tolerated_percent: float | None = None


def _is_valid_regex(spark: SparkSession, regex: str | None) -> bool:
    if regex is None:
        return False
    try:
        # Validate through Spark: executors use Java regex syntax, which differs from Python's re.
        create_local_df(spark, [("",)], "text string").select(
            col("text").rlike(regex)
        ).first()
    except PySparkException:
        return False
    return True


def build_check_from_rule(df: DataFrame, rule: Rule) -> Check:
    """Build the check for a rule, named after its ``rule_id``.

    A rule that can't be applied to the DataFrame fails with null counts, without affecting other rules.
    """
    col_name = rule.column_name
    tolerated_percent = rule.tolerated_percent or 0
    data_type = df.schema[col_name].dataType if col_name in df.columns else None
    is_string = isinstance(data_type, StringType)
    match rule.kind:
        case "not_null" if data_type is not None:
            check = not_null(col_name, tolerated_percent)
        case "unique" if data_type is not None:
            check = unique(col_name, tolerated_percent=tolerated_percent)
        case "between" if isinstance(data_type, NumericType):
            check = between(col_name, rule.min_value, rule.max_value, tolerated_percent)
        case "length" if is_string:
            check = check_length_between(
                col_name, rule.min_value, rule.max_value, tolerated_percent
            )
        case "in_set" if is_string and rule.allowed_values is not None:
            check = in_set(col_name, rule.allowed_values, tolerated_percent)
        case "matches" if is_string and _is_valid_regex(df.sparkSession, rule.regex):
            check = matches(col_name, rule.regex, tolerated_percent)
        case _:
            check = Check("unusable", lit(False))
    return check.named(str(rule.rule_id))


def _count_by_keys(
    df: DataFrame, keys: Collection[frozenset[str]], by: Sequence[str]
) -> DataFrame:
    """Count rows per value of each key, with one count column per key. The count is null if the value contains a null."""
    key_cols = sorted(frozenset().union(*keys) - set(by))
    grouping_sets = [
        [*by, *map(column, cols)]
        for cols in sorted({tuple(sorted(key - set(by))) for key in keys})
    ]

    def count_for_key(key: frozenset[str]) -> Column:
        conditions = [column(name).isNotNull() for name in key]
        conditions += [
            grouping(column(name)) == 1 for name in key_cols if name not in key
        ]
        return when(reduce(and_, conditions), count("*")).alias(_copies(key))

    return df.groupingSets(grouping_sets, *by, *map(column, key_cols)).agg(
        *map(count_for_key, keys)
    )


def _outcomes(df: DataFrame, checks: Sequence[Check], by: Sequence[str]) -> DataFrame:
    result_structs = [
        struct(
            lit(check.name),
            check.evaluated,
            check.unexpected,
            check.observed,
            check.success,
        ).cast(StructType.fromDDL(RESULT_SCHEMA))
        for check in checks
    ]
    result_array = array(*result_structs).cast(f"array<struct<{RESULT_SCHEMA}>>")
    return (
        df.groupBy(*by)
        .agg(result_array.alias("_outcomes"))
        .select(*by, inline("_outcomes"))
    )


def validate(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Run the checks and return one ``RESULT_SCHEMA`` row per check, and per ``by`` group if given."""
    row_checks = [check for check in checks if not check.key]
    key_checks = [check for check in checks if check.key]
    if not key_checks:
        return _outcomes(df, row_checks, by)
    key_results_df = _outcomes(
        _count_by_keys(df, {check.key for check in key_checks}, by), key_checks, by
    )
    return (
        _outcomes(df, row_checks, by).unionByName(key_results_df)
        if row_checks
        else key_results_df
    )


def apply_rules(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Evaluate the rules against ``df`` and return them with ``evaluated``, ``unexpected`` and ``success`` added."""
    suite = [
        build_check_from_rule(df, Rule(**row.asDict())) for row in rules_df.collect()
    ]
    results_df = validate(df, suite).withColumn(
        "rule_id", col("check_name").cast(rules_df.schema["rule_id"].dataType)
    )
    return rules_df.join(results_df.drop("check_name", "observed"), "rule_id")


def score(results_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the percentage of checks (not rows) that passed, which is null for an empty suite."""
    counts_df = results_df.groupBy(*by).agg(
        count("*").alias("checks"), count_if("success").alias("passed")
    )
    return counts_df.withColumn(
        "success_percent", try_divide(col("passed") * 100, col("checks"))
    )


def failed_checks(checks: Sequence[Check]) -> Column:
    """Return an array column with the names of the checks each row fails, in the order given."""
    aggregate_only_names = [check.name for check in checks if check.holds is None]
    if aggregate_only_names:
        raise ValueError(
            f"These checks say nothing about a single row: {aggregate_only_names}"
        )
    return array_compact(array(*[when(~check.holds, check.name) for check in checks]))


def check_foreign_key(
    name: str,
    child_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str,
) -> DataFrame:
    """Check that every non-null ``foreign_key`` exists in ``parent_df``, returning a single result row.

    Both sides are unioned and aggregated by key, which avoids a join that a hot key could skew.
    """
    child_keys_df = child_df.select(
        column(foreign_key).alias("key"),
        lit(1).alias("uses"),
        lit(False).alias("known"),
    )
    parent_keys_df = parent_df.select(
        column(parent_key).alias("key"), lit(0).alias("uses"), lit(True).alias("known")
    )
    keys_df = (
        child_keys_df.unionByName(parent_keys_df)
        .groupBy("key")
        .agg(F.sum("uses").alias("uses"), bool_or("known").alias("known"))
    )
    has_key = col("key").isNotNull()
    is_orphan = has_key & ~col("known")

    def count_references(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("uses"))))

    return keys_df.agg(
        lit(name).alias("check_name"),
        count_references(has_key).alias("evaluated"),
        count_references(~has_key).alias("null_references"),
        count_references(is_orphan).alias("unexpected"),
        count_if(is_orphan).alias("missing_keys"),
        (count_if(is_orphan) == 0).alias("success"),
    )
