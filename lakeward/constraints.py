"""Row-level constraints enforced on every write to a lake table, whether by a batch job, stream or merge.

A constraint is a named boolean Spark SQL expression. As with a SQL CHECK constraint, a row violates it only if
it evaluates to false, so nulls pass unless the constraint specifies ``IS NOT NULL``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    expr,
    lit,
    nullif,
    raise_error,
    when,
)

from lakeward.definitions import DatasetDefinition, SchemaMismatch
from lakeward.frames import column


class ConstraintViolationError(SchemaMismatch):
    """Raised when a row violates a table constraint. The message omits row values, which may contain PII."""


def _violation_message(name: str) -> str:
    return f"A row breaks the table's constraint '{name}'"


def violated_constraints(constraints: Mapping[str, str]) -> Column:
    """Return an array of the names of the constraints a row violates, in declaration order."""
    names = [
        when(~expr(condition), lit(name)) for name, condition in constraints.items()
    ]
    return array_compact(array(*names)).cast("array<string>")


def enforce_constraints(df: DataFrame, definition: DatasetDefinition) -> DataFrame:
    """Add inline checks that fail the write on the first constraint violation, without an extra scan.

    The checks are embedded in a column expression. Spark could push a filter down below upstream joins and
    filters, where it would fail on rows that never reach the write.
    """
    if not definition.constraints:
        return df
    # Empty strings in partition columns are stored as null, and constraints must hold for the stored value.
    string_partition_cols = [
        name for name in definition.partition_by if (name, "string") in df.dtypes
    ]
    df = df.withColumns(
        {name: nullif(column(name), lit("")) for name in string_partition_cols}
    )
    target_col = min(
        df.columns,
        key=lambda name: name in (*definition.partition_by, *definition.bucket_by),
    )
    checked_value = column(target_col)
    for name, condition in reversed(list(definition.constraints.items())):
        checked_value = when(
            ~expr(condition), raise_error(lit(_violation_message(name)))
        ).otherwise(checked_value)
    return df.withColumn(target_col, checked_value)


@contextmanager
def naming_breaches(definition: DatasetDefinition) -> Iterator[None]:
    """Re-raise write failures caused by :func:`enforce_constraints` as :class:`ConstraintViolationError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        for message in map(_violation_message, definition.constraints):
            if f"[USER_RAISED_EXCEPTION] {message}" in str(error):
                raise ConstraintViolationError(message) from error
        raise
