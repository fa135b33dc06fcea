"""Guards for NaN and infinity. Spark orders NaN above every number, so simple comparisons can let it through."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, when


def is_finite(number: Column) -> Column:
    return F.abs(number.cast("double")) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), number)


def nan_to_null(number: Column) -> Column:
    return when(~isnan(number), number)


def within(
    number: Column, lower_bound: float | None, upper_bound: float | None
) -> Column:
    """Check whether a number is in an inclusive range. ``None`` or NaN bounds are ignored; NaN is never in range."""
    in_range = ~isnan(number)
    if lower_bound is not None and not math.isnan(lower_bound):
        in_range &= number >= lower_bound
    if upper_bound is not None and not math.isnan(upper_bound):
        in_range &= number <= upper_bound
    return in_range
