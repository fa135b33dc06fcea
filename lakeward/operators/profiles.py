"""Single-scan column profiling that reports statistics without exposing string values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    ceil,
    col,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    length,
    lit,
    octet_length,
    posexplode,
    sha2,
    struct,
    try_divide,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import FractionalType, StringType, StructField, TimestampType

from lakeward.frames import to_struct_type, column, create_local_df
from lakeward.functions.numbers import finite_or_null
from lakeward.functions.sketches import sketch_salt
from lakeward.schemas import TABLE_SCHEMAS

MAX_SHUFFLED_VALUE_LENGTH = 64
# An HLL sketch with 2^14 registers estimates a distinct count with a standard error of 0.8%.
SKETCH_BITS = 14
# A KLL sketch of this size has a rank error below 0.1% with 99% confidence.
QUANTILE_SAMPLES = 4000
# Columns with a higher null percentage are treated as optional.
MAX_NULL_PERCENT = 10


def _to_comparable_string(field: StructField) -> Column:
    """Cast a column to strings that are equal if and only if the original values are equal."""
    value = column(field.name)
    if isinstance(field.dataType, TimestampType):
        return unix_micros(value).cast("string")
    if isinstance(field.dataType, FractionalType):
        return (value + 0).cast("string")
    return value.cast("string")


def compute_exact_profile(df: DataFrame) -> DataFrame:
    """Compute each column's null, distinct and top-value counts, plus length statistics for strings."""
    cells = posexplode(
        array(*[_to_comparable_string(field) for field in df.schema])
    ).alias("column_no", "text")
    text = col("text")
    # Hash long values before the shuffle; grouping by length keeps hashes from colliding with short values.
    value_counts_df = (
        df.select(cells)
        .groupBy(
            "column_no",
            when(octet_length(text) > MAX_SHUFFLED_VALUE_LENGTH, sha2(text, 256))
            .otherwise(text)
            .alias("value"),
            length(text).alias("length"),
            (text.startswith(" ") | text.endswith(" ")).alias("padded"),
        )
        .agg(count("*").alias("rows"))
    )
    # Add a zero-count placeholder per column so that an empty table still yields a row for each column.
    placeholder_rows = [(idx, 0) for idx in range(len(df.columns))]
    placeholders_df = create_local_df(
        df.sparkSession, placeholder_rows, "column_no int, rows bigint"
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    is_string = get(
        lit([isinstance(field.dataType, StringType) for field in df.schema]),
        col("column_no"),
    )
    is_not_null = col("value").isNotNull()
    return (
        value_counts_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("column_no")
        .agg(
            get(lit(df.columns), col("column_no")).alias("column_name"),
            F.sum("rows").alias("row_count"),
            count_rows_where(~is_not_null).alias("null_count"),
            count_if(is_not_null).alias("distinct_count"),
            F.max(when(is_not_null, col("rows")).otherwise(0)).alias("top_count"),
            when(is_string, count_rows_where(col("length") == 0)).alias("empty_count"),
            when(is_string, count_rows_where(col("padded"))).alias("padded_count"),
            when(is_string, F.min("length")).alias("min_length"),
            when(is_string, F.max("length")).alias("max_length"),
        )
        .drop("column_no")
    )


def suggest_rules(df: DataFrame, suite: str) -> DataFrame:
    """Suggest rules that the DataFrame passes, as ``quality_rules`` rows for manual review.

    Columns with few nulls get a not-null rule that tolerates twice the current null rate, columns
    without duplicates get a uniqueness rule, and string columns get the observed length bounds
    (Schelter et al., "Automating large-scale data quality verification", 2018).
    """
    row_count = col("row_count")
    null_count = col("null_count")
    null_tolerance = ceil(try_divide(null_count * 200, row_count))
    candidates = (
        (
            "not_null",
            null_count * 100 <= row_count * MAX_NULL_PERCENT,
            None,
            None,
            null_tolerance,
        ),
        ("unique", col("distinct_count") == row_count - null_count, None, None, 0),
        ("length", isnotnull("min_length"), col("min_length"), col("max_length"), 0),
    )
    column_idx = array_position(lit(df.columns), col("column_name")) - 1
    rules = []
    for idx, (rule_type, applies, lower, upper, tolerance) in enumerate(
        candidates, start=1
    ):
        values = (
            column_idx * len(candidates) + idx,
            suite,
            rule_type,
            col("column_name"),
            lower,
            upper,
            None,
            None,
            tolerance,
        )
        rules.append(
            when(
                applies,
                struct(*map(lit, values)).cast(
                    to_struct_type(TABLE_SCHEMAS["quality_rules"])
                ),
            )
        )
    return (
        compute_exact_profile(df)
        .filter(row_count > null_count)
        .select(inline(array_compact(array(*rules))))
    )


def compute_approx_profile(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Profile the finite values of each numeric column: exact count and range, approximate distinct
    count and median. Only fixed-size sketches are shuffled.
    """
    # Sketch aggregates evaluate their input without codegen, so project it first.
    input_cols, partial_aggs, profiles = [], [], []
    for idx, name in enumerate(column_names):
        value = finite_or_null(column(name))
        number_col = f"number_{idx}"
        hash_col = f"hash_{idx}"
        partial_stats = col(f"lane_{idx}")
        input_cols += [
            value.cast("double").alias(number_col),
            when(value.isNotNull(), xxhash64(value)).alias(hash_col),
        ]
        partial_aggs.append(
            struct(
                count(number_col).alias("values"),
                F.min(number_col).alias("least"),
                F.max(number_col).alias("greatest"),
                hll_sketch_agg(hash_col, SKETCH_BITS).alias("distinct"),
                kll_sketch_agg_double(number_col, QUANTILE_SAMPLES).alias("quantiles"),
            ).alias(f"lane_{idx}")
        )
        value_count = zeroifnull(F.sum(partial_stats["values"]))
        quantile_sketch = kll_merge_agg_double(
            partial_stats["quantiles"], QUANTILE_SAMPLES
        )
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                value_count.alias("value_count"),
                F.min(partial_stats["least"]).alias("min_value"),
                F.max(partial_stats["greatest"]).alias("max_value"),
                hll_sketch_estimate(hll_union_agg(partial_stats["distinct"])).alias(
                    "distinct_estimate"
                ),
                when(
                    value_count > 0,
                    kll_sketch_get_quantile_double(quantile_sketch, lit(0.5)),
                ).alias("median_estimate"),
            )
        )
    partial_stats_df = df.select(*input_cols).groupBy(sketch_salt()).agg(*partial_aggs)
    return partial_stats_df.agg(array(*profiles).alias("profiles")).select(
        inline("profiles")
    )
