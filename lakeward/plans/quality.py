"""Data quality jobs: validation, scoring, quality gates and profiling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    least,
    lit,
    size,
    when,
)
from pyspark.sql.types import DoubleType

from lakeward.frames import (
    create_local_df,
    observe,
    union_all,
    with_column_evaluated_once,
)
from lakeward.functions.numbers import within
from lakeward.functions.text import parse_date
from lakeward.operators import checks
from lakeward.operators.alerts import flag_threshold_breaches
from lakeward.operators.profiles import (
    compute_approx_profile,
    compute_exact_profile,
    suggest_rules,
)
from lakeward.operators.tracking import create_run_log
from lakeward.schemas import (
    CATEGORIES,
    MAX_VALUE,
    MIN_VALUE,
    RECORD_COLUMNS,
    VALID_ID_PATTERN,
)
from lakeward.sinks.lake import store, write_routed_datasets
from lakeward.sources.tables import read_table, get_table_path
from lakeward.workspace import resolve_lake_dir

OUTCOME_COLUMNS = ("evaluated", "unexpected", "success")

DAILY_TOLERATED_PERCENT = 5

DRIFT_BINS = 10
DRIFT_MIN_ROWS = 100
DRIFT_MAX_PERCENT = 20

# (check name, child table, foreign key column, parent table, parent key column)
FOREIGN_KEYS = (
    ("line_order", "lineitem", "l_orderkey", "orders", "o_orderkey"),
    ("line_part", "lineitem", "l_partkey", "part", "p_partkey"),
    ("order_customer", "orders", "o_custkey", "customer", "c_custkey"),
    ("record_account", "batch_records", "id", "people", "account_code"),
)

LINEITEM_NUMERIC_COLUMNS = (
    "l_orderkey",
    "l_partkey",
    "l_suppkey",
    "l_linenumber",
    "l_quantity",
    "l_extendedprice",
    "l_discount",
    "l_tax",
)


def quality_suite(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate ``people`` against ``quality_rules`` in one scan and write rule outcomes and suite scores."""
    lake_root = resolve_lake_dir(spark, lake_dir)
    outcomes_df = checks.apply_rules(
        read_table(spark, data_dir, "people"),
        read_table(spark, data_dir, "quality_rules"),
    )
    stored_df = store(
        outcomes_df.select("rule_id", "suite", *OUTCOME_COLUMNS),
        f"{lake_root}/quality/outcomes",
    )
    store(checks.score(stored_df, ["suite"]), f"{lake_root}/quality/scores")
    return stored_df


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the ``events`` and ``customer`` suites by the percentage of checks that pass."""
    suites = {
        "events": (
            read_table(spark, data_dir, "events"),
            [
                checks.unique("event_id"),
                checks.not_null("user_id"),
                checks.between("value", 0, 200),
                checks.in_set("event_type", ("click", "purchase", "signup", "view")),
                checks.not_null("ts"),
            ],
        ),
        "customer": (
            read_table(spark, data_dir, "customer"),
            [
                checks.unique("c_custkey"),
                checks.not_null("c_name"),
                checks.between("c_acctbal", 0, 10_000),
                checks.check_length_between("c_mktsegment", 1, 10),
            ],
        ),
        "empty": (create_local_df(spark, [], "unused int"), []),
    }
    scores = {
        name: checks.score(checks.validate(df, suite))
        for name, (df, suite) in suites.items()
    }
    return union_all(
        [
            score_df.select(lit(name).alias("suite"), "*")
            for name, score_df in scores.items()
        ]
    )


def table_level_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the row count, column statistics, key uniqueness and schema of ``lineitem``."""
    lineitem_df = read_table(spark, data_dir, "lineitem")
    suite = {
        "row_count": checks.row_count(low=1000),
        "min_quantity": checks.check_statistic("min", "l_quantity", low=1),
        "max_discount": checks.check_statistic("max", "l_discount", high=0.08),
        "mean_price": checks.check_statistic(
            "mean", "l_extendedprice", 10_000, 100_000
        ),
        "stddev_quantity": checks.check_statistic("stddev", "l_quantity", high=20),
        "unique_line": checks.unique("l_orderkey", "l_linenumber"),
        "has_comment": checks.check_column_exists(lineitem_df.schema, "l_comment"),
        "quantity_is_double": checks.check_column_type(
            lineitem_df.schema, "l_quantity", DoubleType()
        ),
    }
    named_checks = [check.named(name) for name, check in suite.items()]
    return checks.validate(lineitem_df, named_checks).select(
        "check_name", "observed", "success"
    )


def cross_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity of the ingested tables by counting orphaned rows per foreign key."""
    table_names = {
        name
        for _, child_table, _, parent_table, _ in FOREIGN_KEYS
        for name in (child_table, parent_table)
    }
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return union_all(
        [
            checks.check_foreign_key(
                name, tables[child_table], foreign_key, tables[parent_table], parent_key
            )
            for name, child_table, foreign_key, parent_table, parent_key in FOREIGN_KEYS
        ]
    )


def quality_gate_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load valid batch records, quarantine invalid ones with their failed checks, and return both."""
    lake_root = resolve_lake_dir(spark, lake_dir)
    gate_checks = [
        checks.check_condition("id", col("id").rlike(VALID_ID_PATTERN)),
        checks.check_condition("ts", parse_date(col("ts")).isNotNull()),
        checks.check_condition("value", within(col("value"), MIN_VALUE, MAX_VALUE)),
        checks.check_condition("category", col("category").isin(*CATEGORIES)),
        checks.not_null("is_active").named("is_active"),
    ]
    checked_df = with_column_evaluated_once(
        read_table(spark, data_dir, "batch_records"),
        "failed_checks",
        checks.failed_checks(gate_checks),
    )
    is_valid = size("failed_checks") == 0
    checked_df, observation = observe(
        checked_df, accepted=count_if(is_valid), quarantine=count_if(~is_valid)
    )
    with create_run_log(spark, lake_root, "quality_gate_load") as run_log:
        datasets = write_routed_datasets(
            checked_df,
            f"{lake_root}/gated_records",
            when(is_valid, "accepted").otherwise("quarantine"),
            {
                "accepted": RECORD_COLUMNS,
                "quarantine": (*RECORD_COLUMNS, "failed_checks"),
            },
        )
        for name, dataset_df in datasets.items():
            run_log.lineage(
                dataset_df,
                "store",
                {"source": "batch_records", "target": name},
                observation.get[name],
            )
    datasets["accepted"] = datasets["accepted"].withColumn(
        "failed_checks", array().cast("array<string>")
    )
    return union_all(
        [
            df.select(*RECORD_COLUMNS, lit(name).alias("dataset"), "failed_checks")
            for name, df in datasets.items()
        ]
    )


def daily_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily quality score for batch records and flag threshold breaches.

    Records without a valid timestamp are grouped under a null day.
    """
    records_df = read_table(spark, data_dir, "batch_records").withColumn(
        "day", parse_date(col("ts"))
    )
    value = col("value")
    category = col("category")
    conditions = {
        "id present": isnotnull("id"),
        "value present": value.isNotNull(),
        "value in range": value.isNull() | within(value, MIN_VALUE, MAX_VALUE),
        "category known": category.isNull() | category.isin(*CATEGORIES),
        "state present": isnotnull("is_active"),
    }
    suite = [
        checks.check_condition(name, condition, DAILY_TOLERATED_PERCENT)
        for name, condition in conditions.items()
    ]
    scores_df = checks.score(
        checks.validate(records_df, suite, ["day"]), ["day", "evaluated"]
    )
    metrics_df = scores_df.withColumns(
        {"metric": lit("success_percent"), "value": col("success_percent")}
    )
    return flag_threshold_breaches(
        metrics_df, read_table(spark, data_dir, "metric_thresholds")
    ).select(
        "day",
        col("evaluated").alias("row_count"),
        col("passed").cast("int"),
        "success_percent",
        col("direction").alias("alert"),
    )


def value_drift_alerts(
    spark: SparkSession, data_dir: str, baseline_until: str = "2025-03-08"
) -> DataFrame:
    """Detect drift by comparing each category's daily histogram of valid values with its baseline.

    The baseline is the category's histogram over the days before ``baseline_until``.
    ``distance`` is the total variation distance: the fraction of rows that would have to change bins.
    """
    value = col("value")
    valid_df = read_table(spark, data_dir, "batch_records").filter(
        within(value, MIN_VALUE, MAX_VALUE) & col("category").isin(*CATEGORIES)
    )
    bin_no = least(floor(floor(value) / (MAX_VALUE / DRIFT_BINS)), lit(DRIFT_BINS - 1))
    bin_counts = [
        count_if(col("bin_no") == i).alias(f"bin_{i}") for i in range(DRIFT_BINS)
    ]
    histograms_df = (
        valid_df.select(
            "category", parse_date(col("ts")).alias("day"), bin_no.alias("bin_no")
        )
        .groupBy("category", "day")
        .agg(count("*").alias("row_count"), *bin_counts)
    )

    # The window runs over daily aggregates, not raw records. Integer arithmetic keeps the alert exact.
    def sum_baseline(column_name: str) -> Column:
        baseline_count = when(col("day") < baseline_until, col(column_name))
        return (
            F.sum(baseline_count)
            .over(Window.partitionBy("category"))
            .cast("decimal(18,0)")
        )

    row_count = col("row_count").cast("decimal(18,0)")
    distance_numerator = sum(
        F.abs(
            col(f"bin_{i}").cast("decimal(18,0)") * sum_baseline("row_count")
            - sum_baseline(f"bin_{i}") * row_count
        )
        for i in range(DRIFT_BINS)
    )
    drift_df = histograms_df.withColumns(
        {
            "moved": distance_numerator,
            "movable": sum_baseline("row_count") * row_count * 2,
        }
    )
    has_drifted = col("moved") * 100 > col("movable") * DRIFT_MAX_PERCENT
    return drift_df.filter(col("day") >= baseline_until).select(
        "category",
        "day",
        "row_count",
        (col("moved").cast("double") / col("movable").cast("double")).alias("distance"),
        ((col("row_count") >= DRIFT_MIN_ROWS) & has_drifted)
        .eqNullSafe(True)
        .alias("alert"),
    )


def column_profile(
    spark: SparkSession, data_dir: str, table: str = "people"
) -> DataFrame:
    """Compute an exact profile of every column in a table, as a basis for writing checks."""
    return compute_exact_profile(read_table(spark, data_dir, table))


def suggested_quality_rules(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Derive rules from the ``people`` profile, store them, and evaluate them on ``people_updates``.

    A rule that fails on the updates is either too strict or has detected a change in the source data.
    """
    suggested_df = suggest_rules(read_table(spark, data_dir, "people"), "suggested")
    rules_df = store(
        suggested_df,
        get_table_path(
            f"{resolve_lake_dir(spark, lake_dir)}/suggested", "quality_rules"
        ),
    )
    outcomes_df = checks.apply_rules(
        read_table(spark, data_dir, "people_updates"), rules_df
    )
    return outcomes_df.select(
        "column_name",
        "kind",
        "min_value",
        "max_value",
        "tolerated_percent",
        *OUTCOME_COLUMNS,
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a low-cost approximate profile of the numeric ``lineitem`` columns using sketches."""
    return compute_approx_profile(
        read_table(spark, data_dir, "lineitem"), LINEITEM_NUMERIC_COLUMNS
    )
