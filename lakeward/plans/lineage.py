"""Record lineage, and analyze runs and datasets from the entries in ``lineage_log``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    map_entries,
    max_by,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from lakeward.functions.times import SECONDS_PER_DAY, whole_seconds_between
from lakeward.operators import graph
from lakeward.operators.ordering import with_previous_row
from lakeward.operators.protection import select_columns_for_roles, with_email_pseudonym
from lakeward.operators.skew import lookup_join, join_settings
from lakeward.operators.tracking import create_run_log
from lakeward.sources.tables import read_table
from lakeward.workspace import resolve_lake_dir, materialize

LOG_ORDER = ("logged_at", "entry_id")
MAX_ROW_LOSS_PERCENT = 1
WRITE_OPERATIONS = ("store", "upsert", "publish")
STALE_AFTER_SECONDS = 2 * SECONDS_PER_DAY
CONFIDENTIAL_COLUMNS_POLICY = {"hr": ("email", "ssn", "salary")}


def _get_metadata_value(key: str) -> Column:
    return try_element_at("metadata", lit(key))


def lineage_records(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Prepare the people table for analysts, append a lineage record after each step, and return the records."""
    log = create_run_log(spark, resolve_lake_dir(spark, lake_dir), "lineage_records")

    def record_lineage(df: DataFrame, operation: str, **metadata: str) -> DataFrame:
        log.lineage(df, operation, metadata)
        log.flush()
        return df

    people = record_lineage(
        read_table(spark, data_dir, "people"), "batch_ingestion", source="people"
    )
    people = record_lineage(with_email_pseudonym(people, "email"), "pseudonymize")
    record_lineage(
        select_columns_for_roles(people, ["analyst"], CONFIDENTIAL_COLUMNS_POLICY),
        "access_control",
        role="analyst",
    )
    metadata_pairs = transform(
        map_entries("metadata"),
        lambda entry: concat_ws("=", entry["key"], entry["value"]),
    )
    records = log.stored("lineage_log")
    return records.select(
        "operation",
        "column_names",
        "row_count",
        metadata_pairs.alias("metadata"),
        "logged_at",
    )


def lineage_row_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the operations that changed a run's row count, and alert on a drop of more than 1%."""
    entries = (
        read_table(spark, data_dir, "lineage_log")
        .filter(col("run_id").isNotNull())
        .select("run_id", *LOG_ORDER, "operation", "row_count")
        .distinct()
    )
    rows_before = col("previous.row_count")
    rows_after = col("row_count")
    row_delta = rows_after.cast("decimal(20,0)") - rows_before
    return (
        with_previous_row(entries, ["run_id"], LOG_ORDER, ["operation", "row_count"])
        .filter(rows_before != rows_after)
        .select(
            "entry_id",
            "run_id",
            "operation",
            col("previous.operation").alias("previous_operation"),
            rows_before.alias("rows_before"),
            rows_after.alias("rows_after"),
            try_divide((row_delta * 100).cast("double"), rows_before).alias(
                "change_percent"
            ),
            (row_delta * -100 > rows_before * MAX_ROW_LOSS_PERCENT).alias("alert"),
        )
    )


def lineage_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: entries whose columns differ from the previous entry for the same dataset and operation."""
    column_names = array_compact("column_names")
    entries = (
        read_table(spark, data_dir, "lineage_log")
        .select(
            _get_metadata_value("target").alias("dataset"),
            "operation",
            *LOG_ORDER,
            column_names.alias("names"),
        )
        .filter(col("dataset").isNotNull())
        .distinct()
    )
    previous_columns = col("previous.names")
    current_columns = col("names")
    return (
        with_previous_row(entries, ["dataset", "operation"], LOG_ORDER, ["names"])
        .filter(previous_columns != current_columns)
        .select(
            "entry_id",
            "dataset",
            "operation",
            "logged_at",
            sort_array(array_except(current_columns, previous_columns)).alias(
                "added_columns"
            ),
            sort_array(array_except(previous_columns, current_columns)).alias(
                "removed_columns"
            ),
        )
    )


def dataset_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset's last write; alert if it was empty or is over two days older than the latest log entry."""
    entries = read_table(spark, data_dir, "lineage_log")
    latest_logged_at = entries.select(F.max("logged_at")).scalar()
    alert = when(col("age_seconds") > STALE_AFTER_SECONDS, "stale").when(
        col("last_row_count") == 0, "empty"
    )
    return (
        entries.filter(col("operation").isin(*WRITE_OPERATIONS))
        .select(_get_metadata_value("target").alias("dataset"), *LOG_ORDER, "row_count")
        .filter(col("dataset").isNotNull())
        .distinct()
        .groupBy("dataset")
        .agg(
            count("*").alias("writes"),
            F.max("logged_at").alias("last_written_at"),
            max_by("row_count", struct(*LOG_ORDER)).alias("last_row_count"),
        )
        .withColumn(
            "age_seconds",
            whole_seconds_between(col("last_written_at"), latest_logged_at),
        )
        .withColumn("alert", alert)
    )


def _read_lineage_edges(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read the lineage entries as edges from ``source`` to ``target``, excluding self-loops."""
    endpoints = [
        _get_metadata_value(endpoint).alias(endpoint)
        for endpoint in ("source", "target")
    ]
    return (
        read_table(spark, data_dir, "lineage_log")
        .select(*endpoints, *extra_columns)
        .filter(col("source") != col("target"))
    )


def lineage_downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downstream datasets of each root dataset (one with no inputs), with the minimum hop count."""
    edges = materialize(_read_lineage_edges(spark, data_dir).distinct())
    root_nodes = (
        graph.extract_nodes(edges)
        .filter(~col("has_input"))
        .select(col("node").alias("origin"), "node")
    )
    downstream_df = graph.compute_shortest_hops(
        materialize(root_nodes), edges, ["origin"]
    )
    return downstream_df.select("origin", col("node").alias("dataset"), "hops")


def sensitive_column_spread(
    spark: SparkSession, data_dir: str, origin: str = "raw/people"
) -> DataFrame:
    """Trace each column listed in ``role_grants`` downstream from ``origin``, following the edges that include it."""
    sensitive_columns = (
        read_table(spark, data_dir, "role_grants").select("column_name").distinct()
    )
    dataset_edges = _read_lineage_edges(spark, data_dir, "column_names")
    column_edges = dataset_edges.select(
        "source", "target", explode("column_names").alias("column_name")
    )
    # Each node is a (column, dataset) pair, so a single traversal traces all columns.
    endpoints = [
        struct("column_name", col(endpoint).alias("dataset")).alias(endpoint)
        for endpoint in ("source", "target")
    ]
    edges = materialize(
        join_settings(column_edges, sensitive_columns, ["column_name"], "left_semi")
        .distinct()
        .select(*endpoints)
    )
    start_nodes = sensitive_columns.select(
        struct("column_name", lit(origin).alias("dataset")).alias("node")
    )
    return graph.compute_shortest_hops(start_nodes, edges).select(
        "node.column_name", "node.dataset", "hops"
    )


def lineage_rebuild_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topologically sort datasets into rebuild waves, treating each strongly connected component as one group."""
    edges = materialize(_read_lineage_edges(spark, data_dir).distinct())
    cyclic_components = materialize(graph.find_cyclic_components(edges))
    group_depths = graph.compute_longest_paths(
        materialize(graph.contracted(edges, cyclic_components))
    )
    labeled_nodes = graph.extract_nodes(edges).join(cyclic_components, "node", "left")
    datasets = labeled_nodes.select(
        col("node").alias("dataset"),
        coalesce("label", "node").alias("group_name"),
        coalesce("size", lit(1)).alias("group_size"),
    )
    datasets_with_depth = lookup_join(
        datasets, group_depths.withColumnRenamed("node", "group_name"), ["group_name"]
    )
    return datasets_with_depth.select(
        "dataset", "group_name", "group_size", zeroifnull("depth").alias("wave")
    )
