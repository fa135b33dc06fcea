"""Curation jobs: deduplicate records across all sources, and upsert stream corrections into a loaded table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from lakeward.frames import union_all
from lakeward.functions.privacy import digest
from lakeward.functions.text import parse_time
from lakeward.operators.merge import upsert_path
from lakeward.operators.protection import protect_columns
from lakeward.operators.skew import get_latest_per_key
from lakeward.operators.tracking import create_run_log
from lakeward.plans.load import RECORD_PROTECTION, LoadSettings, load_batch
from lakeward.schemas import (
    CATEGORIES,
    MAX_VALUE,
    MESSAGE_ORDER,
    MIN_VALUE,
    RECORD_COLUMNS,
    RECORD_CSV_SCHEMA,
    RECORD_JSON_SCHEMA,
    RECORD_TOPIC,
    VALID_ID_PATTERN,
)
from lakeward.sinks.batches import BatchedDataset
from lakeward.sinks.catalog import generate_database_location, publish
from lakeward.sinks.lake import write_routed_datasets, store_table
from lakeward.sources.broker import filter_by_topic, parse_records, with_payload
from lakeward.sources.configured import (
    SourceConfig,
    open_batch,
    open_stream,
    build_table_source_config,
    build_topic_source_config,
)
from lakeward.sources.tables import read_table, get_table_path
from lakeward.streaming.sinks import run_available_now, write_foreach_batch
from lakeward.workspace import resolve_lake_dir, materialized


def _validate_source_rows(df: DataFrame, source: str, *position_cols: str) -> DataFrame:
    """Validate a source's rows, hashing the id and adding the source, position and first error (``problem``)."""
    df = df.withColumnRenamed("timestamp", "ts")
    if dict(df.dtypes)["ts"] == "string":
        df = df.withColumn("ts", parse_time(col("ts")))
    rules = {
        "id": col("id").rlike(VALID_ID_PATTERN),
        "ts": isnotnull("ts"),
        "value": col("value").between(MIN_VALUE, MAX_VALUE),
        "category": col("category").isin(*CATEGORIES),
        "is_active": isnotnull("is_active"),
    }
    source_errors = [col("problem")] if "problem" in df.columns else []
    validation_errors = [
        when(~condition.eqNullSafe(True), f"invalid {name}")
        for name, condition in rules.items()
    ]
    return df.select(
        lit(source).alias("source"),
        concat_ws(":", *position_cols).alias("place"),
        digest(col("id")).alias("id"),
        *RECORD_COLUMNS[1:],
        coalesce(*source_errors, *validation_errors).alias("problem"),
    )


def _ingest_messages(
    spark: SparkSession, config: SourceConfig, lake_root: str
) -> DataFrame:
    """Validate and store the messages that arrived since the last run, and return those from all runs."""
    payload_error = when(isnull("payload"), "value is no JSON object").alias("problem")
    messages_df = with_payload(open_stream(spark, config), RECORD_JSON_SCHEMA)
    validated_df = _validate_source_rows(
        messages_df.select("*", "payload.*", payload_error),
        "stream",
        "partition_no",
        "msg_offset",
    )
    sink = BatchedDataset(spark, f"{lake_root}/judged_messages")
    run_available_now(
        write_foreach_batch(
            validated_df, f"{lake_root}/progress/judged_messages", sink.write
        )
    )
    return sink.read(validated_df.schema).drop("batch_id")


def all_sources_curated_load(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    database: str = "curated",
    name: str = "records",
    sources: Mapping[str, SourceConfig] = MappingProxyType({}),
) -> DataFrame:
    """Deduplicate and publish the valid records from the CSV, API, batch and stream sources.

    Invalid records and unparseable lines, pages and messages are quarantined with their source and
    rejection reason. Ids are hashed before anything is written. ``sources`` overrides any of the four
    source configurations.
    """
    lake_root = resolve_lake_dir(spark, lake_dir)
    api_params = {
        "archive": get_table_path(data_dir, "api_responses"),
        "schema": RECORD_JSON_SCHEMA,
        "mark_unusable": True,
    }
    source_configs = {
        "batch": build_table_source_config(data_dir, "batch_records"),
        "csv": {
            "type": "csv",
            "params": {
                "archive": get_table_path(data_dir, "csv_lines"),
                "schema": RECORD_CSV_SCHEMA,
            },
        },
        "api": {"type": "api", "params": api_params},
        "stream": build_topic_source_config(data_dir, RECORD_TOPIC),
        **sources,
    }
    with create_run_log(spark, lake_root, "all_sources_curated_load") as run_log:
        source_dfs = {
            "stream": _ingest_messages(spark, source_configs["stream"], lake_root)
        }
        for source in ("batch", "csv", "api"):
            df = open_batch(spark, source_configs[source])
            position_cols = [
                column
                for column in ("file_id", "line_no", "response_id", "record_no")
                if column in df.columns
            ]
            source_dfs[source] = _validate_source_rows(df, source, *position_cols)
        validated_df = union_all(list(source_dfs.values()))
        route = when(isnull("problem"), "accepted").otherwise("quarantine")
        dataset_columns = {
            "accepted": ("source", *RECORD_COLUMNS),
            "quarantine": validated_df.columns,
        }
        routed_dfs = write_routed_datasets(
            validated_df, f"{lake_root}/deliveries", route, dataset_columns
        )
        row_sources_df = union_all([df.select("source") for df in routed_dfs.values()])
        counts_by_source = dict(row_sources_df.groupBy("source").count().collect())
        for source, df in source_dfs.items():
            run_log.lineage(
                df,
                "ingest",
                {"source": source, "target": "deliveries"},
                counts_by_source.get(source, 0),
            )

        deduplicated_df = (
            routed_dfs["accepted"]
            .groupBy(*RECORD_COLUMNS)
            .agg(sort_array(collect_set("source")).alias("sources"))
        )
        curated_df = store_table(deduplicated_df, f"{lake_root}/{name}")
        run_log.lineage(curated_df, "curate", {"source": "deliveries", "target": name})
        return publish(
            curated_df, name, database, generate_database_location(lake_root, database)
        )


def lake_table_corrections(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    database: str = "curated",
    table_format: str = "parquet",
) -> DataFrame:
    """Load ``batch_data``, upsert the latest version of each record from the topic, and publish the table.

    Every step accesses the table by path only. Corrections get the same column protection as the
    load, so they match on the hashed id and the unparsed timestamp.
    """
    lake_root = resolve_lake_dir(spark, lake_dir)
    settings = replace(
        LoadSettings.for_tables(data_dir, lake_root), table_format=table_format
    )
    merge_keys = ["id", "ts"]
    records_df = parse_records(
        filter_by_topic(read_table(spark, data_dir, "broker_messages"), RECORD_TOPIC),
        *MESSAGE_ORDER,
    )
    corrections_df = get_latest_per_key(
        protect_columns(records_df.dropna(subset=merge_keys), RECORD_PROTECTION),
        merge_keys,
        MESSAGE_ORDER,
    )
    with create_run_log(spark, lake_root, "lake_table_corrections") as run_log:
        load_batch(spark, settings, run_log)
        with run_log.stage("merge"), materialized(corrections_df) as source_df:
            upsert_path(settings.batch_path, source_df, merge_keys, table_format)
        table_params = {"path": settings.batch_path, "table_format": table_format}
        merged_df = open_batch(spark, {"type": "lake", "params": table_params})
        run_log.lineage(
            merged_df, "upsert", {"source": RECORD_TOPIC, "target": "batch_data"}
        )
        return publish(
            merged_df,
            "batch_data",
            database,
            generate_database_location(lake_root, database),
            table_format,
        )
