"""Config-driven sources: ``{"type": ..., "params": {...}}``. Type names must match exactly."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lakeward.schemas import RESPONSES_SCHEMA, TABLE_SCHEMAS
from lakeward.sources import broker, csv_files, rest
from lakeward.sources.database import read_database
from lakeward.sources.jdbc import Database
from lakeward.sources.lake import read_dataset
from lakeward.sources.synthetic import generate_records
from lakeward.sources.tables import get_table_path

SourceConfig = Mapping[str, Any]
Reader = Callable[..., DataFrame]


class UnsupportedSourceError(ValueError):
    """Raised when a source config's type is missing or has no registered reader."""


def _read_csv_source(
    spark: SparkSession, archive: str | None = None, **params
) -> DataFrame:
    """Read CSV files at ``path``, or parse ``archive`` lines with ``schema``. Malformed lines are flagged and kept."""
    if archive is None:
        return csv_files.read_csv(spark, **params)
    parsed_df = csv_files.parse_lines(
        read_dataset(spark, archive, TABLE_SCHEMAS["csv_lines"]), **params
    )
    return parsed_df.withColumn(
        "line_text", when(col("problem").isNotNull(), col("line_text"))
    )


def _read_api_source(
    spark: SparkSession,
    archive: str | None = None,
    mark_unusable: bool = False,
    **params,
) -> DataFrame:
    """Read records from a live ``url``, or from the valid pages in an ``archive`` of raw responses.

    With ``mark_unusable``, each invalid archived response yields one row with its error in ``problem``.
    """
    if archive is None:
        return rest.read_api(spark, **params)
    responses_df = read_dataset(spark, archive, RESPONSES_SCHEMA)
    pages_df = rest.parse_pages(
        responses_df, params.get("schema") or rest.infer_schema(responses_df)
    )
    return (
        rest.records_and_problems(pages_df, "response_id")
        if mark_unusable
        else rest.page_records(pages_df)
    )


def _read_database_source(
    spark: SparkSession, url: str, properties: Mapping[str, str] | None = None, **params
) -> DataFrame:
    return read_database(spark, Database(url, properties or {}), **params)


def _read_simulated_source(spark: SparkSession, **params) -> DataFrame:
    return generate_records(spark, **params).drop("row_no")


BATCH_READERS: Mapping[str, Reader] = {
    "csv": _read_csv_source,
    "api": _read_api_source,
    "database": _read_database_source,
    "simulated": _read_simulated_source,
    "lake": read_dataset,
    "table": lambda spark, name: spark.table(name),
}
STREAM_READERS: Mapping[str, Reader] = {
    "kafka": broker.read_kafka,
    "archive": broker.read_archive,
}


def _open_source(
    spark: SparkSession, config: SourceConfig, readers: Mapping[str, Reader], mode: str
) -> DataFrame:
    source_type = config.get("type")
    if source_type not in readers:
        raise UnsupportedSourceError(
            f"Unsupported {mode} source type {source_type!r}; use one of {list(readers)}"
        )
    return readers[source_type](spark, **config.get("params", {}))


def open_batch(spark: SparkSession, config: SourceConfig) -> DataFrame:
    """Read the configured batch source, passing ``params`` to its reader."""
    return _open_source(spark, config, BATCH_READERS, "batch")


def open_stream(spark: SparkSession, config: SourceConfig) -> DataFrame:
    """Stream raw messages from the configured source."""
    return _open_source(spark, config, STREAM_READERS, "stream")


def build_table_source_config(data_dir: str, table_name: str) -> SourceConfig:
    """Build the batch source config for an input table."""
    return {
        "type": "lake",
        "params": {
            "path": get_table_path(data_dir, table_name),
            "schema": TABLE_SCHEMAS[table_name],
        },
    }


def build_topic_source_config(data_dir: str, topic: str | None) -> SourceConfig:
    """Build the streaming source config for a topic in ``broker_messages``, or for all topics if it is None."""
    return {
        "type": "archive",
        "params": {"path": get_table_path(data_dir, "broker_messages"), "topic": topic},
    }


def open_topic(
    spark: SparkSession,
    data_dir: str,
    topic: str | None,
    source: SourceConfig | str | None,
) -> DataFrame:
    """Stream messages from the ``source`` config (a mapping or JSON), defaulting to ``topic`` in ``data_dir``."""
    if source is None:
        return open_stream(spark, build_topic_source_config(data_dir, topic))
    return open_stream(spark, json.loads(source) if isinstance(source, str) else source)
