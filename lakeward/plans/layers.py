"""Lambda architecture: unified views over the batch and speed layers of the same records.

Spark can't union a batch DataFrame with a stream, so the speed layer is first written to the lake and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, every, lit, some, substring
from pyspark.sql.types import TimestampType

from lakeward.functions.text import parse_date
from lakeward.functions.times import format_timestamp_ntz, to_utc_timestamp_ntz
from lakeward.operators.skew import get_latest_per_key
from lakeward.schemas import MESSAGE_ORDER, RECORD_COLUMNS, RECORD_TOPIC
from lakeward.sinks.lake import store
from lakeward.sources.broker import filter_by_topic, parse_records
from lakeward.sources.configured import (
    SourceConfig,
    open_batch,
    open_stream,
    build_table_source_config,
    build_topic_source_config,
)
from lakeward.sources.tables import read_table
from lakeward.streaming.sinks import land
from lakeward.workspace import resolve_lake_dir

RECORD_KEY_COLUMNS = ("id", "ts")


def load_layers(
    spark: SparkSession,
    batch_source: SourceConfig,
    stream_source: SourceConfig,
    lake_root: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the batch layer, aligned to the speed layer's schema, and the refreshed speed layer."""
    batch_df = open_batch(spark, batch_source).withColumnRenamed("timestamp", "ts")
    stream_df = parse_records(open_stream(spark, stream_source), *MESSAGE_ORDER)
    speed_df = land(
        stream_df, f"{lake_root}/speed_layer", f"{lake_root}/progress/speed_layer"
    )
    if "ts" in batch_df.columns and isinstance(
        batch_df.schema["ts"].dataType, TimestampType
    ):
        batch_df = batch_df.withColumn(
            "ts", format_timestamp_ntz(to_utc_timestamp_ntz(col("ts")), "T")
        )
    aligned_columns = [
        (col(name) if name in batch_df.columns else lit(None))
        .try_cast(speed_df.schema[name].dataType)
        .alias(name)
        for name in RECORD_COLUMNS
    ]
    return batch_df.select(*aligned_columns), speed_df


def union_layers(batch_df: DataFrame, speed_df: DataFrame) -> DataFrame:
    """Union both layers, tagging each row with its source ``layer``."""
    return batch_df.select(lit("batch").alias("layer"), *RECORD_COLUMNS).unionByName(
        speed_df.select(lit("speed").alias("layer"), *RECORD_COLUMNS)
    )


def serving_view(batch_df: DataFrame, speed_df: DataFrame) -> DataFrame:
    """Return the distinct batch rows plus the latest message for each record key missing from the batch layer."""
    batch_df, speed_df = (
        df.dropna(subset=list(RECORD_KEY_COLUMNS)) for df in (batch_df, speed_df)
    )
    latest_df = get_latest_per_key(speed_df, RECORD_KEY_COLUMNS, MESSAGE_ORDER)
    return union_layers(
        batch_df.distinct(),
        latest_df.join(
            batch_df.select(*RECORD_KEY_COLUMNS).distinct(),
            list(RECORD_KEY_COLUMNS),
            "left_anti",
        ),
    )


def _load_layers_from_tables(
    spark: SparkSession, data_dir: str, lake_root: str
) -> tuple[DataFrame, DataFrame]:
    return load_layers(
        spark,
        build_table_source_config(data_dir, "batch_records"),
        build_topic_source_config(data_dir, RECORD_TOPIC),
        lake_root,
    )


def lambda_union_view(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the speed layer to the lake and return its union with the batch layer, without deduplicating."""
    return union_layers(
        *_load_layers_from_tables(spark, data_dir, resolve_lake_dir(spark, lake_dir))
    )


def lambda_serving_view(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the deduplicated view of both layers; the batch layer takes precedence for shared keys."""
    lake_root = resolve_lake_dir(spark, lake_dir)
    return store(
        serving_view(*_load_layers_from_tables(spark, data_dir, lake_root)),
        f"{lake_root}/serving_view",
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the records found in only one layer and those whose values match or differ across layers."""
    batch_df = read_table(spark, data_dir, "batch_records")
    stream_df = parse_records(
        filter_by_topic(read_table(spark, data_dir, "broker_messages"), RECORD_TOPIC)
    )
    in_batch = col("in_batch")
    in_stream = col("in_stream")
    values_match = col("agree")
    return (
        union_layers(batch_df, stream_df)
        .filter(col("id").isNotNull() & parse_date(col("ts")).isNotNull())
        .groupBy(*RECORD_KEY_COLUMNS, "value")
        .agg(
            some(col("layer") == "batch").alias("in_batch"),
            some(col("layer") == "speed").alias("in_stream"),
        )
        .groupBy(*RECORD_KEY_COLUMNS)
        .agg(
            some(in_batch).alias("in_batch"),
            some(in_stream).alias("in_stream"),
            every(in_batch & in_stream).alias("agree"),
        )
        .groupBy(substring("ts", 1, 10).cast("date").alias("day"))
        .agg(
            count_if(~in_stream).alias("only_batch"),
            count_if(~in_batch).alias("only_stream"),
            count_if(values_match).alias("agreeing"),
            count_if(in_batch & in_stream & ~values_match).alias("differing"),
        )
    )
