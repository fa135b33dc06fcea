"""Read messages from Kafka or a Kafka archive into a common seven-column envelope schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeward.frames import to_struct_type
from lakeward.functions.json_fields import with_json_object
from lakeward.functions.text import utf8_or_null, utf8_repaired
from lakeward.schemas import MESSAGES_SCHEMA, RECORD_JSON_SCHEMA
from lakeward.sources.tables import stream_files

# The Kafka source's columns, in the same order as MESSAGES_SCHEMA.
KAFKA_COLUMNS = (
    "key",
    "value",
    "topic",
    "partition",
    "offset",
    "timestamp",
    "timestampType",
)


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a topic. A new query starts at the latest offsets unless ``startingOffsets`` is set."""
    kafka_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        **(options or {}),
    }
    raw_df = spark.readStream.format("kafka").options(**kafka_options).load()
    return raw_df.select(*KAFKA_COLUMNS).toDF(*to_struct_type(MESSAGES_SCHEMA).names)


def read_archive(
    spark: SparkSession,
    path: str,
    topic: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream archived messages from the beginning, optionally filtered by topic."""
    messages_df = stream_files(spark, path, MESSAGES_SCHEMA, options)
    return messages_df if topic is None else filter_by_topic(messages_df, topic)


def filter_by_topic(messages_df: DataFrame, topic: str) -> DataFrame:
    return messages_df.filter(col("topic") == topic)


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Decode the message key and value as UTF-8 strings without parsing the payload."""
    return messages_df.withColumns(
        {name: utf8_repaired(col(name)) for name in ("msg_key", "msg_value")}
    )


def with_payload(messages_df: DataFrame, schema: str) -> DataFrame:
    """Add a ``payload`` struct parsed with ``schema``, which is null unless the value is a UTF-8 JSON object."""
    decoded_value = utf8_or_null(col("msg_value"))
    return with_json_object(
        messages_df, "payload", decoded_value, to_struct_type(schema)
    )


def parse_records(messages_df: DataFrame, *envelope_columns: str) -> DataFrame:
    """Return ``envelope_columns`` followed by the parsed record fields, dropping unparseable messages."""
    records_df = with_payload(messages_df, RECORD_JSON_SCHEMA).filter(
        col("payload").isNotNull()
    )
    return records_df.select(*envelope_columns, "payload.*").withColumnRenamed(
        "timestamp", "ts"
    )
