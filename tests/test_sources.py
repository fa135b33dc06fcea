"""Tests for source readers and reader selection. All URLs, keys and payloads are fake."""

import io
import urllib.error
import urllib.request
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import lit

from lakeward.frames import create_local_df
from lakeward.schemas import MESSAGES_SCHEMA
from lakeward.sources.broker import read_kafka
from lakeward.sources.configured import UnsupportedSourceError, open_batch, open_stream

URL = "https://api.example/records"


def serving(responses: dict):
    """Return a stub transport that looks up responses by URL, defaulting to a 404."""
    return lambda url, timeout: responses.get(url, (404, None))


@pytest.fixture
def csv_path(tmp_path) -> str:
    path = tmp_path / "delivery.csv"
    path.write_text('id,amount\n007,1\n"a, ""b""",2\n')
    return str(path)


def test_read_kafka_passes_options_and_renames_envelope_columns(spark):
    mock_spark = MagicMock()
    reader = mock_spark.readStream.format.return_value
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    reader.options.return_value.load.return_value = create_local_df(
        spark, [], kafka_schema
    ).withColumn("headers", lit(None))
    messages_df = read_kafka(
        mock_spark, "broker:9092", "events", {"startingOffsets": "earliest"}
    )
    mock_spark.readStream.format.assert_called_once_with("kafka")
    reader.options.assert_called_once_with(
        **{
            "kafka.bootstrap.servers": "broker:9092",
            "subscribe": "events",
            "startingOffsets": "earliest",
        }
    )
    assert messages_df.schema == create_local_df(spark, [], MESSAGES_SCHEMA).schema


@pytest.mark.parametrize(
    "config", [{}, {"type": None}, {"type": "CSV"}, {"type": "queue"}]
)
@pytest.mark.parametrize("open_source", [open_batch, open_stream])
def test_unsupported_source_error_includes_type_name(spark, open_source, config):
    with pytest.raises(UnsupportedSourceError, match=repr(config.get("type"))):
        open_source(spark, config)
