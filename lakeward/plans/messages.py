"""Jobs that store and audit the ``broker_messages`` archive."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    ifnull,
    inline,
    input_file_name,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from lakeward.frames import to_struct_type
from lakeward.functions.json_fields import (
    variant_matches_type,
    parse_json_map,
    json_type,
)
from lakeward.functions.privacy import token
from lakeward.functions.sketches import (
    top_k_from_sketches,
    frequent_items_sketch,
    sketch_salt,
)
from lakeward.functions.text import parse_time, utf8_or_null
from lakeward.functions.times import MICROS_PER_SECOND, micros_between, utc_day
from lakeward.operators.ordering import with_previous_row
from lakeward.operators.skew import build_hot_key_predicate
from lakeward.schemas import (
    PAYLOAD_SCHEMAS,
    POSITION_COLUMNS,
    PROFILE_TOPIC,
    RECORD_TOPIC,
)
from lakeward.sinks.lake import clustered, deduplicate_and_cluster, store
from lakeward.sources.broker import filter_by_topic, with_payload
from lakeward.sources.tables import read_table
from lakeward.workspace import resolve_lake_dir

PARTITION_COLUMNS = ("topic", "day")

# Offsets are packed into bitmaps of 2^6 bits, the width of one bigint.
WORD_BITS = 6

# Retaining the 2^14 smallest hashes gives a standard error of 0.8%.
KEY_SKETCH_BITS = 14
DAYS_PER_WEEK = 7

# A KLL quantile sketch of this size has a rank error of about 0.02%.
DELAY_SAMPLES = 16_384
DELAY_PERCENTILES = (50, 95, 99)

# The count error is below 0.03% of a topic's messages, so a key with a 1% share always exceeds the threshold.
MAX_TRACKED_KEYS = 10_000
HOT_KEY_FRACTION = 0.0075


def _with_day(messages_df: DataFrame) -> DataFrame:
    return messages_df.withColumn("day", utc_day(col("msg_ts")))


def store_by_topic_and_day(messages_df: DataFrame, path: str) -> DataFrame:
    """Replace a table partitioned by topic and UTC day, in few files sorted by offset."""
    sorted_df = clustered(
        _with_day(messages_df), *PARTITION_COLUMNS
    ).sortWithinPartitions(*PARTITION_COLUMNS, "partition_no", "msg_offset")
    return store(sorted_df, path, PARTITION_COLUMNS)


def lake_partition_read(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    topic: str = PROFILE_TOPIC,
    first_day: str = "2025-03-15",
    last_day: str = "2025-03-21",
) -> DataFrame:
    """Write messages partitioned by topic and day, then read one topic's date range with partition pruning."""
    path = f"{resolve_lake_dir(spark, lake_dir)}/messages"
    stored_df = store_by_topic_and_day(
        read_table(spark, data_dir, "broker_messages"), path
    )
    return (
        filter_by_topic(stored_df, topic)
        .filter(col("day").between(first_day, last_day))
        .select(
            "day",
            "partition_no",
            "msg_offset",
            "msg_ts",
            octet_length("msg_value").alias("value_bytes"),
        )
    )


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate messages and add ``day``, returning bounded-size partitions sorted by topic, day and position.

    A single shuffle both co-locates duplicates and determines the file layout. A heavily duplicated
    message would skew one task, so hot keys are deduplicated before that shuffle.
    """
    if (
        is_hot_key := build_hot_key_predicate(messages_df, ["topic", *POSITION_COLUMNS])
    ) is not None:
        messages_df = (
            messages_df.filter(is_hot_key)
            .distinct()
            .unionByName(messages_df.filter(~is_hot_key))
        )
    return deduplicate_and_cluster(
        _with_day(messages_df), PARTITION_COLUMNS, POSITION_COLUMNS
    )


def landed_stream_compaction(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Deduplicate and compact the raw messages, and return statistics per topic and day."""
    raw_df = read_table(spark, data_dir, "broker_messages")
    compacted_df = store(
        deduplicate_messages(raw_df),
        f"{resolve_lake_dir(spark, lake_dir)}/messages_compacted",
        PARTITION_COLUMNS,
    )
    compacted_stats_df = (
        # An empty partition value is read back as null.
        compacted_df.groupBy(
            ifnull("topic", lit("")).alias("topic"),
            "day",
            input_file_name().alias("file"),
        )
        .agg(count("*").alias("rows"), F.sum(octet_length("msg_value")).alias("bytes"))
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.sum("rows").alias("messages"),
            zeroifnull(F.sum("bytes")).alias("payload_bytes"),
            count("*").alias("data_files"),
        )
    )
    raw_counts_df = (
        _with_day(raw_df).groupBy(*PARTITION_COLUMNS).agg(count("*").alias("delivered"))
    )
    return compacted_stats_df.join(raw_counts_df, list(PARTITION_COLUMNS)).select(
        *PARTITION_COLUMNS,
        "messages",
        (col("delivered") - col("messages")).alias("removed"),
        "payload_bytes",
        "data_files",
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered and missing offsets for each topic partition.

    Adjacent offsets are aggregated into bitmaps before the shuffle. A gap is then either a run of
    zeros within a bitmap or the distance between two consecutive bitmaps.
    """
    partition_keys = ["topic", "partition_no"]
    offset = col("msg_offset")
    offset_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(offset, 2**WORD_BITS).cast("int")
    )
    bitmaps_df = (
        read_table(spark, data_dir, "broker_messages")
        .groupBy(*partition_keys, shiftright(offset, WORD_BITS).alias("word_no"))
        .agg(
            bit_or(offset_bit).alias("bits"),
            count("*").alias("rows"),
            F.min(offset).alias("first"),
            F.max(offset).alias("last"),
        )
    )
    inner_gaps = regexp_extract_all(F.bin("bits"), lit("(0++)1"))
    gap_before = zeroifnull(col("first") - col("previous.last") - 1)
    message_count = F.sum(bit_count("bits"))
    return (
        with_previous_row(bitmaps_df, partition_keys, ["word_no"], ["last"])
        .groupBy(*partition_keys)
        .agg(
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            message_count.alias("messages"),
            (F.sum("rows") - message_count).alias("redelivered"),
            (F.max("last") - F.min("first") + 1 - message_count).alias("missing"),
            (F.sum(size(inner_gaps)) + count_if(gap_before > 0)).alias("gaps"),
            F.max(greatest(gap_before, length(array_max(inner_gaps)))).alias(
                "longest_gap"
            ),
        )
    )


def approx_active_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's distinct key count per day and over a trailing 7-day window.

    Weekly estimates are unions of the daily sketches, so the messages are scanned once. Theta sketches
    are used because their estimate, unlike HyperLogLog's here, doesn't depend on row order.
    """
    # Hash the key first: sketches ignore empty binary values, but an empty key must be counted.
    key_hash = when(col("msg_key").isNotNull(), xxhash64("msg_key"))
    daily_sketches_df = (
        _with_day(read_table(spark, data_dir, "broker_messages"))
        .groupBy(*PARTITION_COLUMNS, sketch_salt())
        .agg(
            count("*").alias("messages"),
            theta_sketch_agg(key_hash, KEY_SKETCH_BITS).alias("keys"),
        )
    )
    is_same_day = col("days_later") == 0
    same_day_sketch = when(is_same_day, col("keys"))
    return (
        daily_sketches_df.withColumn(
            "days_later", explode(sequence(lit(0), lit(DAYS_PER_WEEK - 1)))
        )
        .groupBy("topic", date_add("day", "days_later").alias("day"))
        .agg(
            F.sum(when(is_same_day, col("messages"))).alias("messages"),
            theta_sketch_estimate(
                theta_union_agg(same_day_sketch, KEY_SKETCH_BITS)
            ).alias("day_keys"),
            theta_sketch_estimate(theta_union_agg("keys", KEY_SKETCH_BITS)).alias(
                "week_keys"
            ),
        )
        .filter(col("messages").isNotNull())
    )


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the delay in seconds from event time to message timestamp."""
    messages_df = filter_by_topic(
        read_table(spark, data_dir, "broker_messages"), RECORD_TOPIC
    )
    delay_seconds = (
        micros_between(parse_time(col("payload.timestamp")), col("msg_ts"))
        / MICROS_PER_SECOND
    )
    percentile_exprs = [
        kll_sketch_get_quantile_double("sketch", lit(percentile / 100)).alias(
            f"p{percentile}_seconds"
        )
        for percentile in DELAY_PERCENTILES
    ]
    return (
        _with_day(with_payload(messages_df, "timestamp string"))
        .select("day", delay_seconds.alias("delay"))
        .groupBy("day", sketch_salt())
        .agg(
            count("delay").alias("records"),
            F.max("delay").alias("max_seconds"),
            kll_sketch_agg_double("delay", DELAY_SAMPLES).alias("sketch"),
        )
        .filter(col("records") > 0)
        .groupBy("day")
        .agg(
            F.sum("records").alias("records"),
            F.max("max_seconds").alias("max_seconds"),
            kll_merge_agg_double("sketch", DELAY_SAMPLES).alias("sketch"),
        )
        .select("day", "records", "max_seconds", *percentile_exprs)
    )


def hot_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tokenized keys with roughly 1% or more of a topic's keyed messages. Only sketches are shuffled."""
    max_hot_keys = math.ceil(1 / HOT_KEY_FRACTION) * 2
    top_keys = top_k_from_sketches(col("sketch"), max_hot_keys, MAX_TRACKED_KEYS)
    return (
        read_table(spark, data_dir, "broker_messages")
        .filter(col("msg_key").isNotNull())
        .groupBy("topic", sketch_salt())
        .agg(
            count("*").alias("rows"),
            frequent_items_sketch(F.hex("msg_key"), MAX_TRACKED_KEYS).alias("sketch"),
        )
        .groupBy("topic")
        .agg(F.sum("rows").alias("keyed_messages"), top_keys.alias("commonest"))
        .select("topic", "keyed_messages", inline("commonest"))
        .filter(col("count") >= col("keyed_messages") * HOT_KEY_FRACTION)
        .select(
            "topic",
            token(unhex("item")).alias("key_token"),
            "keyed_messages",
            col("count").alias("estimated_messages"),
        )
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types observed in each topic's payloads, with first and last seen dates.

    Parsing with a declared schema silently drops 'undeclared' fields and nulls 'mistyped' ones, so
    a producer's schema change is only visible in this report.
    """
    messages_df = read_table(spark, data_dir, "broker_messages")
    payload_entries = explode(parse_json_map(utf8_or_null(col("msg_value")))).alias(
        "field", "member"
    )
    field_value = col("member")
    type_checks = [
        when(
            (col("topic") == topic) & (col("field") == field.name),
            when(
                (col("json_type") == "null")
                | variant_matches_type(field_value, field.dataType),
                "declared",
            ).otherwise("mistyped"),
        )
        for topic, schema in PAYLOAD_SCHEMAS.items()
        for field in to_struct_type(schema)
    ]
    return (
        messages_df.select("topic", "msg_ts", payload_entries)
        .withColumn("json_type", json_type(field_value))
        .groupBy(
            "topic",
            "field",
            "json_type",
            coalesce(*type_checks, lit("undeclared")).alias("finding"),
        )
        .agg(
            count("*").alias("occurrences"),
            utc_day(F.min("msg_ts")).alias("first_day"),
            utc_day(F.max("msg_ts")).alias("last_day"),
        )
        .select(
            "topic",
            "field",
            "json_type",
            "occurrences",
            "first_day",
            "last_day",
            "finding",
        )
    )
