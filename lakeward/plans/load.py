"""Main load job: validate, protect and store the batch source, then ingest the message stream."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from lakeward.frames import observe
from lakeward.operators.alerts import ThresholdConfig, build_thresholds_df
from lakeward.operators.checks import Rule, build_check_from_rule
from lakeward.operators.protection import protect_columns
from lakeward.operators.tracking import (
    INGEST_STAGE,
    ROW_COUNT_METRIC,
    STORE_STAGE,
    SUCCESS_METRIC,
    RunLog,
    create_run_log,
)
from lakeward.schemas import (
    CATEGORIES,
    MAX_VALUE,
    MIN_VALUE,
    RECORD_TOPIC,
    VALID_ID_PATTERN,
)
from lakeward.sinks.lake import publish_table, store_table, table_exists, write_dataset
from lakeward.sources.broker import decode_messages
from lakeward.sources.configured import (
    SourceConfig,
    open_batch,
    open_stream,
    build_table_source_config,
    build_topic_source_config,
)
from lakeward.sources.lake import read_dataset, read_if_present
from lakeward.sources.tables import read_table
from lakeward.streaming.sinks import run_available_now, write_to_lake
from lakeward.workspace import resolve_lake_dir

RECORD_PROTECTION = {"id": "hash", "category": "mask"}
RECORD_RULES = tuple(
    {
        "rule_id": f"{column_name} {kind}",
        "column_name": column_name,
        "kind": kind,
        "tolerated_percent": 2,
        **params,
    }
    for column_name, kind, params in (
        ("id", "not_null", {}),
        ("id", "matches", {"regex": VALID_ID_PATTERN}),
        ("value", "not_null", {}),
        ("value", "between", {"min_value": MIN_VALUE, "max_value": MAX_VALUE}),
        ("category", "in_set", {"allowed_values": CATEGORIES}),
    )
)


@dataclass(frozen=True)
class LoadSettings:
    """Configuration for a load: sources, output and checkpoint locations, and processing options.

    ``batch_protection`` and ``stream_protection`` map each sensitive column to a protection method.
    ``rules`` are data quality rules evaluated on the raw batch; each holds the fields of a :class:`Rule`.
    ``thresholds`` are alert thresholds for the run's metrics.
    ``batch_data`` rejects a batch with different columns or types unless ``redefine`` is set.
    If ``share_in`` is set, both tables are published to that database and can be queried by name in SQL.
    """

    batch_source: SourceConfig = field(repr=False)
    stream_source: SourceConfig = field(repr=False)
    lake_dir: str
    progress_dir: str
    salt: str = field(default="", repr=False)
    table_format: str = "parquet"
    batch_protection: Mapping[str, str] = field(default_factory=RECORD_PROTECTION.copy)
    stream_protection: Mapping[str, str] = field(default_factory=dict)
    rules: Sequence[Mapping[str, Any]] = ()
    thresholds: ThresholdConfig = field(default_factory=dict)
    redefine: bool = False
    share_in: str | None = None

    @classmethod
    def for_tables(
        cls,
        data_dir: str,
        lake_dir: str,
        progress_dir: str | None = None,
        topic: str = RECORD_TOPIC,
    ) -> LoadSettings:
        """Build settings that load ``batch_records`` and one topic of ``broker_messages``."""
        sources = build_table_source_config(
            data_dir, "batch_records"
        ), build_topic_source_config(data_dir, topic)
        return cls(*sources, lake_dir, progress_dir or f"{lake_dir}/progress")

    @property
    def batch_path(self) -> str:
        return f"{self.lake_dir}/batch_data"

    @property
    def stream_path(self) -> str:
        return f"{self.lake_dir}/stream_data"

    @property
    def stream_progress(self) -> str:
        return f"{self.progress_dir}/stream_data"


def load_batch(spark: SparkSession, settings: LoadSettings, log: RunLog) -> DataFrame:
    """Overwrite ``batch_data`` with the protected batch source and return the stored table.

    The ingest stage is timed using a count of the source, and its lineage is recorded before anything
    is protected or written. The previous data stays readable until the write completes. A failed rule
    lowers the run's ``success_percent`` but doesn't stop the load.
    """
    source_type = settings.batch_source.get("type")
    with log.stage(INGEST_STAGE):
        raw_df = open_batch(spark, settings.batch_source)
        raw_count = raw_df.count()
    log.lineage(raw_df, INGEST_STAGE, {"source": source_type}, raw_count)
    if settings.rules:
        log.quality(
            raw_df,
            [build_check_from_rule(raw_df, Rule(**rule)) for rule in settings.rules],
            "batch_data",
        )
    with log.stage(STORE_STAGE):
        protected_df, observation = observe(
            protect_columns(raw_df, settings.batch_protection, settings.salt),
            rows=count("*"),
        )
        stored_df = store_table(
            protected_df,
            settings.batch_path,
            table_format=settings.table_format,
            redefine=settings.redefine,
        )
    log.metric(ROW_COUNT_METRIC, observation.get["rows"])
    log.lineage(
        stored_df,
        "store",
        {"source": source_type, "target": "batch_data"},
        observation.get["rows"],
    )
    return stored_df


def load_stream(spark: SparkSession, settings: LoadSettings, log: RunLog) -> None:
    """Append messages received since the last run to ``stream_data``, decoded as text."""
    messages_df = decode_messages(open_stream(spark, settings.stream_source))
    protected_df = protect_columns(
        messages_df, settings.stream_protection, settings.salt
    ).observe("landed", count("*").alias("rows"))
    writer = write_to_lake(
        protected_df,
        settings.stream_path,
        settings.stream_progress,
        table_format=settings.table_format,
    )
    with log.stage("land_stream"):
        observed_metrics = run_available_now(writer)
    log.lineage(
        protected_df,
        "store",
        {"source": settings.stream_source["type"], "target": "stream_data"},
        observed_metrics["rows"],
    )


def run_load(spark: SparkSession, settings: LoadSettings, log: RunLog) -> None:
    """Run the batch and stream loads and log the outcome. Rerun to recover from a failure."""
    with log:
        load_batch(spark, settings, log)
        load_stream(spark, settings, log)
        for table_name, path in {
            "batch_data": settings.batch_path,
            "stream_data": settings.stream_path,
        }.items():
            if settings.share_in and table_exists(spark, path):
                publish_table(spark, path, table_name, settings.share_in)


def count_stored_rows(spark: SparkSession, settings: LoadSettings) -> DataFrame:
    """Return the row count and the number of distinct ids or message keys for both datasets."""

    def count_rows_and_keys(dataset: str, df: DataFrame, key_column: str) -> DataFrame:
        distinct_keys = (
            count_distinct(key_column) if key_column in df.columns else lit(0)
        )
        return df.agg(
            lit(dataset).alias("dataset"),
            count("*").alias("row_count"),
            distinct_keys.alias("distinct_keys"),
        )

    batch_df = spark.range(0)
    if table_exists(spark, settings.batch_path):
        batch_df = read_dataset(
            spark, settings.batch_path, table_format=settings.table_format
        )
    stream_df = read_if_present(
        spark, settings.stream_path, "msg_key string", settings.table_format
    )
    return count_rows_and_keys("batch_data", batch_df, "id").union(
        count_rows_and_keys("stream_data", stream_df, "msg_key")
    )


def load_and_report(spark: SparkSession, settings: LoadSettings) -> DataFrame:
    """Run the load and return each dataset's counts with the run's logged success status."""
    thresholds_df = (
        build_thresholds_df(spark, settings.thresholds) if settings.thresholds else None
    )
    log = create_run_log(spark, settings.lake_dir, "lake_load", thresholds_df)
    run_load(spark, settings, log)
    return count_stored_rows(spark, settings).withColumn(
        "success", lit(int(log.stored_metric(SUCCESS_METRIC)))
    )


def lake_load_run(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    progress_dir: str | None = None,
    topic: str = RECORD_TOPIC,
) -> DataFrame:
    """Load the batch records and the message stream into the lake and return each dataset's counts."""
    return load_and_report(
        spark,
        LoadSettings.for_tables(
            data_dir, resolve_lake_dir(spark, lake_dir), progress_dir, topic
        ),
    )


def protected_batch_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite ``batch_data`` with the protected batch records and return the stored table."""
    settings = LoadSettings.for_tables(data_dir, resolve_lake_dir(spark, lake_dir))
    with create_run_log(spark, settings.lake_dir, "protected_batch_load") as log:
        return load_batch(spark, settings, log)


def checked_batch_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate and load the batch records, then check the run's metrics against ``metric_thresholds``.

    Returns each metric logged by the run and the alert it triggered, if any.
    """
    settings = replace(
        LoadSettings.for_tables(data_dir, resolve_lake_dir(spark, lake_dir)),
        rules=RECORD_RULES,
    )
    thresholds_df = read_table(spark, data_dir, "metric_thresholds")
    with create_run_log(
        spark, settings.lake_dir, "checked_batch_load", thresholds_df
    ) as log:
        load_batch(spark, settings, log)
    alerts_df = log.stored("alerts").select(
        "metric", col("direction").alias("alert"), "bound"
    )
    return (
        log.stored("run_metrics")
        .select("metric", "value")
        .join(alerts_df, "metric", "left")
    )


def stage_metrics(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Collect row counts, null counts and durations during a batch write and a streaming write."""
    lake_root = resolve_lake_dir(spark, lake_dir)
    settings = LoadSettings.for_tables(data_dir, lake_root)

    def build_count_exprs(key_column: str, value_column: str) -> dict:
        return {
            "row_count": count("*"),
            "null_keys": count_if(isnull(key_column)),
            "null_values": count_if(isnull(value_column)),
        }

    def write_batch() -> dict:
        records_df, observation = observe(
            open_batch(spark, settings.batch_source), **build_count_exprs("id", "value")
        )
        write_dataset(records_df, f"{lake_root}/batch_records")
        return observation.get

    def write_stream() -> dict:
        count_exprs = [
            expr.alias(name)
            for name, expr in build_count_exprs("msg_key", "msg_value").items()
        ]
        messages_df = decode_messages(
            open_stream(spark, settings.stream_source)
        ).observe("written", *count_exprs)
        return run_available_now(
            write_to_lake(messages_df, settings.stream_path, settings.stream_progress)
        )

    stages = {"batch_write": write_batch, "stream_write": write_stream}
    metric_names = ("row_count", "null_keys", "null_values")
    with create_run_log(spark, lake_root, "stage_metrics") as log:
        for stage, write_fn in stages.items():
            with log.stage(stage):
                observed_metrics = write_fn()
            for name in metric_names:
                log.metric(f"{stage}_{name}", observed_metrics[name])

    def get_metric_value(metric: str) -> Column:
        return F.max(when(col("metric") == metric, col("value")))

    stage_structs = [
        struct(
            lit(stage).alias("stage"),
            *[
                get_metric_value(f"{stage}_{name}").cast("bigint").alias(name)
                for name in metric_names
            ],
            get_metric_value(f"{stage}_duration").alias("duration_seconds"),
        )
        for stage in stages
    ]
    return (
        log.stored("run_metrics")
        .agg(array(*stage_structs).alias("stages"))
        .select(inline("stages"))
    )
