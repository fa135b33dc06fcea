"""Jobs that upsert batches of full-row updates into the people lake table."""

from __future__ import annotations

import logging
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from lakeward import files
from lakeward.definitions import choose_bucket_count
from lakeward.frames import run_concurrently, create_local_df
from lakeward.operators.merge import (
    DuplicateMergeKeyError,
    get_latest_changes,
    merge_into,
    upsert,
    upsert_path,
)
from lakeward.operators.ordering import with_previous_row, with_running_total
from lakeward.operators.protection import hashed, masked
from lakeward.operators.skew import get_latest_per_key
from lakeward.sinks.catalog import generate_database_location, publish
from lakeward.sinks.lake import store_table, table_exists, write_dataset
from lakeward.sinks.snapshots import SnapshotTable
from lakeward.sources.lake import read_dataset
from lakeward.sources.tables import read_table
from lakeward.workspace import resolve_lake_dir, new_scratch_path, scratch_tables

logger = logging.getLogger(__name__)

MERGE_KEY = "person_id"
DELIVERY_ORDER = ("batch_no", "update_id")
# Multi-batch runs retain the latest snapshot, plus the previous one so that in-flight readers can finish.
RETAINED_SNAPSHOTS = 2


def get_person_bucket_options(df: DataFrame) -> dict[str, Any]:
    """Return bucketing options that avoid a table shuffle in primary key merges, or none if ``df`` lacks the key."""
    return (
        {"bucket_by": [MERGE_KEY], "buckets": choose_bucket_count(df)}
        if MERGE_KEY in df.columns
        else {}
    )


def _load_if_absent(df: DataFrame, path: str, table_format: str) -> None:
    if not table_exists(df.sparkSession, path):
        store_table(
            df, path, table_format=table_format, **get_person_bucket_options(df)
        )


def _merged(
    initial_df: DataFrame, changes_df: DataFrame, key: str, path: str, table_format: str
) -> DataFrame:
    """Upsert into the table at ``path``, creating it from ``initial_df`` if absent. Staged changes are cleaned up."""
    spark = changes_df.sparkSession
    with scratch_tables(spark) as materialize:
        tasks = [
            lambda: materialize(changes_df),
            lambda: _load_if_absent(initial_df, path, table_format),
        ]
        source_df, _ = run_concurrently(spark, tasks)
        upsert_path(path, source_df, key, table_format)
    return read_dataset(spark, path, table_format=table_format)


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest update for each person, by delivery order."""
    return get_latest_per_key(
        updates_df.filter(col(MERGE_KEY).isNotNull()), [MERGE_KEY], DELIVERY_ORDER
    )


def people_upsert(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Upsert each person's latest update into the people table and return the table."""
    changes_df = get_latest_changes(
        read_table(spark, data_dir, "people_updates"), [MERGE_KEY], DELIVERY_ORDER
    )
    path = f"{resolve_lake_dir(spark, lake_dir)}/people"
    return _merged(
        read_table(spark, data_dir, "people"), changes_df, MERGE_KEY, path, table_format
    )


def protected_upsert(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Upsert into a pseudonymized people table, using the hashed account code as the merge key."""

    def read_pseudonymized(name: str, *extra_cols: str) -> DataFrame:
        df = read_table(spark, data_dir, name).select(
            "account_code", "full_name", "branch", "is_active", *extra_cols
        )
        return masked(hashed(df, "account_code"), "full_name").withColumnRenamed(
            "account_code", "account_digest"
        )

    changes_df = get_latest_changes(
        read_pseudonymized("people_updates", *DELIVERY_ORDER),
        ["account_digest"],
        DELIVERY_ORDER,
    )
    path = f"{resolve_lake_dir(spark, lake_dir)}/protected_people"
    return _merged(
        read_pseudonymized("people"), changes_df, "account_digest", path, table_format
    )


def upsert_and_publish(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    database: str = "curated",
    name: str = "people_current",
    table_format: str = "parquet",
) -> DataFrame:
    """Publish the people table, merge the updates, and publish again.

    The report compares the lake table with its catalog copy after each of the three steps.
    """
    lake_root = resolve_lake_dir(spark, lake_dir)
    path = f"{lake_root}/people"
    people_df = read_table(spark, data_dir, "people")
    report_rows = []

    def read_current() -> DataFrame:
        return read_dataset(spark, path, table_format=table_format)

    def publish_current() -> DataFrame:
        return publish(
            read_current(),
            name,
            database,
            generate_database_location(lake_root, database),
            table_format,
        )

    def record_totals(step_no: int, published_df: DataFrame) -> None:
        lake_totals_df, catalog_totals_df = (
            df.agg(lit(step_no), lit(source_label), count("*"), F.sum("salary"))
            for source_label, df in (
                ("path", read_current()),
                ("catalog", published_df),
            )
        )
        report_rows.extend(lake_totals_df.union(catalog_totals_df).collect())

    _load_if_absent(people_df, path, table_format)
    published_df = publish_current()
    record_totals(1, published_df)
    _merged(
        people_df,
        get_latest_updates(read_table(spark, data_dir, "people_updates")),
        MERGE_KEY,
        path,
        table_format,
    )
    record_totals(2, published_df)
    record_totals(3, publish_current())
    return create_local_df(
        spark,
        report_rows,
        "step_no int, place string, row_count bigint, salary_total decimal(22,2)",
    )


def _get_batch_numbers(updates_df: DataFrame) -> list[int]:
    return sorted(
        row.batch_no for row in updates_df.select("batch_no").distinct().collect()
    )


def _get_batch_metadata(table: SnapshotTable) -> list[dict]:
    """Return each merged batch's metadata. The latest entry embeds earlier ones, whose snapshots may have expired."""
    latest = next(
        (metadata for metadata in reversed(table.notes()) if "batch_no" in metadata),
        None,
    )
    return [] if latest is None else [*latest.pop("earlier"), latest]


def apply_batches(
    table: SnapshotTable, updates_df: DataFrame, max_batches: int | None = None
) -> None:
    """Merge up to ``max_batches`` pending batches into the table, in order.

    Each batch number is committed with the snapshot it produced, so an interrupted run never reapplies a batch.
    """
    spark = updates_df.sparkSession
    last_applied = max(
        (metadata["batch_no"] for metadata in _get_batch_metadata(table)), default=None
    )
    pending = [
        batch_no
        for batch_no in _get_batch_numbers(updates_df)
        if last_applied is None or batch_no > last_applied
    ][:max_batches]
    if not pending:
        return
    pending_df = updates_df.filter(col("batch_no").between(pending[0], pending[-1]))
    changes_df = get_latest_changes(pending_df, ["batch_no", MERGE_KEY], ["update_id"])
    staging_path = new_scratch_path(spark, "changes")
    try:
        write_dataset(changes_df, staging_path, partition_by=["batch_no"])
        for batch_no in pending:
            source_df = read_dataset(
                spark,
                f"{staging_path}/batch_no={batch_no}",
                changes_df.drop("batch_no").schema,
            )
            metadata = {"batch_no": batch_no, "earlier": _get_batch_metadata(table)}
            merge_into(
                table,
                source_df,
                MERGE_KEY,
                note=metadata,
                measures={"salary_total": F.sum("salary")},
            )
    finally:
        files.delete_path(spark, staging_path)


def upsert_batches_in_order(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge the first batch, resume with the remaining batches, and return the metrics of each merge."""
    table = SnapshotTable(
        spark, f"{resolve_lake_dir(spark, lake_dir)}/people", RETAINED_SNAPSHOTS
    )
    people_df, updates_df = (
        read_table(spark, data_dir, name) for name in ("people", "people_updates")
    )
    table.create_if_absent(people_df, **get_person_bucket_options(people_df))
    apply_batches(table, updates_df, max_batches=1)
    apply_batches(table, updates_df)
    merge_metrics = [
        (
            *(
                metadata[name]
                for name in ("batch_no", "updated", "inserted", "table_rows")
            ),
            (
                None
                if metadata["salary_total"] is None
                else Decimal(metadata["salary_total"])
            ),
        )
        for metadata in _get_batch_metadata(table)
    ]
    return create_local_df(
        spark,
        merge_metrics,
        "batch_no int, updated bigint, inserted bigint, table_rows bigint, salary_total decimal(22,2)",
    )


def find_rejected_batches(table: SnapshotTable, updates_df: DataFrame) -> list[int]:
    """Upsert each batch without deduplicating and return the rejected batch numbers. Rejected batches write nothing."""
    rejected_batches = []
    for batch_no in _get_batch_numbers(updates_df):
        try:
            upsert(table, updates_df.filter(col("batch_no") == batch_no), MERGE_KEY)
        except DuplicateMergeKeyError as exc:
            logger.info("Batch %s was refused: %s", batch_no, exc)
            rejected_batches.append(batch_no)
    return rejected_batches


def upsert_conflict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate merge keys in rejected batches, using a dry run against a key-only copy of the people table."""
    people_df, updates_df = (
        read_table(spark, data_dir, name) for name in ("people", "people_updates")
    )
    in_target_df = people_df.select(MERGE_KEY, lit(True).alias("in_target"))
    dry_run_path = new_scratch_path(spark, "trial")
    keys_df = people_df.select(MERGE_KEY)
    try:
        table = SnapshotTable(spark, dry_run_path, RETAINED_SNAPSHOTS).create_if_absent(
            keys_df, **get_person_bucket_options(keys_df)
        )
        rejected_batches = find_rejected_batches(table, updates_df)
    finally:
        files.delete_path(spark, dry_run_path)
    return (
        updates_df.filter(
            col(MERGE_KEY).isNotNull() & col("batch_no").isin(rejected_batches)
        )
        .groupBy("batch_no", MERGE_KEY)
        .agg(
            count("*").alias("source_rows"),
            count_distinct("update_id").alias("distinct_updates"),
        )
        .filter(col("source_rows") > 1)
        .join(in_target_df, MERGE_KEY, "left")
        .select(
            "batch_no",
            MERGE_KEY,
            "source_rows",
            "distinct_updates",
            isnotnull("in_target").alias("in_target"),
        )
    )


def upsert_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields that a merge would set, clear or replace, without their values.

    ``stale`` marks changes that are older than the row they would overwrite.
    """
    people_df = read_table(spark, data_dir, "people")

    def diff_column(name: str) -> Column:
        old = col(f"old.{name}")
        new = col(f"new.{name}")
        change_kind = (
            when(old.isNull(), "set")
            .when(new.isNull(), "cleared")
            .otherwise("replaced")
        )
        return when(
            ~old.eqNullSafe(new),
            struct(lit(name).alias("column_name"), change_kind.alias("change_kind")),
        )

    column_diffs = array(
        *[
            diff_column(name)
            for name in people_df.columns
            if name not in (MERGE_KEY, "updated_at")
        ]
    )
    is_stale = (col("new.updated_at") < col("old.updated_at")).eqNullSafe(True)
    return (
        people_df.alias("old")
        .join(
            get_latest_updates(read_table(spark, data_dir, "people_updates")).alias(
                "new"
            ),
            MERGE_KEY,
        )
        .select(
            MERGE_KEY,
            "update_id",
            is_stale.alias("stale"),
            explode(column_diffs).alias("change"),
        )
        .filter(col("change").isNotNull())
        .select(
            MERGE_KEY, "change.column_name", "update_id", "change.change_kind", "stale"
        )
    )


def people_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of the people table, with a validity period for each version.

    Versions are ordered by event time, nulls first, so late-arriving changes are sequenced correctly.
    On ties, updates take precedence over the original row, and the highest ``update_id`` is kept. Versions that
    change no tracked column are dropped. No window partition ever holds all versions of a hot key.
    """
    tracked_cols = ["branch", "postal_code", "salary", "is_active"]
    people_df, updates_df = (
        read_table(spark, data_dir, name) for name in ("people", "people_updates")
    )
    combined_df = updates_df.filter(col(MERGE_KEY).isNotNull()).unionByName(
        people_df, allowMissingColumns=True
    )
    combined_df = combined_df.select(
        MERGE_KEY, col("updated_at").alias("valid_from"), "update_id", *tracked_cols
    )
    versions_df = with_previous_row(
        get_latest_per_key(combined_df, [MERGE_KEY, "valid_from"], ["update_id"]),
        [MERGE_KEY],
        ["valid_from"],
        tracked_cols,
    )
    changed_df = versions_df.filter(
        ~struct(*tracked_cols).eqNullSafe(col("previous"))
    ).drop("previous", "update_id")
    numbered_df = with_running_total(
        changed_df.withColumn("one", lit(1)), [MERGE_KEY], ["valid_from"], "one"
    )
    reverse_ranked_df = numbered_df.withColumn(
        "versions_after", col("total") - col("total_before") - 1
    )
    history_df = with_previous_row(
        reverse_ranked_df, [MERGE_KEY], ["versions_after"], ["valid_from"]
    ).select(
        MERGE_KEY,
        (col("total_before") + 1).cast("int").alias("version_no"),
        *tracked_cols,
        "valid_from",
        col("previous.valid_from").alias("valid_to"),
        (col("versions_after") == 0).alias("is_current"),
    )
    return store_table(
        history_df, f"{resolve_lake_dir(spark, lake_dir)}/people_history"
    )
