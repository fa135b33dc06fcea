"""Apply right-to-erasure requests to every table in the lake."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    every,
    isnotnull,
    lit,
)

from lakeward.frames import to_struct_type, run_concurrently, union_all
from lakeward.functions.text import utf8_or_null
from lakeward.operators.erasure import SubjectMapping, erase, subject
from lakeward.operators.skew import lookup_join
from lakeward.operators.tracking import RunLog, create_run_log
from lakeward.schemas import POSITION_COLUMNS
from lakeward.sinks.snapshots import SnapshotTable
from lakeward.sources.broker import with_payload
from lakeward.sources.tables import read_table, get_table_path
from lakeward.workspace import resolve_lake_dir, scratch_tables

REMAINING_ROWS_SCHEMA = "dataset string, person_id bigint, account string, topic string, partition_no int, msg_offset bigint"

_person = partial(subject, "person")
_account = partial(subject, "account")


class IncompleteErasureError(RuntimeError):
    """The current snapshots are clean, but stale files from earlier runs may still contain erased rows."""


def _add_people_subjects(rows: DataFrame) -> DataFrame:
    """Add ``subjects`` from ``person_id``, falling back to the account for updates with a null ``person_id``."""
    owner = coalesce(_person(col("person_id")), _account(col("account_code")))
    return rows.withColumn("subjects", array(owner))


def _add_record_subjects(rows: DataFrame) -> DataFrame:
    return rows.withColumn("subjects", array(_account(col("id"))))


def _add_message_subjects(rows: DataFrame) -> DataFrame:
    subjects = (
        _account(utf8_or_null(col("msg_key"))),
        _account(col("payload.id")),
        _person(col("payload.person_id")),
    )
    return with_payload(rows, "id string, person_id bigint").withColumn(
        "subjects", array_distinct(array(*subjects))
    )


SUBJECT_MAPPINGS = {
    "batch_records": SubjectMapping(["id"], _add_record_subjects),
    "broker_messages": SubjectMapping(
        ["topic", *POSITION_COLUMNS], _add_message_subjects
    ),
    "people_updates": SubjectMapping(["update_id"], _add_people_subjects),
    "people": SubjectMapping(["person_id"], _add_people_subjects),
}
# Process the tables that map people to accounts last, so a run that fails before reaching them can be retried.
ERASURE_STEPS = (("batch_records", "broker_messages"), ("people_updates",), ("people",))


def find_accounts_to_erase(
    account_holders: DataFrame, requesters: DataFrame
) -> DataFrame:
    """Return each ``account_code`` that has at least one holder and is held only by people in ``requesters``."""
    person_accounts = account_holders.select("person_id", "account_code").dropna()
    flagged_df = lookup_join(
        person_accounts, requesters.withColumn("listed", lit(True)), ["person_id"]
    )
    return (
        flagged_df.groupBy("account_code")
        .agg(every(isnotnull("listed")).alias("closed"))
        .filter("closed")
    )


def erase_persons(
    tables: Mapping[str, SnapshotTable], requests: DataFrame, log: RunLog
) -> None:
    """Erase each requested ``person_id``, and accounts held only by those people, from the ``SUBJECT_MAPPINGS`` tables.

    Logs the removed and kept row counts per table. If stale files from earlier runs remain, raises
    :class:`IncompleteErasureError` with their paths after all tables are processed. Delete those files and rerun.
    """
    stale_paths = []
    with scratch_tables(log.spark) as write_scratch:
        requesters = write_scratch(requests.select("person_id").dropna().distinct())
        account_holders = (
            tables["people"]
            .read()
            .unionByName(tables["people_updates"].read(), allowMissingColumns=True)
        )
        accounts = find_accounts_to_erase(account_holders, requesters).select(
            _account(col("account_code"))
        )
        subjects = write_scratch(
            requesters.select(_person(col("person_id")).alias("subject")).union(
                accounts
            )
        )
        for table_names in ERASURE_STEPS:
            tasks = [
                partial(erase, tables[name], SUBJECT_MAPPINGS[name], subjects)
                for name in table_names
            ]
            for name, result in zip(
                table_names, run_concurrently(log.spark, tasks), strict=True
            ):
                log.metric(f"{name}_removed_rows", result.removed_rows)
                log.metric(f"{name}_kept_rows", result.kept_rows)
                log.lineage(
                    tables[name].read(),
                    "erase",
                    {"source": name, "target": name},
                    result.kept_rows,
                )
                stale_paths += result.stale_paths
    if stale_paths:
        raise IncompleteErasureError(
            f"Remove these superseded files of earlier runs, then run again: {' '.join(stale_paths)}"
        )


def requested_erasure(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Erase each requester's rows, updates, account records and related messages from the lake.

    Tables are stored under ``<lake_dir>/tables``, which is itself a valid ``data_dir``. Missing tables are
    loaded first. Returns the identifying columns of each remaining row.
    """
    lake_root = resolve_lake_dir(spark, lake_dir)
    tables = {
        name: SnapshotTable(spark, get_table_path(f"{lake_root}/tables", name))
        for name in SUBJECT_MAPPINGS
    }
    missing_tables = [name for name, table in tables.items() if not table.exists()]
    run_concurrently(
        spark,
        [
            partial(tables[name].replace, read_table(spark, data_dir, name))
            for name in missing_tables
        ],
    )
    with create_run_log(spark, lake_root, "requested_erasure") as log:
        erase_persons(tables, read_table(spark, data_dir, "erasure_requests"), log)

    def read_remaining_rows(name: str) -> DataFrame:
        df = (
            tables[name]
            .read()
            .withColumnsRenamed({"account_code": "account", "id": "account"})
        )
        return df.withColumn("dataset", lit(name)).to(
            to_struct_type(REMAINING_ROWS_SCHEMA)
        )

    return union_all([read_remaining_rows(name) for name in tables])
