"""Tests that query plans scale: pruned scans, single-pass reads, no Python UDFs and no unnecessary shuffles."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql.functions import col

from lakeward.frames import create_local_df
from lakeward.operators import checks
from lakeward.operators.merge import merge_rows
from lakeward.plans import (
    layers,
    messages,
    monitoring,
    privacy,
    privacy_audits,
    quality,
)
from lakeward.sources.tables import read_table
from tests.conftest import session_settings


def get_query_plan(df) -> str:
    untruncated_metadata = session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    )
    with untruncated_metadata, redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        privacy.hash_columns,
        privacy.mask_columns,
        privacy.consistent_tokens,
        privacy.email_pseudonyms,
        privacy.role_projection,
        privacy_audits.clear_text_leak_audit,
        monitoring.threshold_alerts,
    ],
    ids=lambda job: job.__name__,
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, sample_dir, job):
    plan = get_query_plan(job(spark, sample_dir))
    assert count_operators(plan, "Exchange") == 0
    assert "Python" not in plan


def test_role_projection_prunes_restricted_columns(spark, sample_dir):
    (read_schema,) = re.findall(
        "ReadSchema: .*", get_query_plan(privacy.role_projection(spark, sample_dir))
    )
    assert "salary" in read_schema and "ssn" not in read_schema


def test_lake_read_uses_partition_pruning(spark, awkward_dir):
    (filters,) = re.findall(
        "PartitionFilters: .*",
        get_query_plan(messages.lake_partition_read(spark, awkward_dir)),
    )
    assert all(
        value in filters for value in ("profile-changes", "2025-03-15", "2025-03-21")
    )


def test_topic_filter_is_pushed_down_without_duplicating_json_parsing(
    spark, sample_dir
):
    plan = get_query_plan(layers.layer_reconciliation(spark, sample_dir))
    assert "EqualTo(topic,data-ingestion-topic)" in plan
    assert plan.count("from_json") == len(["quick", "careful"])


@pytest.mark.parametrize(
    "job",
    [
        quality.column_profile,
        quality.approx_column_profile,
        quality.value_drift_alerts,
        privacy_audits.reidentification_risk,
        messages.approx_active_keys,
        messages.hot_message_keys,
    ],
    ids=lambda job: job.__name__,
)
def test_reports_scan_their_table_once(spark, sample_dir, job):
    assert count_operators(get_query_plan(job(spark, sample_dir)), "Scan parquet") == 1


def test_suite_without_uniqueness_checks_scans_once_without_hash_partitioning(
    spark, sample_dir
):
    suite = [checks.not_null("ssn"), checks.matches("email", "@"), checks.row_count(1)]
    plan = get_query_plan(
        checks.validate(read_table(spark, sample_dir, "people"), suite)
    )
    assert (count_operators(plan, "Scan parquet"), plan.count("hashpartitioning")) == (
        1,
        0,
    )


def test_uniqueness_checks_share_one_extra_scan_and_shuffle_only_keys(
    spark, sample_dir
):
    suite = [
        checks.unique("email"),
        checks.unique("ssn", "phone"),
        checks.not_null("notes"),
        checks.row_count(1),
    ]
    plan = get_query_plan(
        checks.validate(read_table(spark, sample_dir, "people"), suite)
    )
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "notes:string",
        "email:string,ssn:string,phone:string",
    ]
    (shuffled_columns,) = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning", plan
    )
    assert re.findall(r"(\w+)#", shuffled_columns) == [
        "email",
        "phone",
        "ssn",
        "spark_grouping_id",
        "count",
    ]
    assert (
        count_operators(
            get_query_plan(quality.table_level_checks(spark, sample_dir)),
            "Scan parquet",
        )
        == 2
    )


def test_compaction_shuffles_payloads_once(spark, sample_dir):
    compacted_df = messages.deduplicate_messages(
        read_table(spark, sample_dir, "broker_messages")
    )
    assert count_operators(get_query_plan(compacted_df), "Exchange") == 1


def test_small_merge_shuffles_only_target_keys(spark, sample_dir):
    people_df = read_table(spark, sample_dir, "people")
    source_df = create_local_df(spark, people_df.take(2), people_df.schema)
    plan = get_query_plan(merge_rows(people_df, source_df, "person_id"))
    shuffled_column_counts = re.findall(
        r"^\(\d+\) Exchange\nInput \[(\d+)\]", plan, re.MULTILINE
    )
    assert set(shuffled_column_counts) <= {"1"}


def test_foreign_keys_are_checked_without_a_join(spark, sample_dir):
    assert "Join" not in get_query_plan(
        quality.cross_table_checks(spark, sample_dir).filter(col("success"))
    )


@pytest.mark.parametrize(
    "job",
    [
        messages.approx_active_keys,
        messages.approx_delay_percentiles,
        messages.hot_message_keys,
        quality.approx_column_profile,
    ],
    ids=lambda job: job.__name__,
)
def test_sketches_merge_in_two_levels_without_reducing_scan_parallelism(
    spark, sample_dir, job
):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16"}):
        plan = get_query_plan(job(spark, sample_dir))
    assert (count_operators(plan, "Coalesce"), count_operators(plan, "Exchange")) == (
        0,
        2,
    )


def test_large_merge_scans_target_once(spark, sample_dir, as_if_large):
    people_df, updates_df = (
        read_table(spark, sample_dir, name) for name in ("people", "people_updates")
    )
    plan = get_query_plan(merge_rows(people_df, updates_df, "person_id"))
    assert (
        len(re.findall("Location: .*people.parquet", plan)),
        count_operators(plan, "Exchange"),
    ) == (1, 2)
