"""Tests for job side effects on the lake, the log tables and the catalog."""

import json
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from lakeward import cli, workspace
from lakeward.frames import create_local_df
from lakeward.operators import checks
from lakeward.operators.alerts import breaches, build_thresholds_df
from lakeward.operators.tracking import RunLog, create_run_log
from lakeward.plans import lineage, load, monitoring, privacy, quality, retention
from lakeward.plans.layers import load_layers, union_layers
from lakeward.plans.load import LoadSettings
from lakeward.plans.load_sql import VALIDATED_LOAD_METRICS, STORED_COUNTS
from lakeward.schemas import RECORD_COLUMNS, RECORD_TOPIC
from lakeward.sinks.catalog import publish
from lakeward.sinks.lake import store
from lakeward.sources.configured import (
    UnsupportedSourceError,
    build_topic_source_config,
)
from lakeward.sources.lake import read_dataset
from lakeward.sources.tables import read_table, get_table_path
from tests.awkward_tables import HOT_ID, generate_edge_case_rows, write_table
from tests.comparing import assert_matches_sql, rows_of
from tests.conftest import session_settings


def read_stored_text(directory: Path) -> str:
    files = [path for path in directory.rglob("*.parquet") if path.is_file()]
    assert files
    return "".join(repr(pq.ParquetFile(path).read().to_pylist()) for path in files)


def test_load_is_idempotent_and_logs_each_run(spark, awkward_dir, tmp_path):
    for _ in range(2):
        assert_matches_sql(
            load.lake_load_run(spark, awkward_dir, str(tmp_path)),
            STORED_COUNTS,
            awkward_dir,
        )
    log_dir = str(tmp_path / "logs")
    metric_counts = rows_of(
        read_table(spark, log_dir, "run_metrics").groupBy("metric").count()
    )
    names = [
        "batch_ingestion_duration",
        "land_stream_duration",
        "row_count",
        "store_delta_duration",
        "success",
    ]
    assert metric_counts == [(name, 2) for name in names]
    lineage_df = read_table(spark, log_dir, "lineage_log")
    ingestion_df = lineage_df.filter("operation = 'batch_ingestion'").select(
        "column_names", "row_count"
    )
    assert (
        rows_of(ingestion_df)
        == [(RECORD_COLUMNS, len(generate_edge_case_rows("batch_records")))] * 2
    )
    stream_entries = (
        lineage_df.filter("metadata['target'] = 'stream_data'")
        .orderBy("logged_at")
        .collect()
    )
    assert [row.row_count for row in stream_entries] == [
        spark.read.parquet(str(tmp_path / "stream_data")).count(),
        0,
    ]


def test_monitoring_jobs_read_load_logs(spark, awkward_dir, tmp_path):
    settings = LoadSettings.for_tables(awkward_dir, str(tmp_path))
    with pytest.raises(UnsupportedSourceError):
        load.load_and_report(spark, replace(settings, stream_source={"type": "queue"}))
    load.load_and_report(spark, settings)
    health_df = monitoring.run_health_report(spark, str(tmp_path / "logs"))
    assert rows_of(
        health_df.agg(F.sum("runs"), F.sum("succeeded"), F.sum("failed"))
    ) == [(2, 1, 1)]
    freshness_df = lineage.dataset_freshness(spark, str(tmp_path / "logs"))
    assert rows_of(freshness_df.select("dataset", "writes")) == [
        ("batch_data", 2),
        ("stream_data", 1),
    ]


def test_load_supports_custom_source_salt_and_format(spark, awkward_dir, tmp_path):
    base = replace(
        LoadSettings.for_tables(awkward_dir, str(tmp_path / "plain")),
        batch_source={"type": "simulated"},
    )
    output_dirs = {
        "lake_dir": str(tmp_path / "salted"),
        "progress_dir": str(tmp_path / "progress"),
    }
    salted = replace(base, **output_dirs, salt="s", table_format="orc")
    assert rows_of(load.load_and_report(spark, base)) == rows_of(
        load.load_and_report(spark, salted)
    )
    orc_df = read_dataset(spark, salted.batch_path)
    assert orc_df.inputFiles()[0].endswith(".orc")
    assert orc_df.join(read_dataset(spark, base.batch_path), "id").isEmpty()


def test_load_applies_configured_protection_checks_and_alerts(
    spark, awkward_dir, tmp_path, caplog
):
    settings = replace(
        LoadSettings.for_tables(awkward_dir, str(tmp_path)),
        batch_source={
            "type": "lake",
            "params": {"path": get_table_path(awkward_dir, "orders")},
        },
        batch_protection={"o_custkey": "token"},
        stream_protection={"msg_key": "hash", "msg_value": "drop"},
        rules=[
            {"rule_id": name, "kind": "unique", "column_name": name}
            for name in ("o_orderkey", "o_custkey")
        ],
        thresholds={"success_percent": {"min": 90}, "row_count": {"min": 1, "max": 30}},
    )
    assert (
        load.load_and_report(spark, settings)
        .filter("dataset = 'batch_data'")
        .first()
        .row_count
        == 30
    )
    assert HOT_ID not in read_stored_text(tmp_path)
    assert dict(read_dataset(spark, settings.batch_path).dtypes) == {
        "o_orderkey": "bigint",
        "o_custkey": "string",
    }
    results_df, alerts_df = (
        read_table(spark, str(tmp_path / "logs"), name)
        for name in ("check_results", "alerts")
    )
    assert rows_of(results_df.select("check_name", "success")) == [
        ("o_custkey", False),
        ("o_orderkey", True),
    ]
    assert rows_of(alerts_df.select("message")) == [
        ("success_percent below minimum threshold (50.0 < 90.0)",)
    ]
    assert "success_percent below minimum" in caplog.text


def test_failed_run_still_emits_alerts(spark, tmp_path):
    log = create_run_log(
        spark, str(tmp_path), "job", build_thresholds_df(spark, {"success": {"min": 1}})
    )
    with pytest.raises(ZeroDivisionError), log:
        raise ZeroDivisionError
    alerts_df, metrics_df = (
        log.stored(t).select("metric", "value", "logged_at")
        for t in ("alerts", "run_metrics")
    )
    assert rows_of(alerts_df) == rows_of(metrics_df)
    assert rows_of(alerts_df.drop("logged_at")) == [("success", 0.0)]


def test_rejects_unknown_threshold_key(spark):
    with pytest.raises(ValueError, match="maximum"):
        build_thresholds_df(spark, {"row_count": {"maximum": 1}})


def test_checked_batch_load_reports_its_metrics(spark, data_dir):
    metrics_df = load.checked_batch_load(spark, data_dir)
    is_duration = col("metric").endswith("_duration")
    assert_matches_sql(
        metrics_df.filter(~is_duration), VALIDATED_LOAD_METRICS, data_dir
    )
    assert metrics_df.filter(is_duration & (col("value") > 0)).count() == 2


def test_role_view_files_exclude_restricted_columns(spark, awkward_dir, tmp_path):
    privacy.role_views_publish(spark, awkward_dir, str(tmp_path))
    role_dirs = (tmp_path / "people_by_role").iterdir()
    columns_by_role = {
        role_dir.name: set(spark.read.parquet(str(role_dir)).columns)
        for role_dir in role_dirs
    }
    assert not columns_by_role["no_role"] & {"ssn", "salary", "email", "notes"}
    assert columns_by_role["role_hr"] - columns_by_role["no_role"] == {"ssn", "salary"}


def test_quality_gate_logs_both_row_counts_to_lineage(spark, awkward_dir, tmp_path):
    result_df = quality.quality_gate_load(spark, awkward_dir, str(tmp_path))
    log_df = read_table(spark, str(tmp_path / "logs"), "lineage_log").select(
        col("metadata")["target"], "row_count"
    )
    assert rows_of(log_df) == rows_of(result_df.groupBy("dataset").count())


def test_quality_suite_stores_scores(spark, awkward_dir, tmp_path):
    results_df = quality.quality_suite(spark, awkward_dir, str(tmp_path))
    expected_df = results_df.groupBy("suite").agg(
        count_if("success") * 100 / count("*")
    )
    scores_df = read_dataset(spark, str(tmp_path / "quality" / "scores"))
    assert rows_of(scores_df.select("suite", "success_percent")) == rows_of(expected_df)


def test_suggested_rules_are_stored_and_pass_on_source_data(
    spark, awkward_dir, tmp_path
):
    quality.suggested_quality_rules(spark, awkward_dir, str(tmp_path))
    rules_df = read_table(spark, str(tmp_path / "suggested"), "quality_rules")
    results_df = checks.apply_rules(read_table(spark, awkward_dir, "people"), rules_df)
    distinct_results = rows_of(results_df.select("kind", "success").distinct())
    assert distinct_results == [("length", True), ("not_null", True), ("unique", True)]


def test_erasure_retains_updated_people_and_accounts_still_in_use(
    spark, tmp_path, as_if_large
):
    old_ts = datetime(2020, 1, 1, tzinfo=UTC)
    new_ts = datetime(2025, 1, 1, tzinfo=UTC)

    def make_row(person_id, account, is_active, updated_at) -> tuple:
        return person_id, account, *[None] * 9, is_active, None, updated_at

    expired = [
        make_row(1, "closed", False, old_ts),
        make_row(2, "shared", False, old_ts),
        make_row(3, None, False, old_ts),
    ]
    retained = [
        make_row(4, "shared", True, old_ts),
        make_row(5, "a", None, old_ts),
        make_row(6, "b", False, new_ts),
    ]
    retained += [make_row(7, "c", False, None), make_row(8, "updated", False, old_ts)]
    write_table(tmp_path, "people", expired + retained)
    write_table(
        tmp_path,
        "people_updates",
        [(1, 1, *retained[-1]), (2, 1, *make_row(None, None, None, None))],
    )
    accounts = ["closed", "closed", "shared", "updated", "nobody's", None]
    write_table(
        tmp_path,
        "batch_records",
        [(account, None, 1.0, "A", True) for account in accounts],
    )

    report_df = retention.retention_erasure(
        spark, str(tmp_path), str(tmp_path / "lake")
    )
    assert rows_of(report_df) == [("batch_records", 4, 2), ("people", 5, 3)]
    retained_dir = str(tmp_path / "lake" / "retained")
    people_df, records_df = (
        read_table(spark, retained_dir, name) for name in ("people", "batch_records")
    )
    assert rows_of(people_df.select("person_id")) == [(row[0],) for row in retained]
    assert {row.id for row in records_df.collect()} == set(accounts) - {"closed"}


def test_lineage_timestamps_are_non_decreasing(spark, awkward_dir):
    timestamps = dict(
        lineage.lineage_records(spark, awkward_dir)
        .select("operation", "logged_at")
        .collect()
    )
    assert (
        timestamps["batch_ingestion"]
        <= timestamps["pseudonymize"]
        <= timestamps["access_control"]
    )


def test_failed_stage_records_no_duration(spark, tmp_path):
    log = create_run_log(spark, str(tmp_path), "job")
    with pytest.raises(ZeroDivisionError), log:
        with log.stage("fine"):
            pass
        with log.stage("broken"):
            raise ZeroDivisionError
    assert rows_of(log.stored("run_metrics").select("metric")) == [
        ("fine_duration",),
        ("success",),
    ]
    assert log.stored_metric("success") == 0


def test_nested_metadata_is_serialized_as_json(spark, tmp_path):
    with RunLog(spark, str(tmp_path), "job") as log:
        log.lineage(spark.range(3), "read", {"source": "a", "options": {"n": 1}})
    assert log.stored("lineage_log").first().metadata == {
        "source": "a",
        "options": '{"n": 1}',
    }


def test_alert_messages(spark):
    metrics_df = create_local_df(
        spark,
        [("lag", 11.0), ("lag", -1.0), ("lag", 10.0)],
        "metric string, value double",
    )
    thresholds_df = create_local_df(
        spark, [("lag", 0.0, 10.0)], "metric string, min_value double, max_value double"
    )
    assert rows_of(breaches(metrics_df, thresholds_df).select("message")) == [
        ("lag above maximum threshold (11.0 > 10.0)",),
        ("lag below minimum threshold (-1.0 < 0.0)",),
    ]


def test_overwrite_replaces_all_partitions_even_in_dynamic_mode(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for branch in ("7", "007"):
            stored_df = store(
                create_local_df(spark, [(branch, 1)], "branch string, n int"),
                str(tmp_path),
                ["branch"],
            )
    assert rows_of(stored_df) == [("007", 1)]


def test_publish_creates_database_and_managed_table(spark, tmp_path):
    for num_rows in (3, 2):
        assert (
            publish(
                spark.range(num_rows),
                "numbers",
                "fresh_base",
                str(tmp_path / "it's here"),
            ).count()
            == num_rows
        )
    assert spark.catalog.getTable("fresh_base.numbers").tableType == "MANAGED"
    assert (tmp_path / "it's here" / "numbers").is_dir()


def test_release_can_be_published_over_orphaned_table_files(
    spark, awkward_dir, tmp_path
):
    published_df = privacy.protected_people_release(
        spark, awkward_dir, str(tmp_path), database="forgotten"
    )
    table_dir = Path(published_df.inputFiles()[0].removeprefix("file://")).parent
    spark.sql("DROP DATABASE forgotten CASCADE")
    spark.range(1).write.parquet(str(table_dir))
    republished_df = privacy.protected_people_release(
        spark, awkward_dir, str(tmp_path), database="forgotten"
    )
    assert republished_df.count() == len(generate_edge_case_rows("people"))


def test_union_layers_aligns_schemas_of_custom_sources(spark, awkward_dir, tmp_path):
    batch_source = {"type": "simulated", "params": {"num_records": 2}}
    union_df = union_layers(
        *load_layers(
            spark,
            batch_source,
            build_topic_source_config(awkward_dir, RECORD_TOPIC),
            str(tmp_path),
        )
    )
    timestamps = rows_of(union_df.filter("layer = 'batch'").select("ts"))
    assert timestamps == [("2025-01-01T00:00:00",), ("2025-01-01T00:00:00.001000",)]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]", "k8s://host"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = MagicMock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_scratch_path(session, "step")
    session.conf.get.return_value = "hdfs://shared/"
    assert workspace.new_scratch_path(session, "step").startswith("hdfs://shared/step-")


def test_cli_runs_load_from_settings_file(
    spark, awkward_dir, tmp_path, monkeypatch, capsys
):
    # Dummy salt, not a real secret.
    monkeypatch.setenv("LAKE_SALT", 'a "quoted" salt')
    settings = {
        "batch_source": {"type": "simulated", "params": {"num_records": 77}},
        "stream_source": build_topic_source_config(awkward_dir, RECORD_TOPIC),
        "lake_dir": str(tmp_path / "lake"),
        "progress_dir": str(tmp_path / "progress"),
        "salt": "${LAKE_SALT}",
    }
    path = tmp_path / "settings.json"
    path.write_text(json.dumps(settings))
    assert cli.read_settings(str(path))["salt"] == 'a "quoted" salt'
    cli.main(["load", str(path)])
    assert " 77|" in capsys.readouterr().out


def test_cli_runs_job_with_arguments(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "run",
            "role_projection",
            awkward_dir,
            'roles=["hr"]',
            "--output",
            str(tmp_path / "view"),
        ]
    )
    columns = spark.read.parquet(str(tmp_path / "view")).columns
    assert "ssn" in columns and "email" not in columns


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "no_such_job", "d"],
        ["run", "hash_columns", "d", "pepper=1"],
        ["load", "absent"],
    ],
)
def test_cli_reports_invalid_arguments(arguments, capsys):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert "error:" in capsys.readouterr().err
