"""Tests for the data files and logs left by erasure and backfill jobs. All people and records are synthetic."""

import json
from datetime import UTC, date, datetime

import pytest

from lakeward import workspace
from lakeward.operators.erasure import erase
from lakeward.plans import backfill, backfill_sql, erasure, erasure_sql
from lakeward.sinks import snapshots
from lakeward.sources.lake import read_dataset
from lakeward.sources.tables import read_table
from tests.awkward_tables import write_table
from tests.comparing import assert_matches_sql, rows_of
from tests.test_keyed_streams import message, count_rows_per_file
from tests.test_load_and_storage import read_stored_text

ASKING, STAYING = 770001, 5


def person(person_id, account_id) -> tuple:
    return person_id, account_id, *[None] * 12


@pytest.fixture
def lake(tmp_path, monkeypatch):
    """Write input tables and return the lake path. The erasure requester owns two accounts and shares a third."""
    monkeypatch.setattr(
        workspace, "_shared_folder", lambda _: str(tmp_path / "lake" / "shared")
    )
    requests = [(1, ASKING, datetime(2025, 3, 1, tzinfo=UTC))] * 2 + [
        (2, None, datetime(2025, 3, 1, tzinfo=UTC))
    ]
    updates = [
        (ASKING, "GONE-2"),
        (ASKING, "shared"),
        (None, "GONE-1"),
        (None, "shared"),
        (STAYING, None),
    ]
    payloads = [
        *['{"id":"GONE-2"}', '{"id":"x","id":"GONE-1"}', f'{{"person_id":{ASKING}}}'],
        *['{"id":"shared"}', '{"person_id":"5"}', "no JSON", None],
    ]
    write_table(tmp_path, "erasure_requests", requests)
    write_table(
        tmp_path, "people", [person(ASKING, "GONE-1"), person(STAYING, "shared")]
    )
    write_table(
        tmp_path,
        "people_updates",
        [(i, 1, *person(*update)) for i, update in enumerate(updates)],
    )
    write_table(
        tmp_path,
        "batch_records",
        [(id, None, 1.0, "A", True) for id in [*["GONE-1"] * 300, "shared", None]],
    )
    messages = [message(i, None, payload, i) for i, payload in enumerate(payloads)]
    write_table(
        tmp_path,
        "broker_messages",
        [*messages, messages[0], messages[3], message(99, "GONE-2", None, 0)],
    )
    return tmp_path / "lake"


def read_logged_metrics(spark, lake_dir) -> list[tuple]:
    return rows_of(
        read_table(spark, str(lake_dir / "logs"), "run_metrics").select(
            "metric", "value"
        )
    )


def test_erasure_removes_subject_from_all_files_and_logs_counts(
    spark, lake, as_if_large
):
    assert erasure.requested_erasure(spark, str(lake.parent), str(lake)).count() == 10
    assert "GONE" not in read_stored_text(
        lake
    ) and f": {ASKING}," not in read_stored_text(lake)
    counts = {
        "people": (1, 1),
        "people_updates": (3, 2),
        "batch_records": (300, 2),
        "broker_messages": (5, 5),
    }
    expected = {
        f"{name}_{kind}_rows": n
        for name in counts
        for kind, n in zip(("removed", "kept"), counts[name])
    }
    assert dict(read_logged_metrics(spark, lake)) == {**expected, "success": 1}
    assert read_table(spark, str(lake / "tables"), "people").first() == person(
        STAYING, "shared"
    )


def test_erasure_rerun_rewrites_no_files(spark, lake, monkeypatch):
    first_result = rows_of(
        erasure.requested_erasure(spark, str(lake.parent), str(lake))
    )
    files_before = count_rows_per_file(lake / "tables")
    monkeypatch.setattr(snapshots, "_written", set())
    assert (
        rows_of(erasure.requested_erasure(spark, str(lake.parent), str(lake)))
        == first_result
    )
    assert count_rows_per_file(lake / "tables") == files_before


def test_erasure_fails_if_files_from_earlier_run_contain_erased_rows(
    spark, lake, monkeypatch
):
    erasure.requested_erasure(spark, str(lake.parent), str(lake))
    monkeypatch.setattr(snapshots, "_written", set())
    write_table(
        lake.parent,
        "erasure_requests",
        [(3, STAYING, datetime(2025, 3, 2, tzinfo=UTC))],
        first_file=1,
    )
    with pytest.raises(
        erasure.IncompleteErasureError, match="people.parquet/lake_state=2"
    ):
        erasure.requested_erasure(spark, str(lake.parent), str(lake))
    assert read_table(spark, str(lake / "tables"), "people").isEmpty()
    assert ("success", 0.0) in read_logged_metrics(spark, lake)


@pytest.mark.parametrize("failing", erasure.SUBJECT_MAPPINGS)
def test_interrupted_erasure_completes_on_retry(
    spark, awkward_dir, tmp_path, monkeypatch, failing
):
    def erase_or_fail(table, *args):
        if table.path.endswith(f"/{failing}.parquet"):
            raise InterruptedError
        return erase(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(erasure, "erase", erase_or_fail)
        erasure.requested_erasure(spark, awkward_dir, str(tmp_path))
    remaining_df = erasure.requested_erasure(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(remaining_df, erasure_sql.REMAINING_ROWS, awkward_dir)


def test_backfill_rewrites_only_failing_partitions_with_better_archive_data(
    spark, tmp_path, as_if_large
):
    def make_records(day: int, num_valid: int, num_invalid: int) -> list[tuple]:
        return [
            ("ID", f"2025-03-{day:02d}T10:00:00", value, "A", True)
            for value in [1.0] * num_valid + [-1.0] * num_invalid
        ]

    stored = [
        *make_records(1, 9, 1),
        *make_records(2, 3, 1),
        *make_records(3, 3, 1),
        *make_records(4, 0, 1),
        *make_records(32, 0, 5),
    ]
    archived = [
        *make_records(1, 20, 0),
        *make_records(2, 4, 2),
        *make_records(3, 3, 0),
        *make_records(5, 1, 0),
        *make_records(32, 9, 0),
    ]
    columns = ("id", "timestamp", "value", "category", "is_active")
    messages = [
        message(i, None, json.dumps(dict(zip(columns, row))), i)
        for i, row in enumerate(archived)
    ]
    data_dir = str(tmp_path)
    lake_dir = tmp_path / "lake"
    write_table(tmp_path, "batch_records", stored)
    write_table(tmp_path, "broker_messages", messages * 2)

    backfill.bad_day_backfill(spark, data_dir, str(lake_dir), tolerated_percent=100)
    files_before = count_rows_per_file(lake_dir / "records_by_day")
    assert_matches_sql(
        backfill.bad_day_backfill(spark, data_dir, str(lake_dir)),
        backfill_sql.REPAIRED_RECORDS,
        data_dir,
    )
    assert {
        path.parent.name
        for path in files_before.keys()
        ^ count_rows_per_file(lake_dir / "records_by_day")
    } == {"day=2025-03-02"}
    assert rows_of(
        read_dataset(spark, str(lake_dir / "backfill_report")).drop("run_id")
    ) == [
        (date(2025, 3, 2), 4, 3, 6, 4, True),
        (date(2025, 3, 3), 4, 3, 3, 3, False),
        (date(2025, 3, 4), 1, 0, 0, 0, False),
    ]
