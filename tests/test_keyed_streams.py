"""Tests that stateful streams write only the keys changed in each batch and give the same results after restarts."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lakeward.schemas import RECORD_TOPIC
from lakeward.sinks.lake import publish_table
from lakeward.sinks.snapshots import SnapshotTable
from lakeward.sources.broker import read_archive
from lakeward.sources.lake import read_dataset
from lakeward.sources.tables import get_table_path
from lakeward.streaming import keyed, keyed_sql
from lakeward.streaming.sinks import run
from tests.awkward_tables import write_table
from tests.comparing import assert_matches_sql, rows_of
from tests.conftest import session_settings
from tests.test_streams import ONE_FILE_PER_BATCH, delete_last_commit


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def message(offset: int, key: str | None, value: str | None, minute: int) -> tuple:
    timestamp = datetime(2025, 3, 1, tzinfo=UTC) + timedelta(minutes=minute)
    return (
        *(None if text is None else text.encode() for text in (key, value)),
        RECORD_TOPIC,
        0,
        offset,
        timestamp,
        0,
    )


def record(offset: int, account_id: int) -> tuple:
    return message(
        offset, None, json.dumps({"id": f"A{account_id}", "value": offset}), offset
    )


def count_rows_per_file(directory: Path) -> dict[Path, int]:
    return {
        path: pq.ParquetFile(path).metadata.num_rows
        for path in directory.rglob("part-*.parquet")
    }


def test_batch_writes_one_row_per_updated_account(spark, tmp_path):
    data_dir = str(tmp_path)
    lake_dir = tmp_path / "lake"
    write_table(tmp_path, "broker_messages", [record(n, n) for n in range(500)])
    keyed.kappa_replay(spark, data_dir, str(lake_dir))
    table_name = publish_table(
        spark, str(lake_dir / "account_states"), "account_states"
    )
    files_before = count_rows_per_file(lake_dir)

    redelivered = [record(n, n) for n in range(100, 200)]
    write_table(
        tmp_path,
        "broker_messages",
        [record(500 + n, n % 10) for n in range(70)] + redelivered,
        first_file=1,
    )
    states_df = keyed.kappa_replay(spark, data_dir, str(lake_dir))
    files_after = count_rows_per_file(lake_dir)
    assert (
        files_before.items() <= files_after.items()
        and sum(files_after.values()) - sum(files_before.values()) == 10
    )
    assert_matches_sql(states_df, keyed_sql.ACCOUNT_STATES, data_dir)
    assert rows_of(
        spark.newSession().table(table_name).select(*states_df.columns)
    ) == rows_of(states_df)
    assert rows_of(
        keyed.kappa_replay(spark, data_dir, str(lake_dir), str(tmp_path / "replay"))
    ) == rows_of(states_df)

    assert list((lake_dir / "progress").rglob("*.changelog"))
    assert all(
        spark.conf.get(config_key, None) is None
        for config_key in keyed.STATE_STORE_CONFIG
    )


def test_compaction_drops_superseded_states_and_tolerates_batch_replay(spark, tmp_path):
    write_table(
        tmp_path, "broker_messages", [record(n, n % 7) for n in range(90)], files=3
    )
    table = SnapshotTable(spark, str(tmp_path / "states"), keep=1)
    checkpoint_dir = tmp_path / "progress"
    messages_df = read_archive(
        spark,
        get_table_path(str(tmp_path), "broker_messages"),
        options=ONE_FILE_PER_BATCH,
    )
    for _ in range(2):
        run(
            keyed.write_account_states(
                messages_df, table, str(checkpoint_dir), fold_every=2
            ),
            settings=keyed.STATE_STORE_CONFIG,
        )
        assert sum(count_rows_per_file(tmp_path / "states").values()) == 7
        delete_last_commit(checkpoint_dir)
    assert_matches_sql(
        read_dataset(spark, table.path, keyed.ACCOUNT_STATE_SCHEMA),
        keyed_sql.ACCOUNT_STATES,
        str(tmp_path),
    )


def compute_reference_feed(batches: list[list[tuple]]) -> list[tuple]:
    latest_by_key, feed = {}, []
    for batch_id, batch in enumerate(batches):
        existing_keys = {
            key for key, (_, value) in latest_by_key.items() if value is not None
        }
        for key, value, _, _, offset, timestamp, _ in batch:
            if key not in latest_by_key or (timestamp, offset) > latest_by_key[key][0]:
                latest_by_key[key] = (timestamp, offset), value
        for key in {row[0] for row in batch} - {None}:
            (_, offset), value = latest_by_key[key]
            if key in existing_keys or value is not None:
                change_kind = (
                    "insert"
                    if key not in existing_keys
                    else "delete" if value is None else "update"
                )
                payload = None if value is None else value.decode()
                feed.append(
                    (
                        batch_id,
                        RECORD_TOPIC,
                        key.decode(),
                        change_kind,
                        payload,
                        0,
                        offset,
                    )
                )
    return sorted(feed, key=lambda change: change[:3])


def test_change_feed_matches_reference_across_restarts_and_replays(
    spark, tmp_path, as_if_large
):
    rng = random.Random(3)
    lake_dir = tmp_path / "lake"
    keys = [None, "", *"abcdefghijklmnop"]
    messages = [
        message(n, rng.choice(keys), rng.choice([None, "", "x"]), n + rng.randrange(36))
        for n in range(100)
    ]
    batches = [
        messages[start : start + 25] + rng.choices(messages[: start + 25], k=6)
        for start in range(0, 100, 25)
    ]
    files_before = {}
    for batch_id, batch in enumerate(batches):
        write_table(tmp_path, "broker_messages", batch, first_file=batch_id)
        feed_df = keyed.keyed_change_feed(spark, str(tmp_path), str(lake_dir))
        assert files_before.items() <= count_rows_per_file(lake_dir).items()
        files_before = count_rows_per_file(lake_dir)
        if batch_id:
            delete_last_commit(lake_dir)
    expected = compute_reference_feed(batches)
    assert {change[3] for change in expected} == {"insert", "update", "delete"}
    assert sorted(rows_of(feed_df), key=lambda change: change[:3]) == expected

    params = {
        "path": get_table_path(str(tmp_path), "broker_messages"),
        "options": ONE_FILE_PER_BATCH,
    }
    source_config = {"type": "archive", "params": params}
    replayed_df = keyed.keyed_change_feed(
        spark, "unused", str(lake_dir), str(tmp_path / "replay"), source_config
    )
    assert rows_of(replayed_df) == rows_of(feed_df)
