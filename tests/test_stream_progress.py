"""A running stream records the metrics and alerts of each completed micro-batch exactly once."""

import time

import pytest
from pyspark.errors import StreamingQueryException
from lakeward.session import default_settings
from lakeward.sources.broker import read_archive
from lakeward.sources.tables import get_table_path
from lakeward.streaming import progress
from lakeward.streaming.progress import create_stream_log, running
from lakeward.streaming.sinks import write_foreach_batch, run
from tests.awkward_tables import write_table
from tests.comparing import rows_of
from tests.conftest import session_settings
from tests.test_keyed_streams import message
from tests.test_streams import ONE_FILE_PER_BATCH


def deliver(data_dir, number: int, rows: int, null_count: int = 0) -> None:
    """Atomically add a file of messages to the source table."""
    messages = [
        message(100 * number + n, "key", None if n < null_count else "value", n)
        for n in range(rows)
    ]
    write_table(data_dir / "outbox", "broker_messages", messages, first_file=number)
    relative_path = f"broker_messages.parquet/part-{number}.parquet"
    (data_dir / relative_path).parent.mkdir(exist_ok=True)
    (data_dir / relative_path).hardlink_to(data_dir / "outbox" / relative_path)


def archive(spark, data_dir):
    return read_archive(
        spark,
        get_table_path(str(data_dir), "broker_messages"),
        options=ONE_FILE_PER_BATCH,
    )


def test_failed_batch_is_not_recorded(spark, tmp_path):
    for file_number in range(3):
        deliver(tmp_path, file_number, rows=4)
    log = create_stream_log(spark, str(tmp_path), "job")
    writer = write_foreach_batch(
        archive(spark, tmp_path),
        str(tmp_path / "progress"),
        lambda df, batch_id: df.count() / (batch_id - 2),
    )
    with pytest.raises(StreamingQueryException):
        run(writer, log=log)
    assert rows_of(log.report("input_rows").select("batch_id", "input_rows")) == [
        (0, 4),
        (1, 4),
    ]


def test_progress_handler_error_stops_stream_and_propagates(spark, tmp_path):
    deliver(tmp_path, 0, rows=1)
    writer = write_foreach_batch(
        archive(spark, tmp_path), str(tmp_path / "progress"), lambda df, _: df.count()
    )
    with pytest.raises(ZeroDivisionError):
        run(writer, keep_running=True, log=lambda _: 1 / 0)
    assert not spark.streams.active


def test_each_stream_reports_only_its_own_batches_regardless_of_progress_retention(
    spark, tmp_path
):
    for file_number in range(5):
        deliver(tmp_path, file_number, rows=1)
    batches_by_stream = {"one": [], "other": []}
    writer, other_writer = (
        write_foreach_batch(
            archive(spark, tmp_path), str(tmp_path / name), lambda *_: None
        )
        for name in batches_by_stream
    )
    with session_settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}):
        with running(writer, batches_by_stream["one"].append) as stream:
            run(other_writer, log=batches_by_stream["other"].append)
            stream.catch_up()
    for batches in batches_by_stream.values():
        assert [batch.batchId for batch in batches] == list(range(5)) and len(
            {batch.id for batch in batches}
        ) == 1


def test_default_settings_reset_after_last_context_exits_and_preserve_user_values(
    spark,
):
    first_context, second_context = (
        default_settings(spark, {"made.up.lent": "1", "made.up.own": "1"})
        for _ in range(2)
    )
    with session_settings(spark, {"made.up.own": "2"}):
        first_context.__enter__()
        with second_context:
            first_context.__exit__(None, None, None)
            assert (spark.conf.get("made.up.lent"), spark.conf.get("made.up.own")) == (
                "1",
                "2",
            )
        assert (
            spark.conf.get("made.up.lent", None),
            spark.conf.get("made.up.own"),
        ) == (None, "2")
