"""Jobs produce the same results regardless of input batch boundaries or failure points."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from grinboard.catalog import REPORTS
from grinboard.options import HourlyOptions
from grinboard.streaming.event_time import event_time_window_stream, read_late_statuses
from grinboard.streaming.home import JobHome
from grinboard.streaming.redelivery import redelivery_filter_stream, read_dedup_state
from grinboard.streaming.retractions import retractions_stream
from grinboard.streaming.wire import hourly_job_from_feed, read_quarantine
from tests.support import (
    timestamp_at,
    make_deletion,
    make_feed_line,
    append_table_file,
    make_status,
    collect_sorted_tuples,
    write_tables,
)

TIME_COLUMNS = {
    "statuses": "arrived_at",
    "feed_lines": "received_at",
    "deletions": "noticed_at",
}


def append_table_halves(source_dir: str, target_dir: Path, half_index: int) -> None:
    """Append the earlier or later half of each table. Rows with equal timestamps may span both."""
    for name, time_column in TIME_COLUMNS.items():
        rows = (
            pq.read_table(f"{source_dir}/{name}.parquet")
            .sort_by(time_column)
            .to_pylist()
        )
        append_table_file(
            target_dir,
            name,
            rows[len(rows) // 2 :] if half_index else rows[: len(rows) // 2],
        )


def crash_after(write_fn):
    def write_then_fail(*args):
        write_fn(*args)
        raise OSError("simulated crash")

    return write_then_fail


def test_job_rejects_incompatible_saved_state(spark, empty_tables, tmp_path):
    run_hourly = REPORTS["hourly_job_stream"]
    run_sliding = REPORTS["window_job_stream"]
    run_hourly(spark, empty_tables, str(tmp_path), HourlyOptions(top_n=5))
    run_hourly(spark, empty_tables, str(tmp_path), HourlyOptions(top_n=20))
    with pytest.raises(ValueError, match="holds a job started with"):
        run_hourly(
            spark, empty_tables, str(tmp_path), HourlyOptions(trigger_seconds=60)
        )
    with pytest.raises(ValueError, match="holds a job started with"):
        run_sliding(spark, empty_tables, str(tmp_path))


def test_deletion_notice_is_buffered_until_status_arrives(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, deletions=[make_deletion(1, -3600), make_deletion(2, 90_000)]
    )
    home = JobHome(spark, str(tmp_path / "job"))
    retractions_stream(spark, data_dir, home.folder)
    append_table_file(tmp_path, "statuses", [make_status(1, 0, ":):)", ["sun"])])
    home.close_input()
    retractions = retractions_stream(spark, data_dir, home.folder)
    assert collect_sorted_tuples(retractions) == [
        (1, "sun", timestamp_at(0), timestamp_at(-3600), 2)
    ]


def test_dedup_state_expires_one_hour_after_last_delivery(spark, tmp_path):
    deliveries = [
        make_status(1, 0, "a"),
        make_status(2, 0, "b"),
        make_status(2, 3000, "b"),
        make_status(3, 3601, "c"),
    ]
    home = JobHome(spark, str(tmp_path / "job"))
    redelivery_filter_stream(
        spark, write_tables(tmp_path, statuses=deliveries), home.folder
    )
    assert collect_sorted_tuples(read_dedup_state(home)) == [
        (2, timestamp_at(3000)),
        (3, timestamp_at(3601)),
    ]


def test_statuses_arriving_after_window_closes_are_stored_as_late(spark, tmp_path):
    statuses = [
        make_status(arrived_at, arrived_at, "😀", ["sun"], created=0)
        for arrived_at in (1499, 1500)
    ]
    home = JobHome(spark, str(tmp_path / "job"))
    leaderboards = event_time_window_stream(
        spark, write_tables(tmp_path, statuses=statuses), home.folder
    )
    assert collect_sorted_tuples(leaderboards) == [(timestamp_at(900), 1, "sun", 1)]
    assert collect_sorted_tuples(read_late_statuses(home).select("status_id")) == [
        (1500,)
    ]


def test_malformed_lines_are_quarantined_and_notices_skipped(spark, tmp_path):
    # The malformed payload is synthetic test data.
    payloads = ('{"id":1,"crea', '{"limit":{"track":5}}', "", None)
    lines = [
        make_feed_line(line_id, 0, payload) for line_id, payload in enumerate(payloads)
    ]
    home = JobHome(spark, str(tmp_path / "job"))
    hourly_job_from_feed(spark, write_tables(tmp_path, feed_lines=lines), home.folder)
    assert collect_sorted_tuples(
        read_quarantine(home).select("line_id", "payload")
    ) == [(0, payloads[0])]
