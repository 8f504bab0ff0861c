"""Tests for sliding-window ranking in batch and streaming modes."""

import logging

import pyarrow.parquet as pq
import pytest

from grinboard.options import WindowOptions
from grinboard.plans.rankings.sliding import export_sorted_keys, rank_messages_by_window
from grinboard.sources.tables import stream_statuses
from grinboard.streaming.home import JobHome
from grinboard.streaming.sliding import (
    start_sliding_job,
    get_pane_state_table,
    window_job_stream,
)
from tests.support import (
    timestamp_at,
    append_table_file,
    make_message,
    read_lines,
    make_status,
    table,
    collect_sorted_tuples,
)


@pytest.fixture
def rank(spark):
    def rank_messages(*rows, **options):
        return collect_sorted_tuples(
            rank_messages_by_window(table(spark, "messages", rows), 20, 10, **options)
        )

    return rank_messages


def test_each_key_uses_count_from_earliest_message_in_window(rank):
    ranking = rank(
        make_message(1, 0, "🙂", ["sun"]),
        make_message(2, 9, "😀😀😀😀", ["sun"]),
        make_message(3, 10, "😀😀😀", ["sun"]),
        make_message(4, 10, "😎😎", ["sea"]),
        make_message(5, 10, "no emoji :)", ["rain"]),
    )
    assert ranking == [
        (timestamp_at(10), 1, "2024-03-31 10, sun", 1),
        (timestamp_at(20), 1, "2024-03-31 10, sea", 2),
        (timestamp_at(20), 2, "2024-03-31 10, sun", 1),
        (timestamp_at(30), 1, "2024-03-31 10, sun", 3),
        (timestamp_at(30), 2, "2024-03-31 10, sea", 2),
    ]


def test_delayed_message_is_keyed_by_event_hour(rank):
    delayed_message = make_message(1, 0, "😀😀", ["sun"], "2024-03-31T08:30:00Z")
    ranking = rank(delayed_message, make_message(2, 0, "😀", ["sun", None]), top_n=1)
    assert ranking == [
        (timestamp_at(end), 1, "2024-03-31 08, sun", 2) for end in (10, 20)
    ]


def test_arrival_time_ties_are_broken_by_lowest_id_then_lowest_count(rank):
    rows = [
        make_message(message_id, 0, "😀" * count, ["sun"])
        for message_id, count in ((2, 1), (1, 3), (1, 2))
    ]
    assert {count for *_, count in rank(*rows)} == {2}


def test_window_must_be_multiple_of_slide(spark):
    with pytest.raises(ValueError, match="multiple of the slide"):
        rank_messages_by_window(table(spark, "messages", []), 250, 150)


@pytest.mark.usefixtures("many_partitions")
def test_exported_files_are_globally_sorted_by_rank(spark, tmp_path):
    rows = [make_status(n, n, "😀" * (n % 7 + 1), [f"tag{n}"]) for n in range(200)]
    export_sorted_keys(table(spark, "statuses", rows), str(tmp_path / "listing"))
    files = sorted(tmp_path.glob("listing/*.parquet"))
    assert len(files) > 3
    ranks = [
        row_rank
        for file in files
        for row_rank in pq.read_table(file)["place"].to_pylist()
    ]
    assert ranks == list(range(1, 201))


def test_job_publishes_each_window_once_and_evicts_state(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "grinboard")
    home = JobHome(spark, str(tmp_path / "job"))

    def run_job():
        window_job_stream(
            spark, str(tmp_path), home.folder, WindowOptions(window_seconds=20)
        )
        return read_lines(tmp_path / "job/lines")

    ignored_statuses = [
        make_status(8, 1, "#x 😀", ["x"], lang="en-gb"),
        make_status(9, 1, "untracked 😀", ["y"]),
    ]
    append_table_file(
        tmp_path, "statuses", [make_status(1, 1, "#sun 🙂", ["sun"]), *ignored_statuses]
    )
    assert run_job() == []

    append_table_file(
        tmp_path, "statuses", [make_status(2, 10, "#sun #sea 😀😀", ["sun", "sea"])]
    )
    first_window_lines = [
        "Window ending 2024-03-31T10:00:10Z: 1 results",
        "2024-03-31 10, sun, 1",
    ]
    assert run_job() == first_window_lines
    assert caplog.messages == first_window_lines

    home.advance_clock(timestamp_at(60))
    assert run_job() == [
        *first_window_lines,
        "Window ending 2024-03-31T10:00:20Z: 2 results",
        "2024-03-31 10, sea, 2",
        "2024-03-31 10, sun, 1",
        "Window ending 2024-03-31T10:00:30Z: 2 results",
        "2024-03-31 10, sea, 2",
        "2024-03-31 10, sun, 2",
    ]
    assert get_pane_state_table(home).read().isEmpty()


def test_live_job_publishes_as_new_files_arrive(spark, tmp_path):
    home = JobHome(spark, str(tmp_path / "job"))
    append_table_file(tmp_path, "statuses", [])
    options = WindowOptions(trigger_seconds=1, window_seconds=10, slide_seconds=10)
    query = start_sliding_job(stream_statuses(spark, str(tmp_path)), home, options)
    try:
        for arrived_at in (0, 10):
            append_table_file(
                tmp_path,
                "statuses",
                [make_status(arrived_at, arrived_at, "#sun 😀", ["sun"])],
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert read_lines(tmp_path / "job/lines")[1:] == ["2024-03-31 10, sun, 1"]
