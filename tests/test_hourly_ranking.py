"""Tests for the hourly ranking, both as a batch transformation and as a streaming job."""

import logging
from datetime import date, datetime, timezone

import pytest

from grinboard.options import HourlyOptions
from grinboard.plans.rankings.hourly import (
    backfill_rankings,
    rank_messages_by_hour,
    read_backfilled_rankings,
)
from grinboard.plans.records.compaction import compact_result_log
from grinboard.plans.records.validation import report_invalid_timestamps
from grinboard.sources.tables import stream_table
from grinboard.streaming.home import JobHome
from grinboard.streaming.hourly import hourly_job_stream, read_result_counts
from grinboard.streaming.messages import start_hourly_messages
from tests.support import (
    timestamp_at,
    list_data_files,
    append_table_file,
    make_message,
    read_lines,
    make_status,
    table,
    collect_sorted_tuples,
)

CURRENT_TIME = timestamp_at(1800)
NINE = "2024-03-31 09:00:00"
TEN = "2024-03-31 10:00:00"


@pytest.fixture
def rank(spark):
    def rank(*contents, **options):
        rows = [
            make_message(message_id, 0, *content)
            for message_id, content in enumerate(contents)
        ]
        options = {"clock": CURRENT_TIME, **options}
        return collect_sorted_tuples(
            rank_messages_by_hour(table(spark, "messages", rows), **options)
        )

    return rank


def test_ranks_by_smile_count_and_excludes_stale_messages(rank):
    ranking = rank(
        ("long day at the office", ["work"]),
        ("coffee :)", ["morning", "coffee"]),
        (":) beach :) and friends :)", ["holiday", "beach"]),
        ("what a night :):):):):):)", ["party"], "2024-03-31T08:30:00Z"),
        ("we won :):):):)", ["final"]),
        top_n=4,
    )
    assert ranking == [
        (TEN, 1, "final", 4),
        (TEN, 2, "beach", 3),
        (TEN, 3, "holiday", 3),
        (TEN, 4, "coffee", 1),
    ]


def test_hashtag_is_ranked_once_per_distinct_smile_count(rank):
    ranking = rank(("a :)", ["sun", "sun"]), ("b :)", ["sun"]), (":):)", ["sun"]))
    assert ranking == [(TEN, 1, "sun", 2), (TEN, 2, "sun", 1)]


def test_ranks_per_creation_hour_with_one_hour_lookback(rank):
    ranking = rank(
        (":):)", ["stale"], "2024-03-31T09:29:59.999999Z"),
        (":)", ["just_in"], "2024-03-31T09:30:00Z"),
        (":)", ["now"]),
        (":)", ["future"], "2030-01-01T00:00:00Z"),
        top_n=1,
    )
    assert [(hour, hashtag) for hour, _, hashtag, _ in ranking] == [
        (NINE, "just_in"),
        (TEN, "now"),
        ("2030-01-01 00:00:00", "future"),
    ]


def test_ranks_null_hashtag_last_and_skips_empty_lists(rank):
    ranking = rank(
        (":)", [None, "z"]), (":):)", []), (":):)", None), (None, ["silent"])
    )
    assert ranking == [(TEN, 1, "z", 1), (TEN, 2, None, 1)]


def test_clock_defaults_to_current_time(rank):
    now = f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    ranking = rank((":)", ["fresh"], now), (":)", ["old"]), clock=None)
    assert [hashtag for _, _, hashtag, _ in ranking] == ["fresh"]


def test_counts_custom_marker(rank):
    assert rank(("^_^ :) ^_^", ["cat"]), marker="^_^") == [(TEN, 1, "cat", 2)]


def test_invalid_timestamps_are_dropped_and_counted(spark):
    raw_timestamps = ("2024-03-31T10:30:00Z", "2024-03-32T10:30:00Z", "soon", None)
    messages_df = table(
        spark,
        "messages",
        [make_message(1, 0, ":)", ["a"], text) for text in raw_timestamps],
    )
    assert collect_sorted_tuples(rank_messages_by_hour(messages_df, CURRENT_TIME)) == [
        (TEN, 1, "a", 1)
    ]
    assert report_invalid_timestamps(messages_df) == 3


def test_message_stream_reports_invalid_timestamp_metric(spark, tmp_path):
    append_table_file(
        tmp_path,
        "messages",
        [make_message(1, 0, ":)", ["a"]), make_message(2, 0, "plain", [], "soon")],
    )
    messages_df = stream_table(spark, str(tmp_path), "messages")
    query = start_hourly_messages(messages_df, JobHome.scratch(spark))
    query.awaitTermination()
    assert query.recentProgress[0].observedMetrics["messages"]["unreadable"] == 1


def test_rejects_invalid_arguments(spark):
    messages_df = table(spark, "messages", [])
    with pytest.raises(ValueError, match="top_n"):
        rank_messages_by_hour(messages_df, CURRENT_TIME, top_n=0)
    with pytest.raises(ValueError, match="lacks the columns hashtags"):
        rank_messages_by_hour(messages_df.drop("hashtags"), CURRENT_TIME)


def test_single_day_backfill_leaves_other_partitions_unchanged(spark, tmp_path):
    def make_statuses(hashtag, *days):
        return table(
            spark,
            "statuses",
            [make_status(1, day * 86400, ":)", [hashtag]) for day in days],
        )

    backfill_rankings(make_statuses("old", -1, 0, 1), str(tmp_path))
    first_day_files = list_data_files(tmp_path / "created_day=2024-03-30")
    backfill_rankings(make_statuses("new", -1, 0), str(tmp_path), day=date(2024, 3, 31))
    backfill_rankings(make_statuses("new", -1, 0), str(tmp_path), day=date(2024, 4, 1))
    assert collect_sorted_tuples(read_backfilled_rankings(spark, str(tmp_path))) == [
        ("2024-03-30 10:00:00", 1, "old", 1),
        (TEN, 1, "new", 1),
    ]
    assert list_data_files(tmp_path / "created_day=2024-03-30") == first_day_files


def test_job_publishes_each_batch_after_it_closes(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "grinboard")
    job_home = JobHome(spark, str(tmp_path / "job"))

    def run_job():
        options = HourlyOptions(top_n=2, trigger_seconds=100)
        hourly_job_stream(spark, str(tmp_path), job_home.folder, options)
        return read_lines(tmp_path / "job/lines")

    append_table_file(tmp_path, "statuses", [make_status(1, 10, ":)", ["b", "c"])])
    assert run_job() == []

    late_status = make_status(3, 30, ":):):)", ["late"], created=-3501)
    append_table_file(
        tmp_path,
        "statuses",
        [
            make_status(2, 99, ":):)", [None]),
            late_status,
            make_status(4, 100, ":)", ["b"]),
        ],
    )
    assert run_job() == [f"{TEN}, null, 2", f"{TEN}, b, 1"]
    assert "Batch ending 2024-03-31T10:01:40Z: 2 results" in caplog.messages

    result_files = list_data_files(tmp_path / "job/results")
    run_job()
    assert list_data_files(tmp_path / "job/results") == result_files

    append_table_file(tmp_path, "statuses", [make_status(5, 250, "no smile", ["d"])])
    job_home.advance_clock(timestamp_at(300))
    assert run_job() == [f"{TEN}, null, 2", f"{TEN}, b, 1", f"{TEN}, b, 1"]
    assert collect_sorted_tuples(read_result_counts(job_home)) == [
        (timestamp_at(100), 2),
        (timestamp_at(200), 1),
    ]

    compacted_df = compact_result_log(
        spark, job_home.path("lines"), str(tmp_path / "compacted")
    )
    assert collect_sorted_tuples(compacted_df) == [
        (TEN, 1, "null", 2, 1),
        (TEN, 2, "b", 1, 2),
    ]


def test_watermark_keeps_batch_open_for_late_arriving_files(spark, tmp_path):
    options = HourlyOptions(trigger_seconds=100, watermark_seconds=60)
    for arrival_seconds, hashtag in ((150, "next"), (90, "straggler"), (160, "closes")):
        append_table_file(
            tmp_path,
            "statuses",
            [make_status(arrival_seconds, arrival_seconds, ":)", [hashtag])],
        )
        result_df = hourly_job_stream(
            spark, str(tmp_path), str(tmp_path / "job"), options
        )
    assert collect_sorted_tuples(result_df.select("batch_end", "hashtag")) == [
        (timestamp_at(100), "straggler")
    ]
