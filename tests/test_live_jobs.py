"""Streaming jobs retain out-of-order rows, publish on time and write incrementally."""

import logging
import time
from datetime import datetime, timezone
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grinboard.catalog import REPORTS
from grinboard.options import HourlyOptions, WindowOptions
from grinboard.schemas import LONG, TABLE_SCHEMAS, record
from grinboard.sinks import segments
from grinboard.sinks.segments import SegmentedTable
from grinboard.sources.tables import stream_files
from grinboard.streaming import fading, hourly, metrics, redelivery, sliding, totals
from grinboard.streaming.home import JobHome
from grinboard.streaming.intake import stream_ingested_messages, record_intake_stream
from grinboard.streaming.messages import start_sliding_messages
from grinboard.streaming.spans import read_late_rows
from tests.support import (
    timestamp_at,
    list_data_files,
    append_table_file,
    make_message,
    collect_dicts,
    make_status,
    collect_sorted_tuples,
)

JOBS = {
    "hourly_job_stream": (
        hourly.start_hourly_job,
        hourly.read_hourly_results,
        hourly.DEFAULT_HOURLY_OPTIONS,
    ),
    "window_job_stream": (
        sliding.start_sliding_job,
        sliding.read_sliding_results,
        sliding.DEFAULT_SLIDING_OPTIONS,
    ),
    "batch_metrics_stream": (
        metrics.start_batch_metrics,
        metrics.read_batch_metrics,
        HourlyOptions(trigger_seconds=200),
    ),
    "redelivery_filter_stream": (
        redelivery.start_redelivery_filter,
        redelivery.read_clean_deliveries,
    ),
    "fading_scores_stream": (fading.start_fading_scores, fading.read_fading_scores),
    "hourly_totals_upsert_stream": (
        totals.start_hourly_totals,
        totals.read_hourly_totals,
    ),
}


def test_non_smiling_status_closes_batch_and_late_rows_are_logged_and_stored(
    spark, tmp_path, caplog
):
    home = JobHome(spark, str(tmp_path / "job"))
    options = HourlyOptions(trigger_seconds=100)
    append_table_file(
        tmp_path,
        "statuses",
        [make_status(1, 0, ":)", ["sun"]), make_status(2, 150, "plain")],
    )
    results = hourly.hourly_job_stream(spark, str(tmp_path), home.folder, options)
    assert collect_sorted_tuples(results.select("batch_end", "hashtag")) == [
        (timestamp_at(100), "sun")
    ]

    append_table_file(
        tmp_path,
        "statuses",
        [make_status(3, 99, ":)", ["late"]), make_status(4, 100, ":)", ["in time"])],
    )
    with caplog.at_level(logging.WARNING, "grinboard"):
        hourly.hourly_job_stream(spark, str(tmp_path), home.folder, options)
    assert "1 rows came too late for hourly and were set aside" in caplog.messages
    late_df = read_late_rows(home, "hourly", TABLE_SCHEMAS["statuses"])
    assert collect_sorted_tuples(late_df.select("status_id", "text")) == [(3, ":)")]


def test_advancing_clock_flushes_all_windows_despite_watermark_delay(spark, tmp_path):
    home = JobHome(spark, str(tmp_path / "job"))
    append_table_file(tmp_path, "statuses", [make_status(1, 0, "#sun 😀", ["sun"])])
    home.advance_clock(timestamp_at(120))
    options = WindowOptions(window_seconds=60, watermark_seconds=60)
    results = sliding.window_job_stream(spark, str(tmp_path), home.folder, options)
    assert collect_sorted_tuples(results.select("window_end")) == [
        (timestamp_at(end),) for end in range(10, 70, 10)
    ]


def test_live_job_assigns_arrival_times_and_publishes_while_source_is_idle(
    spark, tmp_path
):
    home = JobHome(spark, str(tmp_path / "job"))
    append_table_file(tmp_path, "statuses", [make_status(1, 0, "#sun 😀", ["sun"])])
    input_schema = StructType(
        [field for field in TABLE_SCHEMAS["statuses"] if field.name != "arrived_at"]
    )
    statuses = stream_files(spark, str(tmp_path / "statuses.parquet"), input_schema)
    started_at = datetime.now(timezone.utc)
    deadline = time.monotonic() + 90
    query = sliding.start_sliding_job(
        statuses, home, WindowOptions(trigger_seconds=1, window_seconds=3)
    )
    try:
        while home.run_log().read().count() < 3 and time.monotonic() < deadline:
            time.sleep(0.5)
    finally:
        query.stop()
    entries = collect_dicts(home.run_log().read())
    messages = [entry["message"] for entry in entries]
    assert messages == ["Found 1 happiest hashtags on EN language:"] * 3
    assert all(entry["due_at"] > started_at for entry in entries)


def test_out_of_order_redelivery_is_deduplicated(spark, tmp_path):
    home = JobHome(spark, str(tmp_path / "job"))
    for deliveries in ([(1, 100), (2, 101)], [(1, 98), (3, 98), (4, 200)]):
        append_table_file(
            tmp_path,
            "statuses",
            [make_status(*delivery, "text") for delivery in deliveries],
        )
        deduplicated_df = redelivery.redelivery_filter_stream(
            spark, str(tmp_path), home.folder
        )
    assert collect_sorted_tuples(deduplicated_df.select("status_id", "arrived_at")) == [
        (1, timestamp_at(100)),
        (2, timestamp_at(101)),
        (3, timestamp_at(98)),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "window_job_defaults",
        "redelivery_filter_stream",
        "fading_scores_stream",
        "record_highs_stream",
        "hourly_totals_upsert_stream",
    ],
)
def test_small_batch_does_not_rewrite_large_state(spark, tmp_path, name):
    rng, job_dir = Random(2), tmp_path / "job"

    def measure_bytes_written(arrivals):
        existing_files = set(list_data_files(job_dir))
        status_fields = [
            (rng.getrandbits(60), t, "# :) 😀", [rng.randbytes(20).hex()])
            for t in arrivals
        ]
        append_table_file(
            tmp_path, "statuses", [make_status(*fields) for fields in status_fields]
        )
        REPORTS[name](spark, str(tmp_path), str(job_dir))
        return sum(
            file.stat().st_size
            for file in set(list_data_files(job_dir)) - existing_files
        )

    assert measure_bytes_written([1] * 20_000 + [11]) > 300_000
    assert measure_bytes_written([12, 21]) < 20_000


def test_segments_are_periodically_compacted_and_old_files_removed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(segments, "MERGED_AT_ONCE", 2)
    table = SegmentedTable(spark, str(tmp_path), record(id=LONG))
    for row_id in range(1, 6):
        table.append(
            spark.range(row_id, row_id + 1), lambda df: df.agg(F.sum("id").alias("id"))
        )
    assert collect_sorted_tuples(table.read()) == [(5,), (10,)]
    assert {
        segment_dir.name for segment_dir in tmp_path.glob("segment-*")
    } == table.segments.keys()


def test_records_are_timestamped_once_and_windowed_by_ingestion_time(spark, tmp_path):
    home = JobHome(spark, str(tmp_path / "job"), catch_up=True)
    started_at = datetime.now(timezone.utc)
    append_table_file(
        tmp_path, "messages", [make_message(1, 0, "😀", ["b", None, "a"])] * 2
    )
    initial_rows = collect_sorted_tuples(
        record_intake_stream(spark, str(tmp_path), home.folder)
    )
    append_table_file(tmp_path, "messages", [make_message(2, 0, None, None, "no time")])
    *existing_rows, new_row = collect_sorted_tuples(
        record_intake_stream(spark, str(tmp_path), home.folder)
    )
    assert existing_rows == initial_rows and initial_rows[0] == initial_rows[1]
    assert initial_rows[0][:3] == (1, "😀", ["b", None, "a"]) and new_row[:4] == (
        2,
        None,
        None,
        "no time",
    )
    assert initial_rows[0][5] < new_row[5] and started_at <= initial_rows[0][
        6
    ] <= new_row[6] <= datetime.now(timezone.utc)

    home.close_input()
    start_sliding_messages(
        stream_ingested_messages(home), home, WindowOptions(window_seconds=10)
    )
    results = collect_dicts(sliding.read_sliding_results(home))
    assert len(results) == 2 and all(row["window_end"] > started_at for row in results)
