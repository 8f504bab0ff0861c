"""Tests for the output and rerun behavior of jobs that maintain tables."""

import json
from datetime import date

from grinboard.plans.feed.ingest import ingest_lines, read_all_ingested, read_ingested
from grinboard.plans.rankings.boards import (
    select_leaderboard_statuses,
    build_hourly_leaderboards,
)
from grinboard.plans.rankings.configured import configured_window_jobs
from grinboard.plans.rankings.restatement import (
    get_leaderboard_table,
    restate_leaderboards,
)
from grinboard.plans.records.archive import StatusArchive
from grinboard.plans.records.quarantine import quarantine_replay
from grinboard.plans.records.routing import tracked_term_routing
from grinboard.plans.records.validation import validate_messages
from tests.support import (
    timestamp_at,
    make_deletion,
    make_feed_line,
    list_data_files,
    make_message,
    collect_dicts,
    make_status,
    table,
    collect_sorted_tuples,
    write_tables,
)

SECONDS_PER_DAY = 86400


def test_validation_splits_valid_and_invalid_messages_without_modifying_them(
    spark, tmp_path
):
    messages_by_verdict = {
        "ok": make_message(1, 0, "", [None, "sun"]),
        "missing_time": make_message(2, 0, None, None, ""),
        "bad_time": make_message(3, 0, None, None, " 2024-03-31T10:30:00Z"),
        "missing_text": make_message(4, 0, None, None),
        "no_hashtags": make_message(5, 0, ":)", [None]),
    }
    messages = table(spark, "messages", [*messages_by_verdict.values()] * 2)
    _, counts = validate_messages(messages, str(tmp_path / "out"))
    assert counts == dict.fromkeys(messages_by_verdict, 2)

    quarantined_rows = collect_dicts(
        spark.read.parquet(str(tmp_path / "out/table=quarantine"))
    )
    assert {
        row["verdict"] for row in quarantined_rows
    } == messages_by_verdict.keys() - {"ok"}
    assert all(
        messages_by_verdict[row["verdict"]].items() <= row.items()
        for row in quarantined_rows
    )
    assert spark.read.parquet(str(tmp_path / "out/table=accepted")).count() == 2


def test_quarantine_replay_ranks_messages_with_repairable_timestamps(spark, tmp_path):
    messages = [
        make_message(1, 0, ":)", ["sun"]),
        make_message(2, 0, ":)", ["sun", None], "2024-03-31 10:59:59"),
        make_message(3, 0, ":):)", ["sea"], "2024-03-31T15:30:00+05:30"),
        make_message(4, 0, ":):):)", ["lost"], "2024-02-30T10:00:00Z"),
        make_message(5, 0, None, None, "Sun Mar 31 10:00:00 +0000 2024"),
        make_message(6, 0, ":)", ["undated"], None),
    ]
    ranking = collect_sorted_tuples(
        quarantine_replay(spark, write_tables(tmp_path, messages=messages * 2))
    )
    assert ranking == [
        ("2024-03-31 10:00:00", 1, "sea", 2, True),
        ("2024-03-31 10:00:00", 2, "sun", 1, False),
        ("2024-03-31 10:00:00", 3, None, 1, True),
    ]


def test_feed_ingestion_is_idempotent(spark, tmp_path):
    # All payloads, including the malformed one, are synthetic test data.
    payloads = [
        json.dumps({"id": 7, "created_at": "Sun Mar 31 10:00:00 +0000 2024"}),
        json.dumps({"delete": {"status": {"id": 7}}}),
        json.dumps({"limit": {"track": 5}}),
        "",
        '{"id":',
    ]
    lines = [
        make_feed_line(line_id, 0, payload)
        for line_id, payload in enumerate(payloads * 2)
    ]
    ingest_lines(table(spark, "feed_lines", lines[:7]), str(tmp_path))
    counts = ingest_lines(table(spark, "feed_lines", lines), str(tmp_path))
    assert counts == dict.fromkeys(
        ("status", "delete", "limit", "blank", "rejected"), 2
    )
    assert [
        row[0] for row in collect_sorted_tuples(read_all_ingested(spark, str(tmp_path)))
    ] == list(range(10))
    quarantine_df = read_ingested(spark, str(tmp_path), "rejected").select(
        "line_id", "payload"
    )
    assert collect_sorted_tuples(quarantine_df) == [(4, '{"id":'), (9, '{"id":')]


def test_archive_merge_is_idempotent_and_order_independent(spark, tmp_path):
    deliveries = [
        *(
            make_status(1, 0, "first"),
            make_status(1, 0, "first"),
            make_status(1, SECONDS_PER_DAY, None),
        ),
        *(
            make_status(2, 0, "withdrawn later"),
            make_status(3, SECONDS_PER_DAY, "withdrawn before"),
        ),
    ]
    statuses = table(spark, "statuses", deliveries)
    deletions = table(
        spark,
        "deletions",
        [make_deletion(2, SECONDS_PER_DAY), make_deletion(3, 0), make_deletion(4, 0)],
    )
    archive = StatusArchive(spark, str(tmp_path))
    for day in (
        date(2024, 4, 1),
        date(2024, 3, 31),
        date(2024, 4, 1),
        date(2024, 5, 1),
    ):
        archive.merge_day(day, statuses, deletions)
    assert collect_sorted_tuples(archive.read()) == [
        (
            1,
            timestamp_at(0),
            timestamp_at(SECONDS_PER_DAY),
            2,
            timestamp_at(SECONDS_PER_DAY),
            1,
            None,
            None,
        )
    ]


def test_archive_merge_does_not_rewrite_unaffected_days(spark, tmp_path):
    statuses = table(
        spark,
        "statuses",
        [make_status(1, 0, "old"), make_status(2, SECONDS_PER_DAY, "new")],
    )
    archive = StatusArchive(spark, str(tmp_path))
    archive.merge_day(date(2024, 3, 31), statuses, table(spark, "deletions", []))
    initial_files = set(archive.read().inputFiles())
    archive.merge_day(date(2024, 4, 1), statuses, table(spark, "deletions", []))
    assert initial_files < set(archive.read().inputFiles())


def test_restatement_reranks_hashtags_and_is_idempotent(spark, tmp_path):
    first_day_rows = [
        make_status(1, 0, ":):)", ["gone"]),
        make_status(2, 0, ":)", ["next"]),
    ]
    eligible_statuses = select_leaderboard_statuses(
        table(
            spark,
            "statuses",
            [*first_day_rows, make_status(3, SECONDS_PER_DAY, ":)", ["x"])],
        )
    )
    deletions = table(
        spark,
        "deletions",
        [make_deletion(1, 5), make_deletion(3, 5), make_deletion(9, 5)],
    )
    leaderboard_table = get_leaderboard_table(spark, str(tmp_path))
    leaderboard_table.replace(build_hourly_leaderboards(eligible_statuses, top_n=1))

    assert collect_sorted_tuples(
        restate_leaderboards(leaderboard_table, eligible_statuses, deletions, top_n=1)
    ) == [
        (timestamp_at(0), 1, "gone", 2, "next", 1),
        (timestamp_at(SECONDS_PER_DAY), 1, "x", 1, None, None),
    ]
    assert (
        collect_sorted_tuples(
            restate_leaderboards(
                leaderboard_table, eligible_statuses, deletions, top_n=1
            )
        )
        == []
    )
    assert collect_sorted_tuples(leaderboard_table.read()) == [
        (timestamp_at(0), 1, "next", 1)
    ]


def test_routing_partitions_matching_statuses_by_job_id(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        statuses=[make_status(1, 0, "sunrise"), make_status(2, 0, "rise")],
        track_terms=[{"job_id": 1, "term": "sun"}, {"job_id": 2, "term": "rise"}],
    )
    tracked_term_routing(spark, data_dir, str(tmp_path / "out"))
    for job_id, expected_texts in {
        1: [("sunrise",)],
        2: [("rise",), ("sunrise",)],
    }.items():
        routed_df = spark.read.parquet(str(tmp_path / f"out/statuses/job_id={job_id}"))
        assert collect_sorted_tuples(routed_df.select("text")) == expected_texts


def test_rejected_jobs_are_reported_without_blocking_valid_jobs(spark, tmp_path):
    options = (
        {},
        {"top_n": "ten"},
        {"window_seconds": "25"},
        {"watermark_seconds": "-1"},
    )
    data_dir = write_tables(
        tmp_path,
        statuses=[make_status(1, 0, "#sun 😀", ["sun"])],
        job_settings=[
            {"job_id": job_id, "job_kind": "window", **overrides}
            for job_id, overrides in enumerate(options)
        ],
        track_terms=[{"job_id": job_id, "term": "#"} for job_id in range(4)],
    )
    configured_window_jobs(spark, data_dir, str(tmp_path / "out"))
    rejected_df = spark.read.parquet(str(tmp_path / "out/refused")).drop("reason")
    assert collect_sorted_tuples(rejected_df) == [
        (1, "top_n", "ten"),
        (2, "window_seconds", "25"),
        (3, "watermark_seconds", "-1"),
    ]
    assert {file.parent.name for file in list_data_files(tmp_path / "out/results")} == {
        "job_id=0"
    }
