"""Tests for rerunning reports against a directory that contains previous output."""

import pytest
from pyspark.errors import AnalysisException

from grinboard.catalog import REPORTS
from grinboard.cli import main
from tests.support import (
    make_deletion,
    list_data_files,
    make_message,
    make_status,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def tables(tmp_path):
    return write_tables(
        tmp_path,
        statuses=[make_status(1, 0, "#a :) 😀", ["a"])],
        messages=[make_message(1, 0, ":)", ["a"], "2024-03-31 10:30:00")],
        deletions=[make_deletion(1, 5)],
        job_settings=[{"job_id": 1, "job_kind": "hourly"}],
        track_terms=[{"job_id": 1, "term": "#"}],
    )


@pytest.mark.parametrize(
    "name",
    [
        "message_validation",
        "status_records_export",
        "sorted_key_export",
        "approx_hashtag_reach",
        "tracked_term_routing",
        "configured_hourly_jobs",
    ],
)
def test_replacing_existing_output_requires_overwrite_mode(
    spark, tables, tmp_path, name
):
    report = REPORTS[name]
    output_dir = str(tmp_path / "out")
    initial_rows = collect_sorted_tuples(report(spark, tables, output_dir))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        report(spark, tables, output_dir)
    assert (
        collect_sorted_tuples(report(spark, tables, output_dir, save_mode="overwrite"))
        == initial_rows
        != []
    )


def test_cli_passes_save_mode_to_report(spark, tables, tmp_path):
    command = f"report status_records_export --data {tables} --folder {tmp_path}/out"
    main(command.split())
    main(f"{command} --save-mode append".split())
    assert len(list_data_files(tmp_path / "out")) == 2


def test_existing_quarantine_is_replayed(spark, tables, empty_tables, tmp_path):
    REPORTS["message_validation"](spark, tables, str(tmp_path / "out"))
    replayed_df = REPORTS["quarantine_replay"](
        spark, empty_tables, str(tmp_path / "out")
    )
    assert collect_sorted_tuples(replayed_df) == [
        ("2024-03-31 10:00:00", 1, "a", 1, True)
    ]


def test_deletion_restatement_is_idempotent(spark, tables, tmp_path):
    results = [
        REPORTS["deletion_restatement"](spark, tables, str(tmp_path / "out"))
        for _ in range(2)
    ]
    assert [df.count() for df in results] == [1, 0]
