"""Tests for the CLI, run in the shared test Spark session."""

import json

import pytest

from grinboard.catalog import REPORTS
from grinboard.cli import main
from tests.support import (
    make_feed_line,
    make_message,
    read_lines,
    make_status,
    collect_sorted_tuples,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str) -> None:
    main(command.split())


def test_list_prints_all_reports(capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines if line.startswith(" ")] == list(REPORTS)


def test_report_is_written_with_given_parameters(tmp_path):
    write_tables(
        tmp_path,
        messages=[make_message(1, 0, ":)", ["a", "b"], "2020-01-01T00:00:00Z")],
    )
    run(
        f"report happiest_by_hour --data {tmp_path} --clock 2020-01-01T00:30+00:00 --top-n 1 "
        f"--output {tmp_path}/out --format csv"
    )
    assert read_lines(tmp_path / "out") == [
        "hour_ts,place,hashtag,count_smiles",
        "2020-01-01 00:00:00,1,a,1",
    ]


def test_hourly_job_runs_from_raw_feed_to_compacted_table(spark, tmp_path):
    payload = {
        "id": 1,
        "created_at": "Sun Mar 31 10:00:00 +0000 2024",
        "text": "#sun :)",
        "entities": {"hashtags": [{"text": "sun"}]},
    }
    write_tables(tmp_path, feed_lines=[make_feed_line(1, 5, json.dumps(payload))])
    job_dir = tmp_path / "job"
    run(f"tick --folder {job_dir} --to 2024-03-31T10:00:10+00:00")
    run(
        f"hourly --input {tmp_path}/feed_lines.parquet --raw-feed --folder {job_dir} --catch-up"
    )
    run(f"compact --log {job_dir}/lines --output {tmp_path}/out")
    compacted_df = spark.read.parquet(f"{tmp_path}/out")
    assert collect_sorted_tuples(compacted_df) == [
        ("2024-03-31 10:00:00", 1, "sun", 1, 1)
    ]


def test_sliding_job_applies_cli_options(tmp_path):
    write_tables(tmp_path, statuses=[make_status(1, 0, "#a #b 😀", ["a", "b"])])
    run(f"tick --folder {tmp_path}/job --close")
    run(
        f"sliding --input {tmp_path}/statuses.parquet --folder {tmp_path}/job --catch-up "
        "--top-n 1 --trigger-seconds 150 --window-seconds 300"
    )
    assert read_lines(tmp_path / "job/lines")[1::2] == ["2024-03-31 10, a, 1"] * 2


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("hourly --input absent --folder absent --top-n 0", "top_n must be"),
        ("hourly --input absent --folder absent --top-n ten", "invalid int"),
        (
            "sliding --input absent --folder absent --window-seconds 25",
            "multiple of the slide",
        ),
        ("report rank_movers --data absent --day 2024-03-31", "takes no --day"),
    ],
)
def test_rejects_invalid_options_before_reading_input(capsys, command, complaint):
    with pytest.raises(SystemExit):
        run(command)
    assert complaint in capsys.readouterr().err
