"""Sink write guarantees hold under retries, and intermediate results use shared storage."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, concat, raise_error

from grinboard.schemas import LONG, STRING, STRINGS, TABLE_SCHEMAS, TIMESTAMP, record
from grinboard.sinks.batch_log import BatchLog
from grinboard.sinks.bookmark import Bookmark
from grinboard.sinks.files import read_csv, read_json, write_csv, write_json
from grinboard.sinks.result_lines import append_hour_counts, read_hour_counts
from grinboard.sinks.stored_table import ShardedTable
from grinboard.sources.tables import stream_files
from grinboard.streaming.home import JobHome
from grinboard.workspace import CHECKPOINT_DIR_KEY, get_shared_dir, materialize
from tests.support import (
    timestamp_at,
    make_dataframe,
    make_status,
    table,
    collect_sorted_tuples,
)

ROW_SCHEMA = record(day=LONG, text=STRING)
EDGE_CASE_TEXTS = (
    "",
    None,
    " a ",
    "a,b",
    '"',
    '""',
    "a\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "#",
    "😀",
)


def make_text_df(spark, *rows):
    return make_dataframe(spark, "day long, text string", rows)


def inject_failure(df):
    return df.withColumn("text", concat("text", raise_error("interrupted")))


def test_csv_round_trip(spark, tmp_path):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    write_csv(make_text_df(spark, *rows), str(tmp_path / "csv"))
    assert (
        collect_sorted_tuples(read_csv(spark, str(tmp_path / "csv"), ROW_SCHEMA))
        == rows
    )
    assert all(
        file.read_text().startswith("day,text\n") for file in tmp_path.glob("csv/*.csv")
    )


@pytest.mark.parametrize(
    ("save_mode", "days"), [("overwrite", [2]), ("append", [1, 2]), ("ignore", [1])]
)
def test_export_respects_save_mode_when_output_exists(spark, tmp_path, save_mode, days):
    path = str(tmp_path / "csv")
    write_csv(make_text_df(spark, (1, "first")), path)
    write_csv(make_text_df(spark, (2, "second")), path, save_mode)
    assert [
        day for day, _ in collect_sorted_tuples(read_csv(spark, path, ROW_SCHEMA))
    ] == days


def test_export_to_existing_path_requires_valid_save_mode(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_csv(make_text_df(spark), str(tmp_path))
    with pytest.raises(ValueError, match="save_mode"):
        write_csv(make_text_df(spark), str(tmp_path), "replace")


def test_json_round_trip(spark, tmp_path):
    schema = record(moment=TIMESTAMP, text=STRING, hashtags=STRINGS)
    hashtag_lists = ([], None, [None, ""]) * 5
    rows = [
        (timestamp_at(n / 1e6), *row)
        for n, row in enumerate(zip(EDGE_CASE_TEXTS, hashtag_lists))
    ]
    write_json(make_dataframe(spark, schema.toDDL(), rows), str(tmp_path / "json"))
    assert (
        collect_sorted_tuples(read_json(spark, str(tmp_path / "json"), schema)) == rows
    )


def test_result_lines_round_trip_with_delimiters_in_hashtags(spark, tmp_path):
    rows = [
        ("2024-03-31 10:00:00", hashtag, 2)
        for hashtag in ("", " a ", ", ", "a,", "a, 5")
    ]
    results = make_dataframe(
        spark, "hour_ts string, hashtag string, count_smiles long", rows
    )
    append_hour_counts(results, str(tmp_path))
    (tmp_path / "blank.txt").write_text("\n\n")
    assert collect_sorted_tuples(read_hour_counts(spark, str(tmp_path))) == rows


def test_batch_log_append_is_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), ROW_SCHEMA)
    assert collect_sorted_tuples(log.read()) == []
    log.append(make_text_df(spark, (1, "first")), batch_id=0)
    with pytest.raises(Exception, match="interrupted"):
        log.append(inject_failure(make_text_df(spark, (2, "lost"))), batch_id=1)
    log.append(make_text_df(spark, (2, "second")), batch_id=1)
    log.append(make_text_df(spark, (2, "repeat")), batch_id=1)
    assert collect_sorted_tuples(log.read()) == [(1, "first"), (2, "second")]


def test_truncated_bookmark_falls_back_to_previous_version(spark, tmp_path):
    bookmark = Bookmark(spark, str(tmp_path / "mark"))
    assert bookmark.load() == {}
    bookmark.save({"batch": 1})
    bookmark.save({"batch": 2})
    assert bookmark.load() == {"batch": 2}
    (tmp_path / "mark-1.json").write_text('{"version": 1, "val')
    assert bookmark.load() == {"batch": 1}


def test_update_rewrites_only_specified_shards(spark, tmp_path):
    sharded_table = ShardedTable(spark, str(tmp_path), ROW_SCHEMA, shard=col("day"))
    sharded_table.replace(make_text_df(spark, (1, "kept"), (2, "old"), (3, "emptied")))
    unaffected_files = sharded_table.read([1]).inputFiles()
    for text in ("newer", "newest"):
        sharded_table.replace(make_text_df(spark, (2, text)), shards=[2, 3], batch_id=7)
    assert collect_sorted_tuples(sharded_table.read()) == [(1, "kept"), (2, "newest")]
    assert sharded_table.read([1]).inputFiles() == unaffected_files
    assert sharded_table.has_batch(7) and not sharded_table.has_batch(8)


def test_failed_update_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    sharded_table = ShardedTable(spark, str(tmp_path), ROW_SCHEMA, shard=col("day"))
    sharded_table.replace(make_text_df(spark, (1, "old")))
    with pytest.raises(Exception, match="interrupted"):
        sharded_table.replace(inject_failure(make_text_df(spark, (1, "new"))))
    monkeypatch.setattr(Bookmark, "save", Mock(side_effect=OSError("interrupted")))
    with pytest.raises(OSError, match="interrupted"):
        sharded_table.replace(make_text_df(spark, (1, "new"), (2, "new")))
    assert collect_sorted_tuples(sharded_table.read()) == [(1, "old")]


def test_json_stream_reads_one_file_per_micro_batch(spark, tmp_path):
    rows = [make_status(i, i, "text", ["tag"]) for i in range(3)]
    for row in rows:
        write_json(
            table(spark, "statuses", [row]).coalesce(1), str(tmp_path / "in"), "append"
        )
    statuses = stream_files(
        spark, str(tmp_path / "in"), TABLE_SCHEMAS["statuses"], "json", 1
    )
    batches = []
    home = JobHome(spark, str(tmp_path / "job"), catch_up=True)
    query = home.start_batches(
        "all",
        statuses,
        lambda batch_df, _: batches.append(collect_sorted_tuples(batch_df)),
    )
    query.awaitTermination()
    assert batches == [
        collect_sorted_tuples(table(spark, "statuses", [row])) for row in rows
    ]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get(CHECKPOINT_DIR_KEY)).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(mock_spark)
