"""Helpers for building small test tables and comparing results."""

import math
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grinboard.schemas import TABLE_SCHEMAS

BASE_TIME = datetime(2024, 3, 31, 10, tzinfo=timezone.utc)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``BASE_TIME`` (2024-03-31 10:00 UTC)."""
    return BASE_TIME + timedelta(seconds=seconds)


def make_status(
    status_id, arrival_offset, text, hashtags=(), created=None, **overrides
) -> dict:
    """Build a status delivery row, in English by default. Times are seconds from ``BASE_TIME``."""
    hashtag_entities = (
        None if hashtags is None else [{"text": hashtag} for hashtag in hashtags]
    )
    return {
        "status_id": status_id,
        "arrived_at": timestamp_at(arrival_offset),
        "created_at": timestamp_at(arrival_offset if created is None else created),
        "author_id": status_id,
        "lang": "en",
        "text": text,
        "entities": {"hashtags": hashtag_entities},
        **overrides,
    }


def make_message(
    message_id, arrival_offset, text, hashtags, created_at="2024-03-31T10:30:00Z"
) -> dict:
    return {
        "message_id": message_id,
        "arrived_at": timestamp_at(arrival_offset),
        "text": text,
        "hashtags": hashtags,
        "created_at": created_at,
        "lang": "en",
    }


def make_feed_line(
    line_id, received_offset, payload, receiver_id=1, connection_id=1
) -> dict:
    return {
        "line_id": line_id,
        "receiver_id": receiver_id,
        "connection_id": connection_id,
        "received_at": timestamp_at(received_offset),
        "payload": payload,
    }


def make_deletion(status_id, noticed_offset) -> dict:
    return {
        "status_id": status_id,
        "author_id": 0,
        "noticed_at": timestamp_at(noticed_offset),
    }


def make_arrow_table(table_name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def table(spark, table_name: str, rows) -> DataFrame:
    """Create a DataFrame with the schema of input table ``table_name``. Omitted fields are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def make_dataframe(spark, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"name string, size int"``."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.fieldNames(), row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def append_table_file(folder: Path, table_name: str, rows) -> None:
    """Append ``rows`` to a table in ``folder`` as a new Parquet part file."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        append_table_file(folder, table_name, rows_by_table.get(table_name, ()))
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table's rows from ``data_dir`` without using Spark."""
    arrow_table = pq.read_table(Path(data_dir) / f"{table_name}.parquet")
    return arrow_table.cast(to_arrow_schema(TABLE_SCHEMAS[table_name])).to_pylist()


def deduplicate_statuses(deliveries: list[dict]) -> list[dict]:
    latest_first = sorted(deliveries, key=lambda row: row["arrived_at"], reverse=True)
    return list({row["status_id"]: row for row in latest_first}.values())


def hashtags_of(delivery: dict) -> set[str]:
    entities = (delivery["entities"] or {}).get("hashtags") or []
    return {entity["text"] for entity in entities if entity} - {None}


def smiles_of(delivery: dict) -> int:
    return (delivery["text"] or "").count(":)")


def list_data_files(folder: Path) -> list[Path]:
    """Recursively list the part files under ``folder``, sorted by path."""
    return sorted(folder.rglob("part-*"))


def read_lines(folder: Path) -> list[str]:
    return [
        line
        for file in list_data_files(folder)
        for line in file.read_text().splitlines()
    ]


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dictionaries with timezone-aware timestamps."""
    return _as_arrow(result).to_pylist()


def collect_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls last."""
    rows = [tuple(row.values()) for row in collect_dicts(result)]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run ``statement`` in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding error."""
    actual, expected = _strip_timezones(_as_arrow(result)), _strip_timezones(expected)
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        f.type.id for f in expected.schema
    ]
    actual_rows = _split_exact_and_float_values(actual)
    expected_rows = _split_exact_and_float_values(expected)
    assert Counter(key for key, _ in actual_rows) == Counter(
        key for key, _ in expected_rows
    )
    for (key, actual_floats), (_, expected_floats) in zip(actual_rows, expected_rows):
        within_tolerance = [
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-15)
            for a, b in zip(actual_floats, expected_floats)
        ]
        assert all(within_tolerance), (key, actual_floats, expected_floats)


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _strip_timezones(arrow_table: pa.Table) -> pa.Table:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in arrow_table.columns
    ]
    return pa.table(columns, names=arrow_table.column_names)


def _split_exact_and_float_values(
    arrow_table: pa.Table,
) -> list[tuple[str, list[float]]]:
    return sorted(
        (
            repr(
                [float if isinstance(value, float) else value for value in row.values()]
            ),
            [value for value in row.values() if isinstance(value, float)],
        )
        for row in arrow_table.to_pylist()
    )
