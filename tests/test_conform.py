"""Tests for conforming DataFrames to declared schemas."""

import pytest

from grinboard.operators.conform import conform_to_schema, conform_descending
from grinboard.schemas import HOUR_COUNT_RECORD_SCHEMA
from tests.support import timestamp_at, make_dataframe, collect_sorted_tuples


@pytest.fixture
def counts(spark):
    schema = "count_smiles int, extra string, hashtag string, hour_ts timestamp"
    return make_dataframe(spark, schema, [(3, "unwanted", "sun", timestamp_at(0))])


def test_resolves_columns_by_name_and_widens_types(counts):
    conformed_df = conform_to_schema(counts, HOUR_COUNT_RECORD_SCHEMA)
    assert conformed_df.schema == HOUR_COUNT_RECORD_SCHEMA
    assert collect_sorted_tuples(conformed_df) == [("2024-03-31 10:00:00", "sun", 3)]


def test_sorts_columns_in_descending_order(counts):
    columns = conform_descending(counts, HOUR_COUNT_RECORD_SCHEMA).columns
    assert columns == ["hour_ts", "hashtag", "count_smiles"]


def test_rejects_missing_column(counts):
    with pytest.raises(ValueError, match="lacks the columns hashtag"):
        conform_to_schema(counts.drop("hashtag"), HOUR_COUNT_RECORD_SCHEMA)


def test_rejects_narrowing_cast(counts):
    with pytest.raises(ValueError, match="count_smiles is double"):
        conform_to_schema(
            counts.withColumn("count_smiles", counts.count_smiles / 2),
            HOUR_COUNT_RECORD_SCHEMA,
        )
