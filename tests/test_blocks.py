"""Tests that sets packed into blocks match the same values as a regular join."""

import pyarrow as pa

from grinboard.operators import blocks
from grinboard.workspace import settings
from tests.support import make_dataframe, collect_sorted_tuples


def test_each_row_joins_each_key_once_for_any_block_size(spark, monkeypatch):
    def sum_row_values(block):
        return pa.table(
            {"id": block.ids, "sum": block.row_sums(block.values["value"].to_numpy())}
        )

    key_lists = [
        ["a", "b", "a"],
        None,
        [],
        [None, "ü"],
        ["unknown"],
        ["", "unknown", "b"],
    ] * 4
    keys_df = make_dataframe(spark, "id long, keys array<string>", enumerate(key_lists))
    value_by_key = {"a": 1, "b": 2, "ü": 4, "": 8, None: 16}
    values_df = make_dataframe(spark, "key string, value long", value_by_key.items())
    single_row_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for block_entries, block_count in ((1, 24), (1000, 1)):
        monkeypatch.setattr(blocks, "BLOCK_ENTRIES", block_entries)
        with settings(spark, single_row_batch_conf):
            packed_sets = blocks.pack_sets(keys_df.coalesce(1), "id", "keys", "key")
            sums = collect_sorted_tuples(
                packed_sets.apply(values_df, sum_row_values, "id long, sum long")
            )
        assert packed_sets.blocks.count() == block_count
        assert sums == list(enumerate([3, 0, 0, 4, 0, 10] * 4))
