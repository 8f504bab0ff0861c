import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from grinboard.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    uses_python_udf,
    with_conflicting_columns,
)


def assert_shards_balanced_and_contiguous(rows, num_shards):
    shard_sizes = [
        sum(row.shard == shard for row in rows) for shard in range(num_shards)
    ]
    assert max(shard_sizes) - min(shard_sizes) <= 1
    expected_positions = [
        (shard, slot) for shard, size in enumerate(shard_sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_positions


def test_fisher_yates_matches_in_place_shuffle(spark):
    randint = random.Random(0).randint
    cases = [
        [randint(0, i) for i in range(count)] for count in [*range(12)] * 9 + [3000]
    ]
    cases += [[0] * 33, list(range(33)), [0, *range(32)]]
    draws_df = spark.createDataFrame([(draws,) for draws in cases], "draws array<int>")
    for draws, permutation in draws_df.select(
        "draws", fisher_yates(col("draws"))
    ).collect():
        expected = list(range(len(draws)))
        for i, j in reversed(list(enumerate(draws))):
            expected[i], expected[j] = expected[j], expected[i]
        assert permutation == expected


def test_order_is_random_but_depends_only_on_rows_and_seed(spark, many_partitions):
    corpus_df = create_documents_df(spark, ["same text"] * 2000)
    sharded_df = shuffle_into_shards(corpus_df, 7, bucket_bytes=20_000)
    assert not uses_python_udf(sharded_df)
    rows = collect_sorted_by_id(sharded_df)
    assert_shards_balanced_and_contiguous(rows, 7)
    for assignments in ([row.shard for row in rows], [row.slot for row in rows]):
        assert abs(np.corrcoef(range(2000), assignments)[0, 1]) < 0.08
    assert (
        collect_sorted_by_id(
            shuffle_into_shards(corpus_df.repartition(5), 7, bucket_bytes=20_000)
        )
        == rows
    )
    assert (
        collect_sorted_by_id(
            shuffle_into_shards(corpus_df, 7, seed=1, bucket_bytes=20_000)
        )
        != rows
    )


def test_edge_case_and_duplicate_rows_round_trip_through_parquet(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 300_000,
        *["hot"] * 9000,
        "same id",
        "no id",
        "no id",
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 20, *[21] * 9001, None, None]
    corpus_df = with_conflicting_columns(
        create_documents_df(spark, texts, doc_id=ids),
        "record",
        "bucket",
        "offset",
        "slot",
    )
    sharded_df = shuffle_into_shards(corpus_df, 4, bucket_bytes=100_000)
    rows = write_shards(sharded_df, str(tmp_path / "shards")).collect()
    assert_shards_balanced_and_contiguous(rows, 4)
    passthrough_columns = [name for name in corpus_df.columns if name != "slot"]
    assert Counter(
        tuple(row[name] for name in passthrough_columns) for row in rows
    ) == Counter(corpus_df.drop("slot").collect())
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)


@pytest.mark.parametrize("count", [0, 1, 5])
def test_handles_fewer_rows_than_shards(spark, count):
    rows = shuffle_into_shards(
        create_documents_df(spark, ["text"] * count), 24
    ).collect()
    assert len(rows) == count
    assert_shards_balanced_and_contiguous(rows, 24)
