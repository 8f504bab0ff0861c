from collections import Counter

import pytest

from grinboard.llm import mixing
from grinboard.llm.mixing import (
    round_robin_weights,
    mix_sources,
    named_weights,
    plan_mix,
    compute_source_rates,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    uses_python_udf,
    with_conflicting_columns,
)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    word_counts = {"B": 10, "a": 100, "é": 690, "😀": 0, None: 200}
    corpus_df = create_documents_df(
        spark,
        ["w " * count for count in word_counts.values()],
        source=list(word_counts),
    )
    rates_df = compute_source_rates(corpus_df, round_robin_weights([5, 2, 1]))
    targets = {row.source: row.target for row in rates_df.collect()}
    assert targets == pytest.approx(
        {"B": 30, "a": 300, "é": 670 / 3, "😀": 0, None: 1340 / 3}
    )


@pytest.mark.parametrize("broadcast_sources", [100, 0])
def test_each_source_is_within_tolerance_of_target(
    spark, monkeypatch, broadcast_sources
):
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", broadcast_sources)
    sources = ["hot"] * 12_000 + ["rare"] * 4_000 + [None] * 100 + ["unwanted"] * 50
    corpus_df = create_documents_df(spark, ["two words"] * len(sources), source=sources)
    rates_df = compute_source_rates(
        corpus_df, named_weights({"hot": 1, "rare": 2, None: 1})
    )
    plan_df = plan_mix(corpus_df, rates_df)
    assert not uses_python_udf(plan_df)
    rows = collect_sorted_by_id(plan_df)
    for source, expected_copies in {
        "hot": {0, 1},
        "rare": {2, 3},
        None: {3},
        "unwanted": {0},
    }.items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.copies for row in source_rows} == expected_copies
        assert 2 * sum(row.copies for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.04
        )
    assert collect_sorted_by_id(plan_mix(corpus_df.repartition(5), rates_df)) == rows
    assert collect_sorted_by_id(plan_mix(corpus_df, rates_df, seed=1)) != rows


def test_preserves_edge_case_rows_and_extra_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000, "twice", "twice", "no id"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 20, 21, 21, None]
    corpus_df = with_conflicting_columns(
        create_documents_df(spark, texts, doc_id=ids), "copies", "original", "weight"
    )
    mixed_df = mix_sources(corpus_df, round_robin_weights([1]), budget=2)
    assert mixed_df.columns == corpus_df.columns
    assert Counter(mixed_df.collect()) == Counter(corpus_df.collect() * 2)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_returns_empty_mix(spark, texts):
    assert mix_sources(
        create_documents_df(spark, texts), round_robin_weights([1])
    ).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        named_weights({"web": -1})
