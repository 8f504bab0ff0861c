from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from grinboard.llm.metric_join import join_regions
from grinboard.llm.near_duplicates import drop_near_duplicates, jaccard_components
from grinboard.llm.shingles import JaccardSimilarity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    create_documents_df,
    with_conflicting_columns,
    split_words,
)


def shingles(text, shingle_size):
    words = split_words(text)
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def exact_similar_pairs(texts, similarity):
    shingle_sets = [shingles(text, similarity.words) for text in texts]
    threshold_percent = round(100 * similarity.threshold)
    return [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    ]


def reference_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b in edges:
        min_label, max_label = sorted((labels[a], labels[b]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def generate_near_duplicate_chains(generator, num_chains, chain_length):
    """Generate chains of successively edited texts so that some pairs fall just below the threshold."""
    texts = []
    for _ in range(num_chains):
        texts.append(generator.text(100))
        for _ in range(chain_length - 1):
            texts.append(generator.edited(texts[-1], generator.random.randint(0, 3)))
    generator.random.shuffle(texts)
    return texts


@pytest.mark.parametrize("similarity", [JaccardSimilarity(3, 0.9), JaccardSimilarity()])
def test_components_match_brute_force(spark, similarity):
    generator = TextGenerator(7)
    shared_prefix = generator.text(80)
    frequent_text = generator.text(300)
    long_text = generator.text(40_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *generate_near_duplicate_chains(generator, 12, 8),
        *(f"{shared_prefix} {generator.text(size)}" for size in range(40)),
        *(generator.edited(frequent_text, i % 3) for i in range(80)),
        *(
            long_text,
            generator.edited(long_text, 50),
            "Two words",
            "two  WORDS",
            "a a a a a a",
            "a a a a a a a",
        ),
    ]
    corpus_df = with_conflicting_columns(
        create_documents_df(spark, texts), "block", "region", "component_id"
    )
    rows = collect_sorted_by_id(
        jaccard_components(corpus_df, similarity, block_bytes=60_000, task_documents=30)
    )
    assert [row.n_shingles for row in rows] == [
        len(shingles(text, similarity.words)) for text in texts
    ]
    assert [row.component_id for row in rows] == reference_components(
        len(texts), exact_similar_pairs(texts, similarity)
    )


@pytest.mark.parametrize(
    "count, members, task_documents",
    [(6, 50, 1000), (6, 50, 70), (100, 2, 60)],
    ids=["split within a task", "split by Spark", "equally far apart"],
)
def test_metric_join_preserves_connected_components(
    spark, count, members, task_documents
):
    texts = generate_near_duplicate_chains(TextGenerator(8), count, members)
    similarity = JaccardSimilarity(3, 0.9)
    region_df = create_documents_df(spark, texts).select(
        lit(0).cast("long").alias("region"), "doc_id", col("text").cast("binary")
    )
    edges = join_regions(
        region_df.withColumn("novelty", lit(0.0)), similarity, task_documents
    ).collect()
    assert reference_components(len(texts), edges) == reference_components(
        len(texts), exact_similar_pairs(texts, similarity)
    )


def test_groups_near_duplicates_connected_only_via_original_or_in_pairs(spark):
    generator = TextGenerator(18)
    similarity = JaccardSimilarity(3, 0.9)
    original = generator.text(130)
    variants = [generator.edited(original, 2 + i % 3) for i in range(150)]
    texts = [
        *variants,
        original,
        *(generator.edited(text, 1) for text in variants[:30]),
    ]
    rows = collect_sorted_by_id(
        jaccard_components(
            create_documents_df(spark, texts), similarity, task_documents=40
        )
    )
    expected = reference_components(len(texts), exact_similar_pairs(texts, similarity))
    assert [row.component_id for row in rows] == expected


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(40)]
    texts = [
        " ".join(part) for part in (words[:10], words[:9], words[20:29], words[20:28])
    ]
    rows = collect_sorted_by_id(
        jaccard_components(create_documents_df(spark, texts), JaccardSimilarity(1, 0.9))
    )
    assert [row.component_id for row in rows] == [0, 0, 2, 3]


def test_keeps_one_document_per_group(spark):
    generator = TextGenerator(9)
    first = generator.text(200)
    second = generator.text(200)
    texts = [first, generator.edited(first, 1), second, second, second, None, None]
    corpus_df = create_documents_df(spark, texts, doc_id=[5, 3, 7, 7, None, 8, 9])
    corpus_df = with_conflicting_columns(corpus_df, "original", "component_id")
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated_df)] == [
        3,
        7,
        8,
        9,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(create_documents_df(spark, [])).collect() == []
