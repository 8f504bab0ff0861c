"""End-to-end tests for the reports and the corpus pipeline."""

import hashlib
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from grinboard.llm import queries
from grinboard.llm.statements import BENCHMARK_LEAKS_SQL, NEAR_DUPLICATE_GROUPS_SQL
from grinboard.llm.tables import read_documents, read_labels
from grinboard.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    run_duckdb_query,
    with_conflicting_columns,
    split_words,
    write_corpus,
)


@pytest.mark.parametrize(
    "report, statement",
    [
        (queries.benchmark_leaks, BENCHMARK_LEAKS_SQL),
        (queries.near_duplicate_groups, NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["leaks", "near duplicates"],
)
def test_report_matches_reference_sql(spark, small_tables, report, statement):
    assert collect_sorted_by_id(report(spark, small_tables)) == run_duckdb_query(
        statement, small_tables
    )


@pytest.mark.parametrize(
    "report", [queries.shuffled_shards, queries.repeated_substrings]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, small_tables, request, report
):
    baseline_rows = collect_sorted_by_id(report(spark, small_tables))
    request.getfixturevalue("many_partitions")
    request.getfixturevalue("lost_shuffles")
    assert collect_sorted_by_id(report(spark, small_tables)) == baseline_rows


def test_report_counts_and_checksums_for_edge_case_documents(spark, tmp_path):
    rows = [
        dict(doc_id=doc_id, text=text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    data_dir = write_corpus(tmp_path, documents=rows)
    encoded_texts = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    word_counts = [len(split_words(text)) for text in EDGE_CASE_TEXTS]

    mix_rows = collect_sorted_by_id(queries.source_mix(spark, data_dir))
    assert [row[1:5] for row in mix_rows] == [
        (count, sum(word_counts), sum(word_counts), count) for count in word_counts
    ]
    shard_rows = collect_sorted_by_id(queries.shuffled_shards(spark, data_dir))
    assert [row[1:3] for row in shard_rows] == [
        (len(text) + 8, zlib.crc32(text)) for text in encoded_texts
    ]
    digests = [
        row.kept_sha256
        for row in collect_sorted_by_id(queries.repeated_substrings(spark, data_dir))
    ]
    assert digests == [hashlib.sha256(text).hexdigest() for text in encoded_texts]
    held_out_flags = [
        zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in range(len(rows))
    ]
    train_tokens = sum(
        count + 1
        for count, is_held_out in zip(word_counts, held_out_flags)
        if not is_held_out
    )
    score_rows = collect_sorted_by_id(queries.language_model_scores(spark, data_dir))
    assert [(row.held_out, row.train_tokens) for row in score_rows] == [
        (is_held_out, train_tokens) for is_held_out in held_out_flags
    ]


def test_classifiers_are_accurate_on_held_out_documents(spark, medium_tables):
    ground_truth_df = read_documents(spark, medium_tables).join(
        read_labels(spark, medium_tables), "doc_id"
    )

    def compute_accuracy(report, filter_expr, is_correct_expr):
        predictions_df = (
            report(spark, medium_tables)
            .join(ground_truth_df, "doc_id")
            .filter(filter_expr)
        )
        return predictions_df.selectExpr(f"avg(int({is_correct_expr}))").first()[0]

    assert (
        compute_accuracy(queries.predicted_languages, "held_out", "lang_pred = lang")
        > 0.98
    )
    assert (
        compute_accuracy(queries.toxicity_scores, "held_out", "predicted = toxic")
        > 0.93
    )
    assert (
        compute_accuracy(
            queries.quality_verdicts, "NOT base_failed", "kept = (quality = 1)"
        )
        > 0.98
    )


def test_each_pipeline_stage_takes_effect_and_preserves_clean_documents(
    spark, tmp_path
):
    generator = TextGenerator(17)
    benchmark_text = generator.text(30)
    clean_texts = [generator.text(150) for _ in range(59)] + [generator.text(30_000)]
    low_quality_texts = [
        " | ".join(generator.words(60)) for _ in range(20)
    ] + EDGE_CASE_TEXTS
    duplicate_texts = [clean_texts[0], generator.edited(clean_texts[1], 1)]
    clean_prefix = generator.text(100)
    texts = [
        *clean_texts,
        f"{clean_prefix}\n{benchmark_text}",
        benchmark_text,
        *duplicate_texts,
        *low_quality_texts,
    ]
    sources = ["a", "b", None]
    rows = [
        dict(doc_id=i, text=text, source=sources[i % 3]) for i, text in enumerate(texts)
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=rows + rows[5:6],
        labels=[
            dict(doc_id=i, quality=int(texts[i] not in low_quality_texts))
            for i in range(0, len(texts), 2)
        ],
        benchmark=[dict(item_id=0, text=benchmark_text)],
    )

    corpus_df, text_counts_by_stage = (
        with_conflicting_columns(
            read_documents(spark, data_dir), "kept", "copies", "n_hit"
        ),
        [],
    )
    input_columns = corpus_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert corpus_df.columns == input_columns
        corpus_df = materialize(stage(spark, corpus_df, data_dir))
        text_counts_by_stage.append(Counter(row.text for row in corpus_df.collect()))
    quality_filtered, deduplicated, decontaminated, mixed, sharded = (
        text_counts_by_stage
    )
    assert quality_filtered == Counter(texts[:64] + texts[5:6])
    assert deduplicated == Counter(texts[:62])
    assert decontaminated == Counter([*clean_texts, f"{clean_prefix}\n"])
    assert set(mixed) < set(decontaminated) and mixed[clean_texts[0]] == 3
    assert sharded == mixed and corpus_df.columns == [*input_columns, "shard", "slot"]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
