"""Test the quality, toxicity and language classifiers on held-out texts and edge cases."""

import re
from collections import Counter

import pytest

from grinboard.llm.language_id import identify_languages, train_language_filters
from grinboard.llm.quality import filter_quality, evaluate_quality, train_quality_model
from grinboard.llm.sampling import sample_by_column
from grinboard.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    create_documents_df,
    create_df,
    with_conflicting_columns,
    split_words,
)

# Synthetic test data: placeholder insults and the syllables of three languages.
INSULTS = ["zurfle", "blix"] * 100 + [
    f"grobnak{suffix}" for suffix in TextGenerator(0).words(200)
]
LANGUAGES = {
    "aa": "ka lo mi ne su ra ti ve",
    "bb": "sch ung ei ber ne keit ö ra",
    "cc": "да не ко ли ст ра",
}


def create_labels_df(spark, label_column, values):
    return create_df(
        spark,
        "labels",
        [{"doc_id": i, label_column: value} for i, value in enumerate(values)],
    )


def reference_text_metrics(text):
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_sampling_respects_size_limit_and_deduplicates(spark):
    generator = TextGenerator(12)
    texts = [generator.text(20) for _ in range(300)] + ["copy"] * 300 + ["unlabelled"]
    corpus = create_documents_df(
        spark, texts, lang=["many"] * 300 + ["one"] * 300 + [None]
    )
    rows = sample_by_column(corpus, "lang", 5000).collect()
    downsampled = [row for row in rows if row.label == "many"]
    assert 2500 < sum(len(row.text) for row in downsampled) <= 5000
    assert sum(row.weight for row in downsampled) == pytest.approx(300)
    assert [(row.text, row.weight) for row in rows if row.label != "many"] == [
        ("copy", 1)
    ]


def test_quality_metrics_match_reference(spark):
    unique_words = [f"w{i}" for i in range(70)]
    repeated_phrase = " ".join(f"r{i}" for i in range(15))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(" ".join(unique_words[:count]) for count in (19, 20, 20)),
        *(
            " ".join([repeated_phrase, *unique_words[:count], repeated_phrase])
            for count in (69, 70)
        ),
        "a\n\n \n \na\na \nA\n<#*$%&|>!\r\n<#*$%&|>!",
        "x " * 8,
        "x " * 9,
        TextGenerator(13, "a b").text(100_000),
    ]
    corpus = with_conflicting_columns(
        create_documents_df(spark, texts), "n_words", "kept"
    )
    untrained_model = train_quality_model(
        corpus, create_labels_df(spark, "quality", [])
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    for row in evaluate_quality(corpus, untrained_model).collect():
        assert tuple(row[name] for name in metric_columns) == reference_text_metrics(
            row.text
        )
        assert (row.quality_score, row.kept) == (0.5, not row.base_failed)
    assert (
        evaluate_quality(create_documents_df(spark, []), untrained_model).collect()
        == []
    )


def test_quality_classifier_rejects_unseen_low_quality_texts(spark):
    generator = TextGenerator(14)
    separators = [" ", " ", " ", " | ", "!! "]
    texts = [separators[i % 5].join(generator.words(25 + i % 90)) for i in range(400)]
    quality_labels = [int(i % 5 < 3) for i in range(400)]
    corpus = with_conflicting_columns(
        create_documents_df(spark, texts), "kept", "original", "label", "digest"
    )
    model = train_quality_model(
        corpus, create_labels_df(spark, "quality", [*quality_labels[:199], None])
    )
    filtered_df = filter_quality(corpus, model)
    assert filtered_df.columns == corpus.columns
    assert [row.doc_id for row in collect_sorted_by_id(filtered_df)] == [
        i for i in range(400) if quality_labels[i]
    ]


def test_detects_toxic_words_unseen_variants_and_bigrams(spark):
    generator = TextGenerator(15)

    def generate_text(doc_id):
        base_text = generator.edited(
            generator.text(60 + doc_id % 100), 4, ["tree", "hugger"]
        )
        base_text = base_text.replace("tree hugger", "hugger tree")
        toxic_terms = {0: INSULTS, 1: ["tree hugger"]}.get(doc_id % 8)
        return generator.edited(base_text, 4, toxic_terms) if toxic_terms else base_text

    toxic_labels = [int(doc_id % 8 < 2) for doc_id in range(800)]
    extra_texts = [
        generator.edited(generator.text(80), 4, ["GROBNAKERY!"]),
        generator.text(100_000),
        *EDGE_CASE_TEXTS,
    ]
    corpus = with_conflicting_columns(
        create_documents_df(spark, [*map(generate_text, range(800)), *extra_texts]),
        "score",
        "fold",
    )
    model = train_toxicity_model(
        corpus, create_labels_df(spark, "toxic", [*toxic_labels[:500], None])
    )
    rows = collect_sorted_by_id(score_toxicity(corpus, model))
    assert all(0 <= row.score <= 1 and row.fold == "mine" for row in rows)
    assert (
        sum(
            row.predicted != label for row, label in zip(rows[500:], toxic_labels[500:])
        )
        <= 3
    )
    assert [row.predicted for row in rows[800:]] == [1] + [0] * (len(extra_texts) - 1)


@pytest.mark.parametrize(
    "known, score", [([], 1 / 2), ([0, 0], 1 / 4), ([1, 1], 3 / 4)]
)
def test_toxicity_score_is_constant_when_a_class_is_missing(spark, known, score):
    corpus = create_documents_df(
        spark, ["a b", None, "c", "c"], doc_id=[0, 1, None, None]
    )
    model = train_toxicity_model(corpus, create_labels_df(spark, "toxic", known))
    assert [
        row.score for row in score_toxicity(corpus, model).collect()
    ] == pytest.approx([score] * 4)
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "slot_bits", [20, 12], ids=["roomy filters", "crowded filters"]
)
def test_language_id_is_robust_to_label_noise(spark, slot_bits):
    generators = {
        lang: TextGenerator(16, syllables) for lang, syllables in LANGUAGES.items()
    }
    generators |= {
        f"x{i}": TextGenerator(i, f"q{chr(98 + i)} {chr(98 + i)}z{chr(98 + i)}")
        for i in range(7)
    }
    true_labels = list(generators) * 40
    texts = [generators[lang].text(15 + i % 50) for i, lang in enumerate(true_labels)]
    noisy_labels = [
        "aa" if i % 37 == 0 else lang for i, lang in enumerate(true_labels[:250])
    ]
    train_df = create_documents_df(spark, texts, lang=noisy_labels + [None] * 150)
    filters = train_language_filters(train_df, slot_bits=slot_bits)

    extra_texts = [generators["cc"].text(100_000), None, "", "42 ... 😀  ", "ყ"]
    corpus = with_conflicting_columns(
        create_documents_df(spark, texts[250:] + extra_texts), "score", "label"
    )
    rows = collect_sorted_by_id(identify_languages(corpus, filters))
    assert [row.lang_pred for row in rows[:-1]] == true_labels[250:] + [
        "cc",
        "und",
        "und",
        "und",
    ]
    assert rows[-1].lang_pred in generators
    assert all(0 <= row.score <= 1 for row in rows)


def test_language_id_handles_ties_and_empty_tables(spark):
    corpus = create_documents_df(
        spark, ["same text"] * 3, doc_id=[1, 1, None], lang=["zz", "zz", "aa"]
    )
    filters = train_language_filters(corpus)
    assert [row.lang_pred for row in identify_languages(corpus, filters).collect()] == [
        "zz"
    ] * 3
    assert identify_languages(create_documents_df(spark, []), filters).collect() == []
    untrained_filters = train_language_filters(create_documents_df(spark, []))
    assert identify_languages(corpus, untrained_filters).first()[-2:] == ("und", 0)
