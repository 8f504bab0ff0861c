import math
from collections import Counter

import pytest

from grinboard.llm import language_model
from grinboard.llm.language_model import Smoothing, score_texts, train_language_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    create_documents_df,
    with_conflicting_columns,
    split_words,
)

END_TOKEN = None
SMOOTHING = Smoothing(prior_tokens=5)


def exact_scores(training_texts, texts, order):
    """Yield (token count, known token count, base score, score) per text, without filter approximation errors."""

    def iter_ngrams_by_token(text):
        tokens = [END_TOKEN, *split_words(text), END_TOKEN]
        for end in range(2, len(tokens) + 1):
            yield [
                tuple(tokens[end - size : end])
                for size in range(1, min(order, end) + 1)
            ]

    counts = Counter(
        ngram
        for text in training_texts
        for ngrams in iter_ngrams_by_token(text)
        for ngram in ngrams
    )
    smoothed_total = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )

    def get_quantized_count(ngram):
        return counts[ngram] and (3 * 2 ** (counts[ngram].bit_length() - 1) - 1) / 2

    for text in texts:
        n_tokens = n_known = base_score = score = 0
        for unigram, *higher_order_ngrams in iter_ngrams_by_token(text):
            probability = (get_quantized_count(unigram) + 1) / smoothed_total
            for ngram in higher_order_ngrams:
                probability = SMOOTHING.probability(
                    get_quantized_count(ngram),
                    get_quantized_count(ngram[:-1]),
                    probability,
                )
            n_tokens = n_tokens + 1
            n_known = n_known + (counts[unigram] > 0)
            base_score += math.log10((counts[unigram] + 1) / smoothed_total)
            score += math.log10(probability)
        yield n_tokens, n_known, base_score, score


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_exact_counts_with_and_without_broadcast(
    spark, monkeypatch, order
):
    monkeypatch.setattr(language_model, "_PIECE_BYTES", 8000)
    generator = TextGenerator(1)
    training_texts = [
        *(generator.text(150) for _ in range(40)),
        *EDGE_CASE_TEXTS,
        *["Ka LO ka lo"] * 30,
    ]
    texts = [*training_texts, generator.text(20_000), "entirely unknown words"]
    model = train_language_model(
        create_documents_df(spark, training_texts), order, block_bytes=4000
    )
    corpus_df = with_conflicting_columns(
        create_documents_df(spark, texts), "block", "score", "part"
    )
    rows = collect_sorted_by_id(score_texts(corpus_df, model, SMOOTHING))
    assert (
        collect_sorted_by_id(
            score_texts(
                corpus_df, model, SMOOTHING, broadcast_bytes=0, block_bytes=9000
            )
        )
        == rows
    )
    assert model.shape.tokens == sum(
        len(split_words(text)) + 1 for text in training_texts
    )
    for row, (n_tokens, n_known, base_score, score) in zip(
        rows, exact_scores(training_texts, texts, order)
    ):
        assert (row.n_tokens, row.n_known, row.base_score) == (
            n_tokens,
            n_known,
            pytest.approx(base_score),
        )
        assert row.score == pytest.approx(score, rel=0.03, abs=2.5)


def test_held_out_text_scores_higher_than_same_words_shuffled(spark):
    generator = TextGenerator(2)
    phrases = [generator.text(5) for _ in range(30)]
    *training_texts, held_out_text = (
        " ".join(generator.random.choices(phrases, k=40)) for _ in range(100)
    )
    shuffled_text = " ".join(generator.random.sample(held_out_text.split(), 200))
    model = train_language_model(create_documents_df(spark, training_texts))
    held_out_row, shuffled_row = collect_sorted_by_id(
        score_texts(create_documents_df(spark, [held_out_text, shuffled_text]), model)
    )
    assert held_out_row.base_score == pytest.approx(shuffled_row.base_score)
    assert held_out_row.score > shuffled_row.score + 100


@pytest.mark.parametrize("broadcast_bytes", [1000, -1])
def test_handles_empty_tables_and_duplicate_or_null_ids(spark, broadcast_bytes):
    model = train_language_model(create_documents_df(spark, []))
    corpus_df = create_documents_df(spark, ["a b", "a b", None], doc_id=[1, 1, None])
    rows = collect_sorted_by_id(
        score_texts(corpus_df, model, broadcast_bytes=broadcast_bytes)
    )
    assert rows == [(1, 3, 0, 0, 0), (1, 3, 0, 0, 0), (None, 1, 0, 0, 0)]
    assert score_texts(
        create_documents_df(spark, []), model, broadcast_bytes=broadcast_bytes
    ).isEmpty()
