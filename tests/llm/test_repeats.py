import re
from collections import Counter

import pytest

from grinboard.llm.repeats import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    create_documents_df,
    with_conflicting_columns,
)


def assert_matches_brute_force(result_df, texts, window_size):
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[i : i + window_size]
        for text in encoded_texts
        for i in range(len(text) - window_size + 1)
    )
    rows = result_df.collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    for row in rows:
        text = (row.text or "").encode()
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if window_counts[text[i : i + window_size]] > 1:
                removal_mask[i : i + window_size] = b"x" * window_size
        assert row.removed_spans == [
            run.span() for run in re.finditer(b"x+", removal_mask)
        ]
        assert (row.n_bytes, row.n_removed) == (len(text), removal_mask.count(b"x"))
        assert row.kept_bytes == bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


@pytest.mark.parametrize(
    "block_bytes", [1 << 19, 1500], ids=["one pass", "crowded anchors"]
)
def test_repeated_documents_passages_and_characters_match_brute_force(
    spark, block_bytes
):
    generator = TextGenerator(3)
    passage = generator.text(70)
    original = generator.text(600)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generator.text(size)} {passage} {generator.text(60 - size)}"
            for size in range(60)
        ),
        *[original] * 3,
        *(generator.edited(original, edits) for edits in (1, 5, 20)),
        *(
            "a" * 5000,
            "b" * 200,
            "c" * 201,
            "é" * 99 + "ü" * 150,
            generator.text(50) * 3,
        ),
        generator.text(60_000) + passage,
    ]
    result_df = remove_repeats(create_documents_df(spark, texts), 200, block_bytes)
    assert_matches_brute_force(result_df, texts, 200)


@pytest.mark.parametrize("window", [1, 12])
def test_short_windows_over_two_letter_alphabet_match_brute_force(spark, window):
    choices = TextGenerator(4).random.choices
    texts = ["".join(choices("ab", k=size)) for size in range(90)] + ["c"]
    assert_matches_brute_force(
        remove_repeats(create_documents_df(spark, texts), window, 900), texts, window
    )


def test_repeat_requires_full_window_within_one_document(spark):
    texts = [
        "<abcdef>",
        "[abcdef]",
        "(ghijk)",
        "{ghijk}",
        "lmn",
        "opq",
        "lmn\nopq",
        "12345é",
        "12345è",
    ]
    cleaned_texts = [
        row.kept_text
        for row in collect_sorted_by_id(
            remove_repeats(create_documents_df(spark, texts), 6)
        )
    ]
    assert cleaned_texts == ["<>", "[]", *texts[2:7], "�", "�"]


def test_handles_null_and_duplicate_ids_and_extra_columns(spark):
    generator = TextGenerator(5)
    first, second, third = (generator.text(120) for _ in range(3))
    texts = [
        first,
        first,
        second,
        generator.edited(second, 1),
        third,
        third[:300] + generator.text(50),
    ]
    corpus_df = create_documents_df(spark, texts, doc_id=[1, 1, 2, 2, None, None])
    result_df = remove_repeats(
        with_conflicting_columns(corpus_df, "owner", "runs", "document", "n_bytes")
    )
    assert {"owner", "runs", "document", "odd.`name"} < set(result_df.columns)
    assert_matches_brute_force(result_df, texts, 200)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []
