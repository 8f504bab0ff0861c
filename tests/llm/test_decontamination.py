import pytest

from grinboard.llm import leak_routing
from grinboard.llm.decontamination import LeakThresholds, decontaminate, find_leaks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    create_documents_df,
    create_df,
    with_conflicting_columns,
    split_words,
)

ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def create_benchmark_df(spark, texts, ids=None):
    rows = [
        dict(item_id=item_id, text=text)
        for item_id, text in zip(ids or range(len(texts)), texts)
    ]
    return create_df(spark, "benchmark", rows)


def brute_force_decontaminate(text, benchmark_texts, thresholds):
    words = split_words(text, ALPHANUMERIC_PATTERN)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(
        split_words(item, ALPHANUMERIC_PATTERN) for item in benchmark_texts
    ):
        window_size = thresholds.window(len(item_words))
        windows = {
            tuple(item_words[i : i + window_size])
            for i in range(len(item_words) - window_size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + window_size]) in windows:
                matched_positions.update(range(i, i + window_size))
                matched_item_ids.add(str(item_id))
    clean_words = [word for i, word in enumerate(words) if i not in matched_positions]
    return len(words), len(matched_positions), sorted(matched_item_ids), clean_words


@pytest.mark.parametrize(
    "limits, group_bytes",
    [
        (LeakThresholds(), 1 << 20),
        (LeakThresholds(5), 200),
        (LeakThresholds(7, coverage=0.6), 1 << 20),
        (LeakThresholds(7, coverage=0.6), 50),
    ],
)
def test_leaks_match_brute_force(spark, limits, group_bytes):
    choices = TextGenerator(6).random.choices

    def random_text(word_count):
        return "".join(choices(["a ", "B, ", "é-"], k=word_count))

    benchmark_texts = [
        *(random_text(size) for size in (4, 6, 7, 9, 10, 11, 15, 25, 25, 40)),
        *EDGE_CASE_TEXTS,
        "a b " * 9,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *benchmark_texts,
        *(random_text(size) for size in range(120)),
        random_text(30_000),
        "x ONE one y",
    ]
    result_df = find_leaks(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, benchmark_texts),
        limits,
        group_bytes,
    )
    for row in collect_sorted_by_id(result_df):
        actual = (
            row.n_words,
            row.n_hit,
            row.item_ids,
            split_words(row.clean_text, ALPHANUMERIC_PATTERN),
        )
        assert actual == brute_force_decontaminate(row.text, benchmark_texts, limits)


@pytest.mark.parametrize("filter_bytes", [0, 1 << 20])
def test_large_benchmark_split_across_tasks_finds_same_leaks(
    spark, monkeypatch, filter_bytes
):
    monkeypatch.setattr(leak_routing, "FILTER_BYTES", filter_bytes)
    monkeypatch.setattr(leak_routing, "TASK_BYTES", 2000)
    benchmark_texts = [
        " ".join(f"w{item}x{word}" for word in range(item % 20)) for item in range(200)
    ]
    skewed_texts = [f"so {benchmark_texts[15]} it is"] * 100
    texts = [
        *EDGE_CASE_TEXTS,
        *skewed_texts,
        " and ".join(benchmark_texts),
        *(item[8:] for item in benchmark_texts),
    ]
    corpus_df = create_documents_df(
        spark, texts, doc_id=[None, 1, 1, *range(3, len(texts))]
    )
    corpus_df = with_conflicting_columns(corpus_df, "row", "candidates", "group")
    benchmark_df = create_benchmark_df(
        spark,
        [*benchmark_texts, benchmark_texts[15], benchmark_texts[16]],
        ids=[*range(200), 15, None],
    )
    grouped_df = find_leaks(corpus_df, benchmark_df, group_bytes=1000)
    baseline_df = find_leaks(corpus_df, benchmark_df)
    assert sorted(map(repr, grouped_df.collect())) == sorted(
        map(repr, baseline_df.collect())
    )
    assert baseline_df.filter("n_hit > 0").count() > len(skewed_texts)


def test_large_benchmark_filter_keeps_only_leaked_windows(spark):
    benchmark_df = create_benchmark_df(spark, ["red green blue", "pink"]).selectExpr(
        "0L AS group", "text"
    )
    windows = leak_routing.item_windows(benchmark_df, LeakThresholds(2).window)
    corpus_df = create_documents_df(
        spark, ["Red, green blue, red green", "blue green red", "a pink", None]
    )
    rows = collect_sorted_by_id(leak_routing.with_candidates(corpus_df, windows))
    assert [len(row.candidates) for row in rows] == [2, 0, 1, 0]


def test_removes_leaked_spans_and_drops_mostly_leaked_documents(spark):
    texts = [
        "Über all: RED, green; blue! And so on",
        "red green blue too",
        "red green",
        None,
    ]
    corpus_df = create_documents_df(
        spark, texts * 2, doc_id=[0, 1, 2, None] * 2, n_chars=[-1] * 8
    )
    corpus_df = with_conflicting_columns(corpus_df, "n_hit", "spans", "original")
    benchmark_df = create_benchmark_df(spark, ["red green blue"] * 3, ids=[7, 7, None])
    cleaned_df = decontaminate(corpus_df, benchmark_df, length_column="n_chars")
    assert cleaned_df.columns == corpus_df.columns
    expected = [("Über all: ! And so on", 21), ("red green", -1), (None, -1)]
    assert [(row.text, row.n_chars) for row in collect_sorted_by_id(cleaned_df)][
        ::2
    ] == expected
    assert collect_sorted_by_id(find_leaks(corpus_df, benchmark_df))[0].item_ids == [
        "7"
    ]


def test_handles_empty_benchmark_or_corpus(spark):
    (row,) = find_leaks(
        create_documents_df(spark, ["some text"]), create_benchmark_df(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.clean_text) == (
        2,
        0,
        [],
        "some text",
    )
    assert (
        find_leaks(
            create_documents_df(spark, []), create_benchmark_df(spark, ["some text"])
        ).collect()
        == []
    )


def test_large_benchmark_handles_items_without_words_or_empty_corpus(spark):
    corpus_df = create_documents_df(spark, ["some text"])
    no_words_df = create_benchmark_df(spark, [None, "", "..."])
    (row,) = find_leaks(corpus_df, no_words_df, group_bytes=1).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.clean_text) == (
        2,
        0,
        [],
        "some text",
    )
    benchmark_df = create_benchmark_df(spark, ["some", "text"])
    assert (
        find_leaks(
            create_documents_df(spark, []), benchmark_df, group_bytes=1
        ).collect()
        == []
    )
