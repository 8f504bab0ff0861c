"""The algorithms that run inside a task, against their definitions."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grinboard.llm.arrays import distinct, mix64
from grinboard.llm.bloom import LogQuantizer, build_filter, probe_levels
from grinboard.llm.kneser_ney import ClassBigramModels
from grinboard.llm.logistic import Calibration, sigmoid
from grinboard.llm.suffix_array import suffix_array
from grinboard.llm.suffix_automaton import SuffixAutomaton
from grinboard.llm.texts import WHITESPACE_WORDS, TextBatch, iter_text_batches

property_test_settings = settings(
    deadline=None, max_examples=200, database=None, derandomize=True
)
small_alphabet_lists = st.lists(st.integers(0, 2), max_size=40)


@property_test_settings
@given(st.lists(small_alphabet_lists, min_size=1, max_size=4))
def test_the_suffix_array_orders_all_suffixes(strings):
    texts = TextBatch([bytes(string) for string in strings])
    symbols = [
        symbol for at, string in enumerate(strings) for symbol in [*string, at - 9]
    ]
    data = np.frombuffer(texts.data, np.uint8, len(symbols))
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(data, texts.bounds[1:] - 1).tolist() == expected


@property_test_settings
@given(st.lists(small_alphabet_lists, max_size=4), small_alphabet_lists)
def test_the_automaton_tracks_the_longest_match(sequences, tokens):
    automaton = SuffixAutomaton(sequences)
    known = [b"", *map(bytes, sequences)]
    expected = [
        max(
            end - at
            for at in range(end + 1)
            if any(bytes(tokens[at:end]) in k for k in known)
        )
        for end in range(1, len(tokens) + 1)
    ]
    assert [length for _, length in automaton.matches(tokens)] == expected
    assert len(automaton.moves) <= 2 * sum(map(len, sequences)) + 1


@property_test_settings
@given(
    st.lists(
        st.text("aab\0é \n", max_size=90).map(lambda text: text.replace("b", "b" * 15))
    )
)
def test_words_have_equal_hashes_only_if_they_are_equal(texts):
    words = TextBatch([text.encode() for text in texts]).words(WHITESPACE_WORDS)
    expected = [word for text in texts for word in text.split()]
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@property_test_settings
@given(st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1)))
def test_distinct_agrees_with_numpy(values):
    hashes = np.array(values, np.uint64)
    for found, expected in zip(
        distinct(hashes), np.unique(hashes, return_inverse=True)
    ):
        assert found.tolist() == expected.tolist()


def test_batches_hold_whole_texts():
    values = [b"a" * 30, None, b"b" * 3, b"c" * 3, b"d" * 9]
    batches = [texts.values for _, texts in iter_text_batches(pa.array(values), 10)]
    assert batches == [[b"a" * 30], [b"", b"bbb", b"ccc"], [b"d" * 9]]


def test_a_bloom_filter_never_reads_a_level_too_low_and_seldom_too_high():
    keys = mix64(np.arange(1, 40_001, dtype=np.uint64))
    counts = np.append(
        np.random.default_rng(0).zipf(1.7, 20_000), np.zeros(20_000, int)
    )
    levels = LogQuantizer(2).level(counts)
    cells = build_filter(keys, levels)
    read = probe_levels(
        cells, keys, np.zeros(len(keys), int), np.full(len(keys), len(cells))
    )
    assert (read >= levels).all()
    assert (read > levels).mean() < 0.03
    assert (read > levels + 1).mean() < 0.002


def test_a_level_stands_for_the_middle_of_its_counts():
    scale = LogQuantizer(2)
    counts = np.array([0, 1, 2, 3, 4, 7, 8])
    assert scale.expected_count(scale.level(counts)).tolist() == [
        0,
        1,
        2.5,
        2.5,
        5.5,
        5.5,
        11.5,
    ]


def test_kneser_ney_matches_a_worked_example_and_sums_to_one():
    contexts = np.array([0, 0, 1])
    followers = np.array([0, 1, 0])
    models = ClassBigramModels(
        contexts, followers, np.array([[4, 2], [0, 1], [0, 1]]), 3
    )
    shared = (1 - 0.75 + 0.75 * 2 / 3) / 3
    never_in_class = 0.75 * 1 / 4 * (0.75 * 1 / 1 * shared)
    assert models.probabilities(np.array([0]), np.array([1]))[0, 0] == pytest.approx(
        never_in_class
    )
    for context in range(3):
        total = models.probabilities(np.full(3, context), np.arange(3)).sum(axis=0)
        assert total == pytest.approx([1, 1])


def test_calibration_recovers_the_curve_that_made_the_labels():
    random = np.random.default_rng(1)
    margins = random.normal(size=20_000)
    labels = (random.random(20_000) < sigmoid(3 * margins - 1)).astype(int)
    fitted = Calibration.fit(margins, labels, np.ones(20_000))
    assert (fitted.slope, fitted.intercept) == pytest.approx((3, -1), abs=0.15)
