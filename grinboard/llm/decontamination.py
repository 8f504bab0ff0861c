"""Detect and remove benchmark contamination using a generalised suffix automaton.

Benchmark items and documents share the same normalisation: A-Z is lowercased, and words are split
on non-alphanumeric ASCII characters. Each document is streamed through an automaton built from the
items, which tracks the longest match ending at each word. A match counts as a leak once it reaches
the length or item coverage threshold. Clean documents are not shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    flatten,
    floor,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from grinboard.llm.arrays import ngram_hashes, find_true_runs
from grinboard.llm.frames import (
    byte_count,
    let,
    estimate_num_partitions,
    materialize_step,
)
from grinboard.llm.leak_routing import item_windows, route_candidates, with_candidates
from grinboard.llm.suffix_automaton import ROOT, SuffixAutomaton
from grinboard.llm.texts import (
    ALPHANUMERIC_WORDS,
    TextBatch,
    WordBatch,
    map_cogroups,
    iter_text_batches,
    text_bytes,
    with_text_results,
)
from grinboard.operators.ordering import running_total
from grinboard.options import require_at_least

# An automaton needs about 100 times as much memory as the items it indexes.
ITEM_GROUP_BYTES = 1 << 20

RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "leaked_spans", "clean_text")

_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: int, end: int>>"
_LEAKS_SCHEMA = f"spans {_SPANS_TYPE}, items array<string>"
_PREFILTER_SHIFT = np.uint64(42)


@dataclass(frozen=True)
class LeakThresholds:
    """A match is a leak if it spans ``words`` words or a ``coverage`` fraction of an item."""

    words: int = 10
    coverage: float = 1.0

    def __post_init__(self):
        require_at_least(1, words=self.words)
        if not 0 < self.coverage <= 1:
            raise ValueError("coverage must be above 0 and at most 1")

    def window(self, item_words: int) -> int:
        return min(self.words, math.ceil(round(self.coverage * item_words, 9)))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: LeakThresholds = LeakThresholds(),
    group_bytes: int = ITEM_GROUP_BYTES,
) -> DataFrame:
    """Annotate each row with leaks of benchmark items (``item_id``, ``text``) in its full ``text``.

    Adds ``n_words``, ``n_hit`` (number of leaked words), ``item_ids`` (sorted strings),
    ``leaked_spans`` (word and byte offsets) and ``clean_text`` (the text without those spans).

    A benchmark of up to ``group_bytes`` is broadcast as a single automaton. A larger one is split
    into groups of whole items, and each document is shuffled to the groups it shares a window
    with. Both strategies return the same results.

    Null texts have no words and no leaks. Matches of an item with a null id are removed, but the id
    is not listed. Duplicate items count once and duplicate rows are preserved. Existing columns
    with any of the five output names are replaced; all others pass through. Either input may be
    empty.
    """
    require_at_least(1, group_bytes=group_bytes)
    df = documents.drop(*RESULT_COLUMNS).select(struct("*").alias("document"), "text")
    items = benchmark.select(col("item_id").cast("string"), text_bytes())
    items = items.withColumn("size", byte_count() + byte_count("item_id") + 1)
    if estimate_num_partitions(items, col("size"), group_bytes) == 1:
        df = _match_with_index(
            df, _BenchmarkIndex(items.drop("size").collect(), limits)
        )
    else:
        df = _match_by_group(df, _assign_item_groups(items, group_bytes), limits)
    summary = let(
        _merge_spans(col("spans")),
        lambda spans: _summarize_leaks(col("document.text"), spans),
    )
    summary_df = df.select("document", "n_words", inline(array(summary)))
    return summary_df.select("document.*", *RESULT_COLUMNS)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: LeakThresholds = LeakThresholds(),
    max_hit_share: float = 0.5,
    length_column: str | None = None,
) -> DataFrame:
    """Remove leaked spans from ``text``, preserving the input columns.

    A document is dropped if its fraction of leaked words exceeds ``max_hit_share``. For modified
    texts, ``length_column`` is set to the new character count. Documents without leaks, including
    null texts, are unchanged. Leaks are detected on the input only; the output is not rescanned.
    """
    wrapped_df = documents.select("text", struct("*").alias("original"))
    cleaned = col("original").withField("text", col("clean_text"))
    if length_column in documents.columns:
        length = F.length("clean_text").cast(documents.schema[length_column].dataType)
        cleaned = cleaned.withField(length_column, length)
    return (
        find_leaks(wrapped_df, benchmark, limits)
        .filter(col("n_hit") <= max_hit_share * col("n_words"))
        .select(
            when(col("n_hit") > 0, cleaned).otherwise(col("original")).alias("cleaned")
        )
        .select("cleaned.*")
    )


class _BenchmarkIndex:
    """Suffix automaton over benchmark items, mapping each window's state to its item ids."""

    def __init__(
        self, items: Sequence[tuple[str | None, bytes]], limits: LeakThresholds
    ):
        words = TextBatch([text for _, text in items]).words(ALPHANUMERIC_WORDS)
        sequences = [
            words.hashes[a:b].tolist() for a, b in zip(words.bounds, words.bounds[1:])
        ]
        widths = np.array(
            [limits.window(len(sequence)) for sequence in sequences], np.int64
        )
        self.automaton = automaton = SuffixAutomaton(sequences)

        self.windows: dict[int, dict[int, set]] = {}
        for (item_id, _), sequence, width in zip(items, sequences, widths.tolist()):
            for state in automaton.windows(sequence, width):
                self.windows.setdefault(state, {}).setdefault(width, set()).add(item_id)
        self.nearest_window = [ROOT] * len(automaton.link)
        for state in np.argsort(automaton.longest).tolist():
            inherited = self.nearest_window[automaton.link[state]]
            self.nearest_window[state] = state if state in self.windows else inherited

        self.known_pairs = np.zeros(1 << 64 - int(_PREFILTER_SHIFT), bool)
        self.known_pairs[words.grams(2)[1] >> _PREFILTER_SHIFT] = True
        self.lone_words = np.unique(words.hashes[widths[words.owners] == 1])
        self.narrowest = int(widths[widths > 1].min(initial=limits.words))

    def leaks(self, texts: TextBatch) -> list:
        """Return the word count, leaked spans and matched item ids for each text."""
        words = texts.words(ALPHANUMERIC_WORDS)
        spans = [[] for _ in range(len(texts))]
        items = [set() for _ in range(len(texts))]
        for offset, end in self._stretches(words):
            text_idx = words.owners[offset]
            for first, last in self._stream(
                words.hashes[offset:end].tolist(), items[text_idx]
            ):
                first, last = first + offset, last + offset
                word_span = np.array([first, last]) - words.bounds[text_idx]
                batch_span = np.array([words.starts[first], words.ends[last - 1]])
                byte_span = batch_span - texts.bounds[text_idx]
                spans[text_idx].append((*word_span.tolist(), *byte_span.tolist()))
        return [words.counts, spans, [list(item_ids - {None}) for item_ids in items]]

    def _stretches(self, words: WordBatch) -> Iterator[tuple[int, int]]:
        """Yield the word ranges that may contain a window.

        No match can span a bigram that is absent from every item. The input is split at those
        bigrams, and ranges shorter than the smallest window skip the automaton.
        """
        is_known = self.known_pairs[
            (ngram_hashes(words.hashes, 2) >> _PREFILTER_SHIFT).view(np.int64)
        ]
        starts, ends = find_true_runs(
            is_known & (words.owners[:-1] == words.owners[1:])
        )
        is_long_enough = ends + 1 - starts >= self.narrowest
        yield from zip(
            starts[is_long_enough].tolist(), (ends[is_long_enough] + 1).tolist()
        )
        for word_idx in np.flatnonzero(np.isin(words.hashes, self.lone_words)).tolist():
            yield word_idx, word_idx + 1

    def _stream(self, tokens: list[int], items: set) -> list[tuple[int, int]]:
        """Return the token spans covered by windows, and add the matched item ids to ``items``."""
        spans = []
        for end, (state, length) in enumerate(self.automaton.matches(tokens), 1):
            start, state = end, self.nearest_window[state]
            while state != ROOT:
                for width, item_ids in self.windows[state].items():
                    if width <= length:
                        start = min(start, end - width)
                        items |= item_ids
                state = self.nearest_window[self.automaton.link[state]]
            if start < end:
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        return spans


def _match_with_index(df: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    """Broadcast the index and add ``n_words``, leaked ``spans`` and ``items`` to each document."""
    broadcast_index = df.sparkSession.sparkContext.broadcast(index)
    return with_text_results(
        df,
        lambda texts: broadcast_index.value.leaks(texts),
        f"n_words long, {_LEAKS_SCHEMA}",
    )


def _assign_item_groups(items: DataFrame, group_bytes: int) -> DataFrame:
    """Deduplicate items and assign each to a ``group`` of at most ``group_bytes`` plus one item."""
    order_by = [xxhash64("text"), "item_id"]
    totals_df = running_total(items.distinct(), [], order_by, "size", "total")
    group = floor(col("total") / group_bytes).alias("group")
    return materialize_step(totals_df.select(group, "item_id", "text"))


def _match_by_group(
    df: DataFrame, items: DataFrame, limits: LeakThresholds
) -> DataFrame:
    """Like ``_match_with_index``, but build each group's automaton in the tasks that use it."""
    windows = item_windows(items, limits.window)
    screened_df = with_candidates(df, windows).drop("text")
    has_candidates = size("candidates") > 0
    # Row ids only need to be unique, and materialising them keeps them stable.
    with_ids_df = screened_df.filter(has_candidates).withColumn(
        "row", monotonically_increasing_id()
    )
    candidates_df = materialize_step(with_ids_df)
    texts_df = candidates_df.select("row", "candidates", "document.text")
    leaks_df = map_cogroups(
        *route_candidates(texts_df, windows, items),
        partial(_match_group, limits),
        f"row long, {_LEAKS_SCHEMA}",
    )
    leaks_by_row_df = leaks_df.groupBy("row").agg(
        flatten(collect_list("spans")).alias("spans"),
        array_distinct(flatten(collect_list("items"))).alias("items"),
    )
    return (
        candidates_df.join(leaks_by_row_df, "row", "left")
        .unionByName(screened_df.filter(~has_candidates), allowMissingColumns=True)
        .withColumns({name: coalesce(name, array()) for name in ("spans", "items")})
    )


def _match_group(limits: LeakThresholds, suspects: pa.Table, items: pa.Table) -> list:
    index = _BenchmarkIndex(
        list(zip(items["item_id"].to_pylist(), items["text"].to_pylist())), limits
    )
    spans, item_ids = [], []
    for _, texts in iter_text_batches(suspects["text"]):
        _, batch_spans, batch_ids = index.leaks(texts)
        spans += batch_spans
        item_ids += batch_ids
    return [suspects["row"], spans, item_ids]


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. A gap occurs where all earlier spans have ended."""

    def merge_sorted(by_start: Column, by_end: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            has_gap = get(by_start, index).first_word > get(by_end, index - 1).end_word
            return coalesce(has_gap, lit(True))

        return zip_with(
            F.filter(by_start, lambda _, index: has_gap_before(index)),
            F.filter(by_end, lambda _, index: has_gap_before(index + 1)),
            lambda span, last: span.withField("end_word", last.end_word).withField(
                "end", last.end
            ),
        )

    ends = transform(spans, lambda span: span.dropFields("first_word", "start"))
    return let(
        sort_array(spans),
        lambda by_start: let(
            sort_array(ends), lambda by_end: merge_sorted(by_start, by_end)
        ),
    )


def _summarize_leaks(text: Column, spans: Column) -> Column:
    def remove_spans(data: Column) -> Column:
        starts = array_prepend(spans.end, 0)
        ends = array_append(spans.start, F.length(data))
        segments = zip_with(
            starts, ends, lambda a, b: substring(data, a + 1, b - a).cast("string")
        )
        return array_join(segments, "")

    hit_count = aggregate(
        spans,
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    clean_text = when(
        size(spans) > 0, let(text.cast("binary"), remove_spans)
    ).otherwise(text)
    return struct(
        hit_count.alias("n_hit"),
        sort_array("items").alias("item_ids"),
        spans.alias("leaked_spans"),
        clean_text.alias("clean_text"),
    )
