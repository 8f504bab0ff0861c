"""Ranking, row numbering and sliding windows match pure-Python reference implementations."""

from itertools import accumulate, groupby
from random import Random

import pytest

from grinboard.operators.deliveries import deduplicate_deliveries
from grinboard.operators.ordering import number_rows, running_total
from grinboard.operators.panes import SlidingWindows
from grinboard.operators.ranking import build_leaderboard
from tests.support import (
    timestamp_at,
    make_dataframe,
    make_status,
    table,
    collect_sorted_tuples,
)

GROUPS = ("hot", "hot", "hot", "a", "z", None)


@pytest.fixture
def grouped_values():
    rng = Random(1)
    return [(rng.choice(GROUPS), step, rng.randint(-5, 5)) for step in range(400)]


def group_rows_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or "", row[1]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


@pytest.mark.usefixtures("many_partitions")
def test_rows_are_numbered_across_partitions(spark, grouped_values):
    df = make_dataframe(spark, "group string, step int, value int", grouped_values)
    expected = [
        (*row, n)
        for group in group_rows_by_key(grouped_values)
        for n, row in enumerate(group, 1)
    ]
    assert collect_sorted_tuples(number_rows(df, ["group"], ["step"])) == expected
    assert all(
        row_number == step + 1
        for _, step, _, row_number in collect_sorted_tuples(
            number_rows(df, [], ["step"])
        )
    )


@pytest.mark.usefixtures("many_partitions")
def test_running_totals_accumulate_across_partitions(spark, grouped_values):
    df = make_dataframe(spark, "group string, step int, value int", grouped_values)
    expected = [
        (*row, total)
        for group in group_rows_by_key(grouped_values)
        for row, total in zip(group, accumulate(value for *_, value in group))
    ]
    assert (
        collect_sorted_tuples(running_total(df, ["group"], ["step"], "value", "total"))
        == expected
    )


@pytest.mark.parametrize("top_n", [4, 5000])
def test_ties_are_broken_by_code_point_with_nulls_last(spark, top_n):
    sorted_scores = [("z", 2), ("B", 1), ("a", 1), ("～", 1), ("😀", 1), (None, 1)]
    scores_df = make_dataframe(
        spark,
        "day int, hashtag string, smiles int",
        [(1, *s) for s in sorted_scores[::-1]],
    )
    expected = [
        (1, rank, *score) for rank, score in enumerate(sorted_scores[:top_n], 1)
    ]
    assert (
        collect_sorted_tuples(build_leaderboard(scores_df, ["day"], "smiles", top_n))
        == expected
    )


def test_deduplication_filter_applies_only_to_first_delivery(spark):
    rows = [
        make_status(1, 5, "yes"),
        make_status(1, 0, "no"),
        make_status(2, 0, "yes"),
        make_status(2, 5, "no"),
    ] * 2
    deliveries = table(spark, "statuses", rows)
    first_deliveries = deduplicate_deliveries(
        deliveries, "text", where=deliveries.text == "yes"
    )
    assert collect_sorted_tuples(first_deliveries) == [(2, timestamp_at(0), "yes")]


@pytest.mark.parametrize(
    ("window", "slide", "top_n"), [(10, 10, 2), (60, 10, 3), (600, 10, 1)]
)
def test_pane_based_ranking_matches_naive_sliding_windows(spark, window, slide, top_n):
    rng = Random(window)
    mentions = [
        (rng.randrange(900), rng.randrange(3), rng.randint(1, 6), hashtag)
        for hashtag in rng.choices("aaabcdef", k=300)
    ]
    expected = []
    for window_end in range(slide, 900 + window + slide, slide):
        first_counts = {}
        for arrived_at, _, count, hashtag in sorted(mentions):
            if window_end - window <= arrived_at < window_end:
                first_counts.setdefault(hashtag, count)
        top_entries = sorted(
            first_counts.items(), key=lambda entry: (-entry[1], entry[0])
        )[:top_n]
        expected += [
            (timestamp_at(window_end), rank, *entry)
            for rank, entry in enumerate(top_entries, 1)
        ]

    mentions_df = make_dataframe(
        spark,
        "hour_start timestamp, arrived_at timestamp, row_id int, count_smiles int, hashtag string",
        [
            (timestamp_at(0), timestamp_at(arrived_at), *rest)
            for arrived_at, *rest in mentions
        ],
    )
    windows = SlidingWindows(window, slide)
    ranked_df = windows.top_per_window(windows.first_per_pane(mentions_df), top_n)
    assert (
        collect_sorted_tuples(
            ranked_df.select("window_end", "place", "hashtag", "count_smiles")
        )
        == expected
    )
