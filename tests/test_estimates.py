"""Tests comparing reports that have no SQL equivalent with exact results computed in Python."""

import math
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest

from grinboard.plans.feed.lateness import compute_delay_quantiles
from grinboard.plans.hashtags.audiences import approx_hashtag_reach
from grinboard.plans.hashtags.spelling import merged_spelling_totals
from grinboard.streaming.heavy_hitters import (
    MAX_COUNTERS,
    approx_happiest_stream,
    get_summary_table,
)
from grinboard.streaming.home import JobHome
from grinboard.streaming.variety import approx_window_variety
from tests.support import (
    timestamp_at,
    deduplicate_statuses,
    hashtags_of,
    append_table_file,
    read_rows,
    smiles_of,
    make_status,
    table,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def crowd(odd_tables):
    """Return the edge-case statuses plus enough generated rows to make sketches approximate."""
    rng = Random(1)
    return read_rows(odd_tables, "statuses") + [
        make_status(
            10_000 + index,
            rng.uniform(0, 3000),
            ":)" * rng.randrange(3),
            ["hot", f"tail{int(rng.paretovariate(0.25))}"],
            created=-int(rng.expovariate(0.001)),
            author_id=rng.randrange(20_000),
        )
        for index in range(30_000)
    ]


def assert_close(estimates: dict, exact: dict) -> None:
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[key] - count) <= max(0.05 * count, 2)
        for key, count in exact.items()
    )


def test_reach_counts_distinct_authors_per_day_and_overall(spark, tmp_path, crowd):
    authors = defaultdict(set)
    for row in filter(smiles_of, crowd):
        for hashtag in hashtags_of(row):
            for day in (row["created_at"].date(), None):
                authors[hashtag, day].add(row["author_id"])
    reach = collect_sorted_tuples(
        approx_hashtag_reach(spark, write_tables(tmp_path, statuses=crowd))
    )
    estimates = {(hashtag, day): count for hashtag, day, count in reach}
    assert len(estimates) == len(reach)
    assert_close(estimates, {key: len(ids) for key, ids in authors.items()})


def test_window_distinct_counts_are_close_and_delivery_counts_are_exact(
    spark, tmp_path, crowd
):
    slide = timedelta(seconds=600)
    windows = defaultdict(list)
    for row in crowd:
        pane = (row["arrived_at"] - timestamp_at(0)) // slide
        for offset in range(1, 7) if row["lang"] == "en" else ():
            windows[timestamp_at(0) + (pane + offset) * slide].append(row)
    result = collect_sorted_tuples(
        approx_window_variety(spark, write_tables(tmp_path, statuses=crowd))
    )
    assert [row[:2] for row in result] == sorted(
        (end, len(rows)) for end, rows in windows.items()
    )
    assert_close(
        {end: hashtag_count for end, _, hashtag_count, _ in result},
        {
            end: len(set().union(*map(hashtags_of, rows)))
            for end, rows in windows.items()
        },
    )
    assert_close(
        {end: author_count for end, *_, author_count in result},
        {end: len({row["author_id"] for row in rows}) for end, rows in windows.items()},
    )


def test_delay_quantiles_are_within_rank_error_tolerance(spark, crowd):
    delays = defaultdict(list)
    for row in crowd:
        hour = row["arrived_at"].replace(minute=0, second=0, microsecond=0)
        delays[hour].append((row["arrived_at"] - row["created_at"]).total_seconds())
    result = collect_sorted_tuples(
        compute_delay_quantiles(table(spark, "statuses", crowd))
    )
    assert [row[0] for row in result] == sorted(delays)
    for hour, count, *estimates, max_delay in result:
        sorted_delays = sorted(delays[hour])
        assert (count, max_delay) == (len(sorted_delays), sorted_delays[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.002) * count), 1)
            max_rank = min(math.ceil((quantile + 0.002) * count) + 1, count)
            assert (
                sorted_delays[min_rank - 1] <= estimate <= sorted_delays[max_rank - 1]
            )


def test_finds_heavy_hitters_in_bounded_memory_across_batches(spark, tmp_path, crowd):
    totals = defaultdict(Counter)
    for row in filter(smiles_of, crowd):
        totals[row["arrived_at"].date()].update(
            dict.fromkeys(hashtags_of(row), smiles_of(row))
        )
    assert max(map(len, totals.values())) > 2 * MAX_COUNTERS

    job_home = JobHome(spark, str(tmp_path / "job"))
    for batch_index in range(3):
        append_table_file(tmp_path, "statuses", crowd[batch_index::3])
        result = collect_sorted_tuples(
            approx_happiest_stream(spark, str(tmp_path), job_home.folder)
        )

    for day, hashtag, smiles, day_smiles in result:
        assert day_smiles == totals[day].total()
        assert totals[day][hashtag] >= 0.004 * day_smiles
        assert abs(smiles - totals[day][hashtag]) <= 0.001 * day_smiles
    assert {row[:2] for row in result} >= {
        (day, hashtag)
        for day, counts in totals.items()
        for hashtag, smiles in counts.most_common(200)
        if smiles >= 0.005 * counts.total()
    }
    counters_per_day_df = (
        get_summary_table(job_home).read().groupBy("arrival_day").count()
    )
    assert all(
        count <= MAX_COUNTERS for _, count in collect_sorted_tuples(counters_per_day_df)
    )


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_merges_spelling_variants(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    spellings = defaultdict(Counter)
    status_counts = Counter()
    smile_counts = Counter()
    for row in deduplicate_statuses(read_rows(data_dir, "statuses")):
        normalized_keys = {
            tag: unicodedata.normalize("NFKC", tag).lower() for tag in hashtags_of(row)
        }
        for hashtag, key in normalized_keys.items():
            spellings[key][hashtag] += 1
        for key in set(normalized_keys.values()):
            status_counts[key] += 1
            smile_counts[key] += smiles_of(row)
    assert collect_sorted_tuples(merged_spelling_totals(spark, data_dir)) == [
        (
            key,
            max(sorted(counts), key=counts.get),
            len(counts),
            status_counts[key],
            smile_counts[key],
        )
        for key, counts in sorted(spellings.items())
    ]
