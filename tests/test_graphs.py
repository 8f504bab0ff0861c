"""Tests comparing the graph and set operators with Python reference implementations."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from grinboard.operators import similarity, skew
from grinboard.operators.communities import find_communities
from grinboard.operators.cooccurrence import hashtag_sets, count_recurring_pairs
from grinboard.operators.graph import connected_components, find_roots, page_rank
from grinboard.operators.similarity import find_similar_sets
from grinboard.plans.hashtags.network import rank_communities
from tests.support import (
    make_dataframe,
    collect_dicts,
    make_status,
    table,
    collect_sorted_tuples,
)


def test_find_roots_handles_any_depth_and_excludes_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 300)]
    cycles = [(400, 400), (401, 402), (402, 403), (403, 401), (404, 401)]
    roots_df = find_roots(make_dataframe(spark, "node int, parent int", chain + cycles))
    assert collect_sorted_tuples(roots_df) == [(node, 0, node) for node, _ in chain]


def test_connected_components_are_labelled_by_minimum_node(spark):
    rng = Random(1)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        (500, 500),
        *((300, leaf) for leaf in range(200, 220)),
    ]
    expected = {
        **dict.fromkeys(path, 0),
        **dict.fromkeys([*range(200, 220), 300], 200),
        500: 500,
    }
    assert (
        dict(
            collect_sorted_tuples(
                connected_components(make_dataframe(spark, "a int, b int", edges))
            )
        )
        == expected
    )


def test_page_rank_is_unchanged_when_a_hub_is_salted(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 4)
    rng, num_nodes, iterations = Random(1), 30, 5
    endpoints = {
        (rng.choice((0, rng.randrange(20))), rng.randrange(28)) for _ in range(90)
    }
    edges = [
        (source, target, rng.randint(1, 3)) for source, target in sorted(endpoints)
    ]

    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        expected = 0.15 / num_nodes + 0.85 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    nodes_df = make_dataframe(spark, "node int", [(node,) for node in range(num_nodes)])
    ranks_df = page_rank(
        nodes_df,
        make_dataframe(spark, "source int, target int, weight int", edges),
        iterations,
    )
    assert [rank for _, rank in collect_sorted_tuples(ranks_df)] == pytest.approx(
        expected, rel=1e-12
    )


@pytest.mark.parametrize("narrow_set_size", [3, 100])
def test_pair_counts_are_exact_for_any_hashtag_set_size(spark, narrow_set_size):
    rng = Random(1)
    hashtags = [f"tag{index}" for index in range(40)]
    tag_lists = [
        rng.sample(hashtags, rng.choice((1, 2, 3, 4, 9, 20))) for _ in range(30)
    ]
    tag_lists += tag_lists[:4]
    pair_counts = Counter(
        pair for tags in tag_lists for pair in combinations(sorted(tags), 2)
    )

    statuses_df = make_dataframe(
        spark, "hashtags array<string>, smiles int", [(tags, 1) for tags in tag_lists]
    )
    result_df = count_recurring_pairs(hashtag_sets(statuses_df), narrow_set_size)
    assert collect_sorted_tuples(result_df) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 2
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_finds_all_set_pairs_meeting_jaccard_threshold(spark, monkeypatch, threshold):
    monkeypatch.setattr(similarity, "STRIP_SIZE", 3)
    rng, sets = Random(1), []
    for size in (1, 2, 2, 3, 3, 4, 7, 8, 15, 16, 40, 150):
        base = rng.sample(range(1, 3 * size + 2), size)
        for sample_fraction in (1, 1, 0.9, 0.7, 0.7, 0.5):
            sets.append(
                {0, *(member for member in base if rng.random() < sample_fraction)}
            )
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if min(len(sets[a]), len(sets[b])) >= 3
        and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    memberships = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    result_df = find_similar_sets(
        make_dataframe(spark, "set int, member long", memberships * 2), threshold, 3
    )
    assert collect_sorted_tuples(result_df) == expected


def test_hub_node_does_not_merge_adjacent_communities(spark):
    cliques = [range(start, start + 8) for start in (0, 10, 20, 30)]
    edges = [(*pair, 3) for clique in cliques for pair in combinations(clique, 2)]
    edges += [(99, node, 2) for clique in cliques for node in clique]
    community_by_node = dict(
        collect_sorted_tuples(
            find_communities(
                make_dataframe(spark, "a long, b long, weight long", edges)
            )
        )
    )
    clique_labels = [{community_by_node[node] for node in clique} for clique in cliques]
    assert [len(labels) for labels in clique_labels] == [1] * 4
    assert len(set.union(*clique_labels)) == 4


def test_ranks_hashtag_communities_by_smile_count(spark):
    text_by_community = {"rain": "", "cloud": ":)", "sun": ":):)"}
    tagged_texts = [
        (text, [f"{name}{a}", f"{name}{b}"])
        for name, text in text_by_community.items()
        for a, b in combinations(range(3), 2)
    ]
    tagged_texts += [
        (":)", ["sun1"]),
        (":)" * 50, ["loner"]),
        (":)", [None]),
        (None, None),
    ]
    rows = [
        make_status(status_id, 0, *content)
        for status_id, content in enumerate(tagged_texts)
    ]
    result = collect_dicts(rank_communities(table(spark, "statuses", rows * 2)))
    assert len(result) == 9
    assert all(row["hashtag"][:-1] == row["community_tag"][:-1] for row in result)
    assert {tuple(row.values())[:5] for row in result} == {
        (1, "sun1", 3, 4, 7),
        (2, "cloud0", 3, 3, 3),
        (3, "rain0", 3, 3, 0),
    }
