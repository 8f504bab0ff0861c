"""Test that models and graph jobs use all input data and one job's options don't degrade others."""

from collections import Counter, defaultdict
from itertools import combinations, product
from math import prod

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from grinboard.operators import ridge
from grinboard.operators.skew import join_salted
from grinboard.plans.hashtags.network import rank_communities
from grinboard.plans.learning import ratings
from grinboard.plans.learning.forecast import forecast_smiles
from grinboard.plans.learning.topics import assign_topics
from grinboard.plans.rankings.confidence import estimate_rank_probabilities
from grinboard.plans.rankings.configured import parse_hourly_jobs, rank_for_hourly_jobs
from grinboard.workspace import settings
from tests.support import (
    timestamp_at,
    deduplicate_statuses,
    hashtags_of,
    read_rows,
    make_status,
    table,
    collect_sorted_tuples,
)

SECONDS_PER_DAY = 86400


def compute_modularity(weights: Counter, community: dict) -> float:
    total_weight = sum(weights.values())
    volumes = Counter()
    for edge, weight in weights.items():
        for node in edge:
            volumes[community[node]] += weight
    internal_weight = sum(
        weight for (a, b), weight in weights.items() if community[a] == community[b]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def sequential_louvain(weights: Counter) -> dict:
    neighbours = defaultdict(Counter)
    for (a, b), weight in weights.items():
        neighbours[a][b] += weight
        neighbours[b][a] += weight
    degrees = {node: sum(edges.values()) for node, edges in neighbours.items()}
    community = {node: node for node in degrees}
    volumes = dict(degrees)
    total_degree = sum(degrees.values())
    while True:
        previous_community = dict(community)
        for node, degree in degrees.items():
            volumes[community[node]] -= degree
            community_weights = Counter({community[node]: 0})
            for neighbour, weight in neighbours[node].items():
                community_weights[community[neighbour]] += weight * (neighbour != node)
            community[node] = max(
                community_weights,
                key=lambda c: community_weights[c] * total_degree - degree * volumes[c],
            )
            volumes[community[node]] += degree
        if community == previous_community:
            break
    if len(set(community.values())) == len(community):
        return community
    contracted_weights = Counter()
    for (a, b), weight in weights.items():
        contracted_weights[community[a], community[b]] += weight
    parent_community = sequential_louvain(contracted_weights)
    return {node: parent_community[label] for node, label in community.items()}


def test_community_modularity_is_close_to_sequential_louvain_on_full_graph(
    spark, small_tables
):
    rows = read_rows(small_tables, "statuses")
    hashtag_lists = (sorted(hashtags_of(row)) for row in deduplicate_statuses(rows))
    weights = Counter(
        pair for hashtags in hashtag_lists for pair in combinations(hashtags, 2)
    )
    ranked_df = rank_communities(table(spark, "statuses", rows))
    communities = dict(
        collect_sorted_tuples(ranked_df.select("hashtag", "community_tag"))
    )
    assert compute_modularity(weights, communities) >= 0.98 * compute_modularity(
        weights, sequential_louvain(weights)
    )


def test_assign_topics_finds_rare_term_and_frequent_hashtag_topics(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    frequent_tag_docs = [("buy now :)", ["hot"])] * 150
    rare_term_docs = [
        (f"rare{a} rare{b} :)", ["niche"] * (a in "aeimquy"))
        for a, b in zip(letters, letters[1:])
    ]
    background_docs = [("wave sand :)", ["sea"]), ("snow lift :)", ["ski"])] * 140
    rows = [
        make_status(status_id, 0, *doc)
        for status_id, doc in enumerate(
            frequent_tag_docs + rare_term_docs + background_docs
        )
    ]
    assigned_df = assign_topics(table(spark, "statuses", rows), topics=4)
    topic_ids = [
        topic_id
        for _, topic_id in collect_sorted_tuples(
            assigned_df.select("status_id", "topic_id")
        )
    ]
    assert topic_ids == [0] * 150 + [3] * 25 + [1, 2] * 140


def test_forecast_uses_full_history(spark):
    rows = [
        make_status(n, -SECONDS_PER_DAY * (n + 1), ":)", ["steady", "veteran"])
        for n in range(10)
    ]
    rows += [
        make_status(100 + n, -SECONDS_PER_DAY * (40 + n), ":)", ["veteran"])
        for n in range(20)
    ]
    forecasts = collect_sorted_tuples(
        forecast_smiles(table(spark, "statuses", rows), timestamp_at(0), hours_ahead=1)
    )
    assert [row[0] for row in forecasts] == ["steady", "veteran"]
    assert 0 < forecasts[0][3] < forecasts[1][3]


def test_ridge_solver_raises_on_non_convergence(spark, small_tables, monkeypatch):
    monkeypatch.setattr(ridge, "MAX_PASSES", 2)
    monkeypatch.setattr(ridge, "DIRECT_FEATURES", 0)
    with pytest.raises(ArithmeticError, match="did not converge"):
        ratings.rated_mood_model(spark, small_tables)


def test_large_top_n_preserves_window_limit_pushdown_for_other_jobs(spark, capsys):
    statuses_df = table(
        spark, "statuses", [make_status(1, 0, "# :)", [f"t{n}" for n in range(1100)])]
    )
    top_n_by_job = {1: "3", 2: "1001"}
    jobs = [
        {"job_id": job_id, "job_kind": "hourly", "top_n": top_n}
        for job_id, top_n in top_n_by_job.items()
    ]
    terms_df = table(
        spark,
        "track_terms",
        [{"job_id": j, "term": t} for j in top_n_by_job for t in "#:"],
    )
    ranked_df = rank_for_hourly_jobs(
        statuses_df, parse_hourly_jobs(table(spark, "job_settings", jobs)), terms_df
    )
    assert collect_sorted_tuples(ranked_df.groupBy("job_id").count()) == [
        (1, 3),
        (2, 1001),
    ]
    ranked_df.explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out


def test_rank_probabilities_match_exhaustive_subsample_enumeration(spark):
    status_specs = [
        (3, "a"),
        (2, "ab"),
        (2, "c"),
        (1, "bd"),
        (1, "ce"),
        (2, "f"),
        (1, "eg"),
        (1, "g"),
    ]
    top_n_probs = Counter()
    first_rank_probs = Counter()
    for sample_mask in product((True, False), repeat=len(status_specs)):
        smiles_by_tag = Counter(
            "".join(
                tags * smiles * is_sampled
                for (smiles, tags), is_sampled in zip(status_specs, sample_mask)
            )
        )
        for rank, tag in enumerate(
            sorted(smiles_by_tag, key=lambda tag: (-smiles_by_tag[tag], tag))[:2]
        ):
            probability = prod(
                0.75 if is_sampled else 0.25 for is_sampled in sample_mask
            )
            top_n_probs[tag] += probability
            first_rank_probs[tag] += probability * (rank == 0)
    rows = [
        make_status(n, 0, ":)" * smiles, tags)
        for n, (smiles, tags) in enumerate(status_specs)
    ]
    assert collect_sorted_tuples(
        estimate_rank_probabilities(
            table(spark, "statuses", rows), trials=5000, top_n=2
        )
    ) == [
        (
            timestamp_at(0),
            rank,
            tag,
            smiles,
            *(
                pytest.approx(probs[tag], abs=0.025)
                for probs in (top_n_probs, first_rank_probs)
            ),
        )
        for rank, tag, smiles in ((1, "a", 5), (2, "b", 3))
    ]


@pytest.mark.usefixtures("many_partitions")
def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(9000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    lookup_df = spark.range(8000).selectExpr("id AS key", "id + 1 AS value")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_salted(
            skewed_df, lookup_df, ["key"], ["id"], "left", rows_per_salt=100
        )
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            skewed_df.join(lookup_df, "key", "left")
        )
        partition_sizes = collect_sorted_tuples(
            joined_df.groupBy(spark_partition_id()).count()
        )
        assert max(size for _, size in partition_sizes) < 2000
