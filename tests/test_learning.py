"""Tests for the ML models: performance on held-out statuses and absence of data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from grinboard.functions.smiles import ALL_SMILES
from grinboard.plans.authors.automation import rank_by_discounted_smiles, score_accounts
from grinboard.plans.learning import topics
from grinboard.plans.learning.forecast import forecast_smiles
from grinboard.plans.learning.happy_words import score_new_statuses
from grinboard.plans.learning.holdout import TRAINING_END
from grinboard.plans.learning.ratings import marker_weight_fit, predict_ratings
from grinboard.plans.learning.rhythms import hashtag_rhythm_clusters
from grinboard.plans.learning.suggestions import (
    attribute_smiles,
    suggest_for_new_statuses,
)
from grinboard.plans.learning.topics import assign_topics, describe_topics
from tests.support import (
    deduplicate_statuses,
    make_dataframe,
    hashtags_of,
    read_rows,
    collect_dicts,
    smiles_of,
    make_status,
    table,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def deliveries(medium_tables):
    return read_rows(medium_tables, "statuses")


def is_after_training_period(row) -> bool:
    return row["created_at"] >= TRAINING_END


def is_english_text(row) -> bool:
    return row["lang"] == "en" and row["text"] is not None


def compute_mean_ratings(data_dir) -> dict[int, float]:
    ratings = (
        pd.DataFrame(read_rows(data_dir, "mood_ratings")).dropna().drop_duplicates()
    )
    return ratings.groupby("status_id")["rating"].mean().to_dict()


def test_words_predict_smiles_without_label_leakage(spark, deliveries):
    def compute_scores(rows):
        return collect_sorted_tuples(
            score_new_statuses(table(spark, "statuses", rows), TRAINING_END)
        )

    def remove_holdout_smiles(row):
        text = row["text"]
        for smile in ALL_SMILES if text and is_after_training_period(row) else ():
            text = text.replace(smile, " ")
        return {**row, "text": text}

    status_ids, has_smile, scores = map(np.array, zip(*compute_scores(deliveries)))
    holdout_rows = [
        row
        for row in deduplicate_statuses(deliveries)
        if is_after_training_period(row) and is_english_text(row)
    ]
    assert status_ids.tolist() == sorted(row["status_id"] for row in holdout_rows)
    assert 0 <= scores.min() and scores.max() <= 1
    area_under_curve = np.mean(scores[has_smile, None] > scores[~has_smile])
    assert area_under_curve >= 0.68
    assert [
        row[2] for row in compute_scores(map(remove_holdout_smiles, deliveries))
    ] == pytest.approx(scores)


def test_predicted_ratings_beat_mean_baseline_without_label_leakage(
    spark, medium_tables, deliveries
):
    def predict(rows):
        statuses_df = table(spark, "statuses", deliveries)
        ratings_df = table(spark, "mood_ratings", rows)
        return collect_sorted_tuples(
            predict_ratings(statuses_df, ratings_df, TRAINING_END)
        )

    targets = compute_mean_ratings(medium_tables)
    ratings = read_rows(medium_tables, "mood_ratings")
    rows_with_text = [
        row for row in deduplicate_statuses(deliveries) if row["text"] is not None
    ]
    holdout_ids = {
        row["status_id"] for row in rows_with_text if is_after_training_period(row)
    }
    train_ids = {row["status_id"] for row in rows_with_text} - holdout_ids
    result = predict(ratings)
    assert [row[:2] for row in result] == [
        (i, targets.get(i)) for i in sorted(holdout_ids)
    ]
    assert all(-2 <= predicted <= 2 for *_, predicted in result)

    actual, predicted = np.array([row[1:] for row in result if row[1] is not None]).T
    train_mean = np.mean(
        [targets[status_id] for status_id in train_ids & targets.keys()]
    )
    assert np.linalg.norm(actual - predicted) <= 0.9 * np.linalg.norm(
        actual - train_mean
    )

    masked_result = predict(
        [row for row in ratings if row["status_id"] not in holdout_ids]
    )
    assert [row[2] for row in masked_result] == pytest.approx(
        [row[2] for row in result], abs=1e-6
    )


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_marker_weights_match_closed_form_ridge_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    targets = compute_mean_ratings(data_dir)
    statuses = deduplicate_statuses(read_rows(data_dir, "statuses"))
    rated_rows = [
        row
        for row in statuses
        if row["status_id"] in targets and row["text"] is not None
    ]
    known_markers = {row["marker"] for row in read_rows(data_dir, "mood_markers")} - {
        ""
    }
    markers = sorted(
        marker
        for marker in known_markers
        if any(marker in row["text"] for row in rated_rows)
    )

    features = np.array(
        [[marker in row["text"] for marker in markers] + [1] for row in rated_rows]
    )
    penalty = np.diag([1] * len(markers) + [0])
    ratings = [targets[row["status_id"]] for row in rated_rows]
    *weights, intercept = np.linalg.solve(
        features.T @ features + penalty, features.T @ ratings
    )

    result = collect_sorted_tuples(marker_weight_fit(spark, data_dir))
    assert [row[:2] for row in result] == list(zip(markers, features.sum(axis=0)))
    assert [row[2] for row in result] == pytest.approx(weights, abs=1e-9)
    assert [row[3] for row in result] == pytest.approx(
        [intercept] * len(markers), abs=1e-9
    )


def test_forecasts_match_or_beat_naive_baselines_without_lookahead(spark, deliveries):
    def forecast(rows):
        return collect_sorted_tuples(
            forecast_smiles(table(spark, "statuses", rows), TRAINING_END)
        )

    counts = Counter(
        (hashtag, row["created_at"].replace(minute=0, second=0))
        for row in filter(smiles_of, deduplicate_statuses(deliveries))
        for hashtag in hashtags_of(row)
    )
    result = forecast(deliveries)
    squared_errors = np.zeros(3)
    for hashtag, hour, actual, predicted in result:
        assert actual == counts[hashtag, hour] and predicted >= 0
        lagged_counts = [
            counts[hashtag, hour - timedelta(hours=lag)] for lag in range(1, 25)
        ]
        squared_errors += (
            np.array([predicted, lagged_counts[-1], np.mean(lagged_counts)]) - actual
        ) ** 2
    assert squared_errors[0] <= min(squared_errors[1:])
    train_counts = Counter(
        hashtag for hashtag, hour in counts.elements() if hour < TRAINING_END
    )
    assert len(result) == 24 * sum(total >= 10 for total in train_counts.values())

    noon = TRAINING_END + timedelta(hours=12)
    truncated_result = forecast([row for row in deliveries if row["created_at"] < noon])
    assert [row[3] for row in truncated_result if row[1] <= noon] == pytest.approx(
        [row[3] for row in result if row[1] <= noon]
    )


def test_suggestions_beat_popularity_baseline_without_label_leakage(spark, deliveries):
    def suggest(rows):
        suggestions_df = suggest_for_new_statuses(
            table(spark, "statuses", rows), TRAINING_END
        )
        return dict(
            collect_sorted_tuples(suggestions_df.select("status_id", "suggested"))
        )

    def remove_holdout_hashtags(row):
        if not (is_after_training_period(row) and row["text"]):
            return row
        tokens = [token for token in row["text"].split() if "#" not in token]
        return {**row, "text": " ".join(tokens), "entities": None}

    english_rows = list(filter(is_english_text, deduplicate_statuses(deliveries)))
    train_counts = Counter(
        tag
        for row in english_rows
        if not is_after_training_period(row)
        for tag in hashtags_of(row)
    )
    actual = {
        row["status_id"]: hashtags_of(row)
        for row in english_rows
        if is_after_training_period(row)
    }
    suggestions = suggest(deliveries)
    assert suggestions.keys() == actual.keys()
    assert all(
        len(train_counts.keys() & hashtags) == len(hashtags) == 3
        for hashtags in suggestions.values()
    )

    top_hashtags = {hashtag for hashtag, _ in train_counts.most_common(3)}
    hits = sum(
        not hashtags.isdisjoint(suggestions[i]) for i, hashtags in actual.items()
    )
    assert hits >= 1.5 * sum(
        not hashtags.isdisjoint(top_hashtags) for hashtags in actual.values()
    )
    assert suggest(map(remove_holdout_hashtags, deliveries)) == suggestions


def test_attributes_untagged_smiles_to_top_suggestion(spark):
    suggestions_df = make_dataframe(
        spark,
        "hashtags array<string>, suggested array<string>, smiles long",
        [(["sun"], ["sea"], 1), ([], ["sun", "sea"], 2), ([], ["sea"], 0), ([], [], 5)],
    )
    assert collect_sorted_tuples(attribute_smiles(suggestions_df)) == [("sun", 1, 2, 1)]


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_rhythm_cluster_inertia_does_not_exceed_quarter_day_baseline(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for row in deduplicate_statuses(read_rows(data_dir, "statuses")):
        for hashtag in hashtags_of(row):
            hourly_counts[hashtag][row["created_at"].hour] += 1
    frequent_hashtags = sorted(
        (tag, counts.sum())
        for tag, counts in hourly_counts.items()
        if counts.sum() >= 10
    )
    profiles = np.array(
        [hourly_counts[hashtag] / total for hashtag, total in frequent_hashtags]
    )

    def compute_inertia(labels):
        clusters = [profiles[np.array(labels) == label] for label in set(labels)]
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    result = collect_sorted_tuples(hashtag_rhythm_clusters(spark, data_dir))
    labels = [cluster_id for *_, cluster_id in result]
    assert [row[:2] for row in result] == frequent_hashtags
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3][: len(set(labels))]
    assert (
        compute_inertia(labels)
        <= compute_inertia(profiles.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)) + 1e-9
    )


def test_topic_model_separates_unrelated_subjects(spark):
    rng = Random(1)
    vocab_by_subject = {
        subject: [subject + suffix for suffix in "abcdefghijkl"]
        for subject in ("sea", "ski", "tea")
    }
    rows = [
        make_status(-1, 0, ":)"),
        make_status(-2, 0, "no smile"),
        make_status(-3, 0, None, None),
    ]
    for index in range(240):
        subject = rng.choice(list(vocab_by_subject))
        text = " ".join(rng.sample(vocab_by_subject[subject], 6)) + " :)"
        rows.append(make_status(index, index * 60, text, [subject]))

    statuses_df = table(spark, "statuses", rows * 2)
    assignments_df = assign_topics(statuses_df, topics=8)
    assert collect_sorted_tuples(
        assign_topics(statuses_df.repartition(5), topics=8)
    ) == collect_sorted_tuples(assignments_df)

    hourly_topics = collect_dicts(describe_topics(assignments_df, leading=3))
    assert (
        sum(row["statuses"] for row in hourly_topics)
        == sum(row["smiles"] for row in hourly_topics)
        == 241
    )
    labelled_topics = [row for row in hourly_topics if row["words"]]
    assert {row["hashtags"][0] for row in labelled_topics} == vocab_by_subject.keys()
    pure_topics = [
        row
        for row in labelled_topics
        if {word[:3] for word in row["words"]} == {*row["hashtags"]}
    ]
    assert sum(row["statuses"] for row in pure_topics) >= 0.9 * 240


def test_topics_span_languages_and_include_untagged_statuses(spark):
    texts = {
        ("sea", "en"): "wave sand :)",
        ("sea", "de"): "welle strand :)",
        ("ski", "en"): "snow lift :)",
        ("ski", "de"): "schnee piste :)",
    }
    rows = [
        make_status(index, 0, text, [subject] if index < 20 else [], lang=lang)
        for index, ((subject, lang), text) in enumerate([*texts.items()] * 10)
    ]
    assignments_df = assign_topics(table(spark, "statuses", rows), topics=2)
    topic_ids = [
        topic_id
        for _, topic_id in collect_sorted_tuples(
            assignments_df.select("status_id", "topic_id")
        )
    ]
    assert topic_ids == [0, 0, 1, 1] * 10


def test_topic_model_iteration_shuffles_terms_instead_of_occurrences(
    spark, shuffled_per_pass
):
    rng = Random(1)
    vocab = [a + b for a in "abcde" for b in "abcdefgh"]
    rows = [
        make_status(n, 0, " ".join(rng.sample(vocab, 30)) + " :)") for n in range(5000)
    ]
    shuffle_record_counts = shuffled_per_pass(topics, "_term_scores")
    assignments_df = assign_topics(
        table(spark, "statuses", rows), topics=2, tolerance=0.1
    )
    assert assignments_df.where("topic_id >= 0").count() == 5000
    assert 0 < max(shuffle_record_counts) < 30 * 5000 / 2


@pytest.fixture
def accounts(spark):
    """Return statuses from a scheduled bot repeating one text, an irregular human and a new user."""
    rng = Random(1)
    bot_rows = [
        make_status(n, n * 1200, f"offer {n} :):)", ["shop"], author_id=1)
        for n in range(144)
    ]
    human_rows = [
        make_status(
            1000 + n,
            rng.randrange(30) * 86400 + rng.randrange(40_000),
            "".join(rng.choices("abcdef", k=9)) + ":)" * rng.choice((0, 0, 1, 3)),
            author_id=2,
        )
        for n in range(100)
    ]
    new_user_rows = [
        make_status(2000, 0, ":):):)", ["sun"], author_id=3),
        make_status(2001, 0, None, author_id=3),
    ]
    return table(spark, "statuses", (bot_rows + human_rows + new_user_rows) * 2)


def test_automation_score_is_high_for_bot_and_low_for_humans(accounts):
    scores = {row["author_id"]: row for row in collect_dicts(score_accounts(accounts))}
    assert {author: row["statuses"] for author, row in scores.items()} == {
        1: 144,
        2: 100,
        3: 2,
    }
    assert scores[1]["score"] > 0.8
    assert scores[1]["regularity"] == pytest.approx(1)
    assert scores[1]["repetition"] == pytest.approx(143 / 144)
    assert all(0 <= scores[author]["score"] < 0.2 for author in (2, 3))


def test_most_active_sample_account_has_highest_automation_score(spark, deliveries):
    ((most_active_id, _),) = Counter(
        row["author_id"] for row in deliveries
    ).most_common(1)
    scores_df = score_accounts(table(spark, "statuses", deliveries))
    scores = dict(collect_sorted_tuples(scores_df.select("author_id", "score")))
    assert max(scores, key=scores.get) == most_active_id
    assert np.median(list(scores.values())) < 0.1 < 0.5 < scores[most_active_id]


def test_discounting_ranks_human_above_bot(accounts):
    ranking_df = rank_by_discounted_smiles(accounts, score_accounts(accounts))
    first_hour_rows = collect_sorted_tuples(
        ranking_df.select("hour_start", "place", "hashtag", "smiles")
    )[:2]
    assert [row[1:] for row in first_hour_rows] == [(1, "sun", 3), (2, "shop", 6)]
