"""Ridge regression matches the closed-form solution of its normal equations."""

from random import Random

import numpy as np
import pytest

from grinboard.operators import blocks, ridge, skew
from grinboard.operators.ridge import fit_ridge
from grinboard.workspace import settings
from tests.support import make_dataframe, collect_sorted_tuples

EXAMPLE_SCHEMA = "example long, features array<string>, target double"


@pytest.fixture(
    autouse=True, params=[0, ridge.DIRECT_FEATURES], ids=["in steps", "directly"]
)
def either_solver(request, monkeypatch):
    monkeypatch.setattr(ridge, "DIRECT_FEATURES", request.param)


def test_weights_are_exact_with_salted_features_and_without_broadcasts(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    rng, feature_names = Random(3), "abcdef"
    feature_lists = [
        ["a", *rng.choices(feature_names, k=rng.randrange(4))] for _ in range(60)
    ]
    feature_lists += [[], None, [None]]
    targets = [rng.uniform(-2, 2) for _ in feature_lists]
    design_matrix = np.array(
        [
            [name in (features or []) for name in feature_names] + [1]
            for features in feature_lists
        ]
    )
    penalty_matrix = np.diag([2.5] * len(feature_names) + [0])
    solution = np.linalg.solve(
        design_matrix.T @ design_matrix + penalty_matrix, design_matrix.T @ targets
    )

    examples = make_dataframe(
        spark, EXAMPLE_SCHEMA, zip(range(len(feature_lists)), feature_lists, targets)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        model = fit_ridge(examples, penalty=2.5, tolerance=1e-11)
        weights = collect_sorted_tuples(model.weights)
        predictions = dict(collect_sorted_tuples(model.predict(examples)))
    assert [row[:2] for row in weights] == list(
        zip(feature_names, design_matrix.sum(axis=0))
    )
    assert [*(row[2] for row in weights), model.intercept] == pytest.approx(
        solution, abs=1e-9
    )
    assert predictions == pytest.approx(
        dict(enumerate(design_matrix @ solution)), abs=1e-9
    )


@pytest.mark.parametrize(
    "rows, mean",
    [
        ([], 0),
        ([(1, [], 1.0), (2, None, 2.0)], 1.5),
        ([(1, ["a"], 2.0), (2, ["b"], 2.0)], 2),
    ],
)
def test_predicts_mean_without_informative_features(spark, rows, mean):
    model = fit_ridge(
        make_dataframe(spark, EXAMPLE_SCHEMA, rows), penalty=1, tolerance=1e-6
    )
    unseen_examples = make_dataframe(
        spark, EXAMPLE_SCHEMA, [(7, ["a", "new"], None), (8, None, None)]
    )
    assert collect_sorted_tuples(model.predict(unseen_examples)) == [
        (7, mean),
        (8, mean),
    ]


def test_iterations_do_not_shuffle_every_feature_occurrence(
    spark, monkeypatch, shuffled_per_pass
):
    rng = Random(3)
    feature_names = [f"word{i}" for i in range(40)]
    rows = [
        (example_id, rng.sample(feature_names, 30), rng.uniform(-2, 2))
        for example_id in range(5000)
    ]
    design_matrix = np.array(
        [[name in features for name in feature_names] + [1] for _, features, _ in rows]
    )
    regularized_gram = design_matrix.T @ design_matrix + np.diag(
        [20] * len(feature_names) + [0]
    )
    solution = np.linalg.solve(
        regularized_gram, design_matrix.T @ [target for *_, target in rows]
    )

    monkeypatch.setattr(blocks, "BLOCK_ENTRIES", 25_000)
    shuffle_sizes = shuffled_per_pass(ridge, "_multiplied")
    examples = make_dataframe(spark, EXAMPLE_SCHEMA, rows)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        model = fit_ridge(examples, penalty=20, tolerance=1e-4)
        predictions = dict(collect_sorted_tuples(model.predict(examples)))
    assert predictions == pytest.approx(
        dict(enumerate(design_matrix @ solution)), abs=1e-4
    )
    assert bool(shuffle_sizes) == (ridge.DIRECT_FEATURES < len(feature_names))
    assert all(size < 30 * 5000 / 2 for size in shuffle_sizes)
