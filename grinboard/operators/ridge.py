"""Ridge regression on binary features.

Weights are stored as a table with one row per feature, so the vocabulary need not fit on one
machine. The normal equations are solved by conjugate gradients with a diagonal preconditioner,
using the Chronopoulos and Gear (1989) variant so that each iteration takes one pass and returns
three scalars to the driver. Examples stay in their blocks, so an iteration shuffles only features,
never example-feature pairs. For small vocabularies, the equations are aggregated in one pass and
solved directly, with the same result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    get,
    lit,
    sort_array,
    xxhash64,
)

from grinboard.operators.blocks import Block, PackedSets, pack_sets
from grinboard.workspace import delete_materialized, materialize

# The solver fails if it has not converged after this many passes over the examples.
MAX_PASSES = 5_000
# Feature limit for the direct solver. The normal equations take 8 MB at this size.
DIRECT_FEATURES = 1_000


@dataclass(frozen=True)
class RidgeModel:
    """A fitted model. ``weights`` holds each ``feature``, its example ``count`` and ``weight``."""

    weights: DataFrame
    intercept: float

    def predict(self, examples: DataFrame) -> DataFrame:
        """Return a ``prediction`` for each ``example``. Unseen ``features`` contribute 0."""
        intercept = self.intercept
        id_type = examples.schema["example"].dataType.simpleString()

        def predict_block(block: Block) -> pa.Table:
            totals = block.row_sums(block.values["weight"].to_numpy())
            return pa.table({"example": block.ids, "prediction": totals + intercept})

        weights = self.weights.select("feature", "weight")
        return _pack_feature_sets(examples).apply(
            weights, predict_block, f"example {id_type}, prediction double"
        )


def fit_ridge(examples: DataFrame, penalty: float, tolerance: float) -> RidgeModel:
    """Minimize the squared error on ``target`` plus ``penalty`` times the sum of squared weights.

    ``examples`` must be materialized, with a unique ``example`` id and a ``features`` array. The
    intercept is not penalized and no scaling is applied. Empty input gives a model that predicts 0.
    Fitting stops when the gradient falls to ``tolerance`` times its initial norm, and raises
    ``ArithmeticError`` if it does not converge.
    """
    if penalty <= 0 or tolerance <= 0:
        raise ValueError("penalty and tolerance must be positive")
    num_rows, mean = examples.agg(
        F.count("*"), coalesce(avg("target"), lit(0.0))
    ).first()
    occurrences = _explode_features(examples, "target").filter(
        col("feature").isNotNull()
    )
    features = materialize(
        occurrences.groupBy("feature").agg(
            F.count("*").alias("count"),
            F.sum(col("target") - mean).alias("residual"),
            lit(0.0).alias("weight"),
        )
    )
    if (num_features := features.count()) > DIRECT_FEATURES:
        with _pack_feature_sets(examples).in_place() as feature_sets:
            features = _solve_iteratively(
                feature_sets, features, num_rows, penalty, tolerance
            )
    elif num_features:
        features = _solve_directly(occurrences, features, num_rows, penalty)
    mean_score = (
        features.agg(F.sum(col("count") * col("weight") / num_rows)).first()[0] or 0.0
    )
    return RidgeModel(features.select("feature", "count", "weight"), mean - mean_score)


def _pack_feature_sets(examples: DataFrame) -> PackedSets:
    return pack_sets(examples, "example", "features", "feature")


def _explode_features(examples: DataFrame, *columns: str) -> DataFrame:
    feature = explode_outer(array_distinct("features")).alias("feature")
    return examples.select("example", feature, *columns)


def _solve_directly(
    uses: DataFrame, features: DataFrame, num_rows: int, penalty: float
) -> DataFrame:
    """Solve the normal equations on the driver and return ``features`` with the fitted ``weight``.

    ``uses`` holds example-feature pairs. Examples with identical features are aggregated first.
    """
    feature_hash = xxhash64("feature")
    feature_stats = sorted(features.select(feature_hash, "count", "residual").collect())
    hashes, counts, residuals = (list(column) for column in zip(*feature_stats))
    feature_index = (array_position(lit(hashes), feature_hash) - 1).cast("int")
    gram_entries = (
        uses.groupBy("example")
        .agg(sort_array(collect_list(feature_index)).alias("places"))
        .groupBy("places")
        .count()
        .withColumn("row", explode("places"))
        .withColumn("column", explode("places"))
        .groupBy("row", "column")
        .sum("count")
        .toArrow()
    )
    row, column, cooccurrences = (values.to_numpy() for values in gram_entries.columns)
    matrix = penalty * np.eye(len(hashes)) - np.outer(
        counts, np.divide(counts, num_rows)
    )
    matrix[row, column] += cooccurrences
    weights = np.linalg.solve(matrix, residuals).tolist()
    return features.withColumn("weight", get(lit(weights), feature_index))


def _solve_iteratively(
    feature_sets: PackedSets,
    features: DataFrame,
    num_rows: int,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Run preconditioned conjugate gradients and return ``features`` with the fitted ``weight``.

    Centring the features eliminates the intercept from the equations. It would also make the matrix
    dense, so it is applied after each product instead, as a multiple of the feature counts.
    """
    count = col("count")
    preconditioned_residual = col("residual") / (
        count * (1 - count / num_rows) + penalty
    )
    state = features.withColumns({"direction": lit(0.0), "image": lit(0.0)})
    prev_state = None
    threshold = None
    prev_sq_norm = float("inf")
    step_size = 1.0
    for _ in range(MAX_PASSES):
        materialized, metrics = _multiplied(
            feature_sets, state, preconditioned_residual, penalty
        )
        if prev_state is not None:
            delete_materialized(prev_state)
        sq_norm = metrics["gradient"]
        shift = metrics["total"] / num_rows
        threshold = tolerance**2 * sq_norm if threshold is None else threshold
        if sq_norm <= threshold:
            return materialized
        beta = sq_norm / prev_sq_norm
        curvature = (
            metrics["curvature"] - shift * metrics["total"] - beta * sq_norm / step_size
        )
        prev_state = materialized
        prev_sq_norm = sq_norm
        step_size = sq_norm / curvature
        direction = preconditioned_residual + beta * col("direction")
        direction_product = col("product") - shift * count + beta * col("image")
        state = materialized.withColumns(
            {
                "direction": direction,
                "image": direction_product,
                "weight": col("weight") + step_size * direction,
                "residual": col("residual") - step_size * direction_product,
            }
        ).drop("product")
    raise ArithmeticError(f"the regression did not converge in {MAX_PASSES} passes")


def _multiplied(
    feature_sets: PackedSets, state: DataFrame, vector: Column, penalty: float
) -> tuple[DataFrame, dict]:
    """Multiply the regularized Gram matrix by ``vector``.

    Return the materialized state with a ``product`` column, and the dot products the solver needs.
    """
    vector_df = state.select("feature", vector.alias("step"))
    products = (
        feature_sets.apply(vector_df, _block_product, "feature string, product double")
        .groupBy("feature")
        .agg(F.sum("product").alias("product"))
    )
    observation = Observation()
    materialized = materialize(
        products.join(state, "feature")
        .withColumn("product", col("product") + penalty * vector)
        .observe(
            observation,
            F.sum(vector * col("residual")).alias("gradient"),
            F.sum(vector * col("product")).alias("curvature"),
            F.sum(vector * col("count")).alias("total"),
        )
    )
    return materialized, observation.get


def _block_product(block: Block) -> pa.Table:
    scores = block.row_sums(block.values["step"].to_numpy())
    return pa.table(
        {"feature": block.values["feature"], "product": block.key_sums(scores)}
    )
