"""Time-based train/test split: models train on earlier statuses and are applied to later ones."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from grinboard.functions.time import timestamp_literal
from grinboard.operators.deliveries import deduplicate_deliveries
from grinboard.workspace import materialize

# Default training cutoff for the entry points that take a data directory.
TRAINING_END = datetime(2024, 4, 1, tzinfo=timezone.utc)


def split_train_test(
    statuses: DataFrame,
    cutoff: datetime,
    *columns: Column | str,
    where: Column,
    targets: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate statuses and split them into those created before ``cutoff`` and from then on.

    If given, ``targets`` must have at most one row per status. Its columns are joined in, and
    training statuses without a target are dropped before materialization.
    """
    is_past = (col("created_at") < timestamp_literal(cutoff)).alias("is_past")
    deduplicated = deduplicate_deliveries(statuses, is_past, *columns, where=where)
    if targets is not None:
        joined = deduplicated.join(
            targets.withColumn("has_target", lit(True)), "status_id", "left"
        )
        deduplicated = joined.filter("has_target OR NOT is_past").drop("has_target")
    dataset = materialize(deduplicated)
    return dataset.filter("is_past"), dataset.filter("NOT is_past")
