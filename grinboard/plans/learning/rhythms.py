"""Cluster hashtags by the time of day at which they are used."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    bit_xor,
    col,
    count,
    count_if,
    lit,
    struct,
    xxhash64,
    zip_with,
)

from grinboard.functions.time import hour_of_day
from grinboard.operators.deliveries import explode_hashtags, tagged_statuses
from grinboard.options import require_at_least
from grinboard.sources.tables import read_statuses
from grinboard.workspace import materialize

_HOURS = range(24)


def build_daily_profiles(statuses: DataFrame, min_statuses: int = 10) -> DataFrame:
    """Build each hashtag's ``profile``: the share of its statuses created in each UTC hour of day.

    Hashtags with fewer than ``min_statuses`` statuses are excluded.
    """
    shares = [count_if(col("hour") == hour) / count("*") for hour in _HOURS]
    return (
        explode_hashtags(
            tagged_statuses(statuses, hour_of_day("created_at").alias("hour"))
        )
        .groupBy("hashtag")
        .agg(count("*").alias("statuses"), array(*shares).alias("profile"))
        .filter(col("statuses") >= min_statuses)
    )


def cluster_profiles(profiles: DataFrame, clusters: int = 4) -> DataFrame:
    """Run k-means on the profiles, numbering ``cluster_id`` from 0 by each cluster's first hashtag.

    Clusters are initialized by each hashtag's peak period of the day rather than from random
    centroids, so the result is deterministic and never worse than that grouping. Iteration stops
    when the cluster assignments no longer change.
    """
    require_at_least(1, clusters=clusters)
    profiles = materialize(profiles)
    cluster = _peak_period_index(clusters)
    seen_memberships = []
    mean_profile = array(*(avg(col("profile")[hour]) for hour in _HOURS))
    membership_hash = bit_xor(xxhash64("hashtag"))
    while True:
        cluster_stats = (
            profiles.groupBy(cluster).agg(mean_profile, membership_hash).collect()
        )
        if (
            not cluster_stats
            or (memberships := {row[2] for row in cluster_stats}) in seen_memberships
        ):
            break
        seen_memberships.append(memberships)
        cluster = _nearest_centroid(sorted(row[1] for row in cluster_stats))

    assigned = profiles.withColumn("cluster", cluster)
    first_hashtags = (
        assigned.groupBy("cluster").agg(F.min("hashtag").alias("first")).collect()
    )
    cluster_order = lit(
        [row.cluster for row in sorted(first_hashtags, key=lambda row: row.first)]
    )
    cluster_id = array_position(cluster_order.cast("array<long>"), col("cluster")) - 1
    return assigned.select(
        "hashtag", "statuses", cluster_id.cast("int").alias("cluster_id")
    )


def hashtag_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every hashtag with at least ten statuses to one of four daily usage patterns."""
    return cluster_profiles(build_daily_profiles(read_statuses(spark, data_dir)))


def _peak_period_index(num_periods: int) -> Column:
    shares = [lit(0.0)] * num_periods
    for hour in _HOURS:
        shares[hour * num_periods // 24] += col("profile")[hour]
    return _argmin([-share for share in shares])


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        squared_diffs = zip_with(
            "profile", lit(centroid), lambda a, b: (a - b) * (a - b)
        )
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return _argmin([squared_distance(centroid) for centroid in centroids])


def _argmin(values: list[Column]) -> Column:
    indexed_values = (
        struct(value.alias("value"), lit(index).alias("index"))
        for index, value in enumerate(values)
    )
    return array_min(array(*indexed_values))["index"]
