"""Community detection with a parallel Louvain method (Blondel et al., 2008).

Modularity rewards an edge only for weight beyond that expected from the degrees of its endpoints,
so a highly connected hub does not collapse the graph into a single community.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from grinboard.operators.skew import (
    join_salted,
    salt_count,
    salted_in_place,
    explode_salts,
)
from grinboard.workspace import delete_materialized, materialize


def find_communities(edges: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Assign each ``node`` a ``community``, given undirected edges ``a``-``b`` with a ``weight``.

    Nodes move between communities until the total potential modularity gain is below ``tolerance``.
    Communities are then aggregated into the nodes of the next level, until a level yields no
    improvement. A final refinement pass lets the original nodes change community.
    """
    if tolerance <= 0:
        raise ValueError(f"tolerance must be positive, got {tolerance}")
    both_directions = arrays_zip(
        array("a", "b").alias("node"), array("b", "a").alias("neighbour")
    )
    original_edges = level_edges = _merge_parallel_edges(
        edges.select(inline(both_directions), "weight")
    )
    total_weight = level_edges.agg(F.sum("weight")).first()[0]
    membership = nodes = _init_singleton_communities(level_edges)
    if not total_weight:
        return membership.select("node", "community")
    while (
        labels := _move_nodes(level_edges, nodes, total_weight, tolerance)
    ) is not nodes:
        membership = materialize(_relabel(membership, "community", "node", labels))
        source_relabelled = materialize(
            _relabel(level_edges, "node", "neighbour", labels)
        )
        level_edges = _merge_parallel_edges(
            _relabel(source_relabelled, "neighbour", "node", labels)
        )
        nodes = _init_singleton_communities(level_edges)
    return _move_nodes(original_edges, membership, total_weight, tolerance).select(
        "node", "community"
    )


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    degrees = edges.groupBy("node").agg(
        F.sum("weight").alias("degree"), salt_count(F.count("*"))
    )
    return materialize(degrees.withColumn("community", col("node")))


def _move_nodes(
    edges: DataFrame, labels: DataFrame, total_weight: float, tolerance: float
) -> DataFrame:
    """Return improved labels, or the same ``labels`` object if the gain is below ``tolerance``.

    Nodes are hashed into buckets and only one bucket moves per sweep, so that neighbours do not
    keep swapping communities. The number of buckets grows whenever a sweep lowers modularity.
    """
    non_loop_edges = edges.filter(col("node") != col("neighbour"))
    neighbour_degrees = labels.select(
        col("node").alias("neighbour"), col("degree").alias("own_degree")
    )
    enriched = join_salted(
        non_loop_edges, labels.select("node", "salts"), ["node"], ["neighbour"]
    )
    edge_counts = edges.groupBy("neighbour").count()
    enriched = join_salted(
        enriched, neighbour_degrees, ["neighbour"], ["node"], sizes=edge_counts
    )
    num_buckets, prev_modularity = 2, float("-inf")
    with salted_in_place(enriched, "node", spread_by="neighbour") as salted_edges:
        for sweep in count():
            can_move = (
                pmod(xxhash64("node", lit(sweep // num_buckets)), num_buckets)
                == sweep % num_buckets
            )
            new_labels, modularity, potential_gain = _sweep(
                salted_edges, labels, total_weight, can_move
            )
            if potential_gain < tolerance:
                return new_labels if sweep else labels
            if sweep:
                delete_materialized(labels)
            num_buckets += modularity < prev_modularity
            labels, prev_modularity = new_labels, modularity


def _sweep(
    salted_edges: DataFrame, labels: DataFrame, total_weight: float, can_move: Column
) -> tuple[DataFrame, float, float]:
    """Return the new labels, current modularity (up to a constant) and total potential gain."""
    volumes = labels.groupBy("community").agg(
        F.sum("degree").alias("volume"), F.count("*").alias("count")
    )
    labels_with_volume = materialize(
        join_salted(labels, volumes, ["community"], ["node"], sizes=volumes)
    )
    candidates = salted_edges.join(
        explode_salts(labels_with_volume), ["node", "salt"]
    ).selectExpr(
        "neighbour AS node", "own_degree AS degree", "community", "volume", "weight"
    )
    # The salts column is non-null only for a node's current community.
    is_current = col("salts").isNotNull()
    other_volume = col("volume") - when(is_current, col("degree")).otherwise(0)
    gain = (
        col("weight") - col("degree") * (other_volume / total_weight)
    ) / total_weight
    metrics = Observation()
    new_labels = materialize(
        candidates.unionByName(
            labels_with_volume.drop("count").withColumn("weight", lit(0)), True
        )
        .groupBy("node", "degree", "community", "volume")
        .agg(F.sum("weight").alias("weight"), F.max("salts").alias("salts"))
        .withColumn("option", struct(gain.alias("worth"), is_current, "community"))
        .groupBy("node", "degree")
        .agg(
            F.max("salts").alias("salts"),
            F.max("option").alias("best"),
            F.max(when(is_current, col("option"))).alias("own"),
        )
        .observe(
            metrics, F.sum("own.worth").alias("own"), F.sum("best.worth").alias("best")
        )
        .withColumn("chosen", when(can_move, col("best")).otherwise(col("own")))
        .select("node", "degree", "salts", "chosen.community")
    )
    delete_materialized(labels_with_volume)
    return (
        new_labels,
        metrics.get["own"],
        2 * (metrics.get["best"] - metrics.get["own"]),
    )


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))
    )


def _relabel(df: DataFrame, column: str, salt_by: str, labels: DataFrame) -> DataFrame:
    mapping = labels.select(col("node").alias(column), col("community").alias("label"))
    joined = join_salted(df, mapping, [column], [salt_by])
    return joined.withColumn(column, col("label")).select(df.columns)
