"""Graph algorithms implemented as iterative joins. Each iteration is saved to shared storage."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
)

from grinboard.operators.skew import (
    join_salted,
    salt_count,
    salted_in_place,
    explode_salts,
)
from grinboard.workspace import checkpoint, materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` by following its ``parent`` pointers.

    A root is a parent that never appears as a node. Nodes in or below a cycle have no root and are
    dropped. Uses pointer jumping, so a chain of a million edges takes twenty iterations.
    """
    pending = edges.select(
        "node",
        col("parent").alias("ancestor"),
        lit(1).cast("long").alias("depth"),
        lit(False).alias("at_root"),
    )
    resolved_dfs = []
    while True:
        all_nodes = reduce(DataFrame.unionByName, resolved_dfs, pending)
        next_hops = all_nodes.toDF(
            "ancestor", "next_ancestor", "next_depth", "next_at_root"
        )
        updated = materialize(
            join_salted(pending, next_hops, ["ancestor"], ["node"], "left").select(
                "node",
                coalesce("next_ancestor", "ancestor").alias("ancestor"),
                (col("depth") + coalesce("next_depth", lit(0))).alias("depth"),
                coalesce("next_at_root", lit(True)).alias("at_root"),
            )
        )
        resolved_dfs.append(updated.filter("at_root"))
        pending = updated.filter("NOT at_root")
        # Depths are contiguous, so if an iteration resolves no nodes, no later iteration will.
        if not updated.agg(bool_or("at_root") & ~bool_and("at_root")).first()[0]:
            resolved = reduce(DataFrame.unionByName, resolved_dfs)
            return resolved.select("node", col("ancestor").alias("root"), "depth")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with its ``component``.

    A component is identified by its minimum node. Each iteration hooks every node to its minimum
    neighbour and contracts the resulting trees to their roots. Any two iterations at least halve
    the number of nodes that still have edges.
    """
    edges = materialize(edges.select("a", "b"))
    nodes = edges.select(explode(array("a", "b")).alias("node")).distinct()
    edges = edges.filter(col("a") != col("b"))
    contractions = []
    while not edges.isEmpty():
        parents = edges.groupBy(greatest("a", "b").alias("node")).agg(
            F.min(least("a", "b")).alias("parent")
        )
        contractions.append(roots := find_roots(parents))
        a_contracted = _replace_with_roots(edges, "a", roots)
        contracted = _replace_with_roots(
            a_contracted, "b", roots, edges.groupBy("b").count()
        )
        edges = materialize(contracted.filter(col("a") != col("b")).distinct())
    if not contractions:
        return nodes.withColumn("component", col("node"))
    # A node is contracted at most once, so the union of all contractions is a shallow forest.
    roots = reduce(DataFrame.union, contractions)
    if len(contractions) > 1:
        roots = find_roots(roots.withColumnRenamed("root", "parent"))
    component = coalesce("root", "node").alias("component")
    return nodes.join(roots, "node", "left").select("node", component)


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the ``rank`` of each ``node``, given one ``weight`` per ``source``-``target`` edge.

    Ranks start uniform and always sum to 1: dangling nodes distribute their rank over all nodes.

    Uniformly redistributed mass propagates the same way as the initial ranks. The result is thus a
    weighted sum of per-hop contributions, where contribution ``k`` is the distribution of one unit
    of mass per node after ``k`` hops. Each contribution contains only the nodes it reaches, and no
    iteration has to wait for a global aggregate.
    """
    edges = materialize(edges.withColumnRenamed("source", "node"))
    out_weights = materialize(
        edges.groupBy("node").agg(
            F.sum("weight").alias("total"), salt_count(count("*"))
        )
    )
    transitions = (
        edges.join(out_weights, "node")
        .select(
            "node", "salts", "target", (col("weight") / col("total")).alias("share")
        )
        .join(
            out_weights.select("node", "salts").toDF("target", "target_salts"),
            "target",
            "left",
        )
    )
    start_nodes = nodes.join(out_weights, "node", "left")
    contributions = [
        checkpoint(start_nodes.select("node", "salts", lit(1.0).alias("amount")))
    ]
    with salted_in_place(transitions, "node", spread_by="target") as salted_transitions:
        for _ in range(iterations):
            next_contribution = (
                salted_transitions.join(
                    explode_salts(contributions[-1]), ["node", "salt"]
                )
                .groupBy(
                    col("target").alias("node"), col("target_salts").alias("salts")
                )
                .agg(F.sum(col("amount") * col("share")).alias("amount"))
            )
            contributions.append(checkpoint(next_contribution))
    return _sum_rank_contributions(contributions, damping)


def _sum_rank_contributions(
    contributions: list[DataFrame], damping: float
) -> DataFrame:
    hop_dfs = (df.withColumn("wave", lit(hop)) for hop, df in enumerate(contributions))
    amounts = reduce(DataFrame.union, hop_dfs)
    totals = dict(amounts.groupBy("wave").sum("amount").collect())
    weights = []
    for _ in contributions:
        # Damp each weight and shift it by one hop; the new hop-0 weight restores the lost mass.
        damped = [damping * weight for weight in weights]
        retained_mass = sum(
            weight * totals.get(hop, 0) for hop, weight in enumerate(damped, 1)
        )
        weights = [(1 - retained_mass) / totals.get(0, 1), *damped]
    weighted_amount = col("amount") * get(lit(weights), "wave")
    return amounts.groupBy("node").agg(F.sum(weighted_amount).alias("rank"))


def _replace_with_roots(
    df: DataFrame, column: str, roots: DataFrame, key_counts: DataFrame | None = None
) -> DataFrame:
    root_lookup = roots.select(col("node").alias(column), "root")
    joined = join_salted(df, root_lookup, [column], df.columns, "left", key_counts)
    return joined.withColumn(column, coalesce("root", column)).select(df.columns)
