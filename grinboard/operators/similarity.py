"""Jaccard set similarity self-join that avoids comparing all pairs.

Uses prefix filtering (Chaudhuri et al., 2006) with two-member signatures. Each set's members are
sorted by ascending frequency. Two similar sets overlap enough that their first ``2k`` shared
members lie in a short prefix of both lists. Hashed into ``k`` bins, those members form at least
``k`` same-bin pairs, or signatures. Sets are compared only if they share that many signatures.
A very frequent member sorts last in every list and cannot produce a candidate on its own, so it
does not pair up all the sets that contain it. There are no false negatives.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from grinboard.operators.ordering import number_rows
from grinboard.operators.skew import join_salted
from grinboard.workspace import materialize

# Sets that share a signature are salted into groups of about this size, one task per group.
STRIP_SIZE = 512


def find_similar_sets(
    memberships: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return set pairs ``a < b`` with ``similarity >= threshold`` and their ``shared`` count.

    ``memberships`` has one ``set`` and ``member`` per row. Sets with fewer than ``min_size``
    distinct members are dropped. Identical sets, detected by two sums of 64-bit hashes, are
    deduplicated for the comparison and expanded again in the result.
    """
    if not 0 < threshold <= 1 or threshold * min_size <= 1:
        raise ValueError(
            "similar sets must share two members: raise threshold or min_size"
        )
    memberships = materialize(memberships.select("set", "member").distinct())
    hash_sums = (
        F.sum(xxhash64("member", lit(seed)).cast("decimal(20, 0)")) for seed in (1, 2)
    )
    sets = materialize(
        memberships.groupBy("set")
        .agg(F.count("*").alias("size"), struct(*hash_sums).alias("digest"))
        .filter(col("size") >= min_size)
    )
    distinct_sets = materialize(
        sets.groupBy("size", "digest").agg(
            F.min("set").alias("kind"), F.count("*").alias("count")
        )
    )
    set_sizes = distinct_sets.selectExpr("kind AS set", "size")
    members = join_salted(
        memberships,
        set_sizes,
        ["set"],
        ["member"],
        sizes=set_sizes.toDF("set", "count"),
    )
    self_pairs = distinct_sets.filter(col("count") > 1).select(
        "kind", "kind", "size", lit(1.0)
    )
    pairs = materialize(
        _find_similar_distinct_sets(materialize(members), threshold, min_size).union(
            self_pairs
        )
    )

    set_lookup = materialize(
        join_salted(
            sets, distinct_sets, ["size", "digest"], ["set"], sizes=distinct_sets
        )
    )
    a_expanded = pairs.join(set_lookup.selectExpr("kind AS a", "set AS one"), "a")
    expanded = join_salted(
        a_expanded, set_lookup.selectExpr("kind AS b", "set AS other"), ["b"], ["one"]
    )
    return expanded.filter("a <> b OR one < other").selectExpr(
        "least(one, other) AS a", "greatest(one, other) AS b", "shared", "similarity"
    )


def _find_similar_distinct_sets(
    members: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    candidates = _find_candidate_pairs(
        _build_signatures(members, threshold, min_size), threshold
    )
    union_size = col("small_size") + col("large_size") - col("shared")
    return (
        candidates.join(members.select(col("set").alias("small"), "member"), "small")
        .join(
            members.select(col("set").alias("large"), "member"),
            ["large", "member"],
            "left_semi",
        )
        .groupBy(candidates.columns)
        .agg(F.count("*").alias("shared"))
        .filter(col("shared") >= _ceil_fraction(union_size, threshold))
        .select(
            least("small", "large").alias("a"),
            greatest("small", "large").alias("b"),
            "shared",
            (col("shared") / union_size).alias("similarity"),
        )
    )


def _build_signatures(
    members: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    size = col("size")
    frequencies = materialize(
        members.groupBy("member").agg(F.count("*").alias("frequency"))
    )
    frequency_order = ["frequency", "member"]
    ranked = number_rows(
        members.join(frequencies, "member"), ["set"], frequency_order, "rank"
    )

    # A pair uses the bins of its larger set's size class, so each set emits signatures for its own
    # class and for every higher class that could contain a match.
    max_match_size = floor(size * threshold.denominator / threshold.numerator)
    size_classes = sequence(_size_class(size), _size_class(max_match_size))
    min_overlap = greatest(
        _ceil_fraction(greatest(size, F.pow(2, "size_class").cast("long")), threshold),
        _min_overlap(size + min_size, threshold),
    )
    # Upper bound on the overlap when this member is among a pair's first 2k shared members.
    max_overlap = size - col("rank") + 2 * _num_bins(threshold)
    signature = xxhash64("first.member", "second.member").alias("signature")
    return (
        ranked.withColumn("size_class", explode(size_classes))
        .filter(max_overlap >= min_overlap)
        .groupBy(
            "set", "size", "size_class", pmod(xxhash64("member"), _num_bins(threshold))
        )
        .agg(collect_list(struct("member", max_overlap.alias("room"))).alias("bin"))
        .withColumn("first", explode("bin"))
        .withColumn("second", explode("bin"))
        .filter(col("first.room") > col("second.room"))
        .select("set", "size", "size_class", "second.room", signature)
    )


def _find_candidate_pairs(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    bucket_keys = ["size_class", "signature"]
    signatures = materialize(signatures)
    bucket_counts = signatures.groupBy(bucket_keys).count().filter(col("count") > 1)
    num_salts = ceil(col("count") / STRIP_SIZE)
    shared_signatures = signatures.join(materialize(bucket_counts), bucket_keys)
    larger_sets = shared_signatures.filter(
        col("size_class") == _size_class(col("size"))
    ).select(
        *bucket_keys,
        pmod(xxhash64("set"), num_salts).alias("strip"),
        *_join_side_columns("large"),
    )
    smaller_sets = shared_signatures.select(
        *bucket_keys,
        explode(sequence(lit(0), num_salts - 1)).alias("strip"),
        *_join_side_columns("small"),
    )
    min_overlap = _min_overlap(col("small_size") + col("large_size"), threshold)
    return (
        larger_sets.join(smaller_sets, [*bucket_keys, "strip"])
        .filter(struct("small_size", "small") < struct("large_size", "large"))
        .filter(least("small_size", "small_room", "large_room") >= min_overlap)
        .groupBy("small", "small_size", "large", "large_size", "size_class")
        .count()
        .filter(col("count") >= _num_bins(threshold))
        .drop("size_class", "count")
    )


def _join_side_columns(name: str) -> list[Column]:
    prefixed_cols = (
        col(column).alias(f"{name}_{column}") for column in ("size", "room")
    )
    return [col("set").alias(name), *prefixed_cols]


def _num_bins(threshold: Fraction) -> Column:
    """Return the bin count ``k`` for a size class: a quarter of its minimum overlap, at least 1."""
    return greatest(floor(F.pow(2, "size_class") * float(threshold) / 4), lit(1))


def _min_overlap(size_sum: Column, threshold: Fraction) -> Column:
    return _ceil_fraction(size_sum, threshold / (1 + threshold))


def _size_class(size: Column) -> Column:
    """Return ``floor(log2(size))``."""
    return length(F.bin(size)) - 1


def _ceil_fraction(count: Column, share: Fraction) -> Column:
    """Return ``ceil(count * share)``."""
    return ceil(count * share.numerator / share.denominator)
