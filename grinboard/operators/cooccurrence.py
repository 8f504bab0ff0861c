"""Co-occurrence counts for pairs of hashtags in the same status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from grinboard.workspace import materialize

# Sets of up to this many hashtags are expanded into pairs without a shuffle. Wider sets take a
# slower path that generates no pairs for an isolated wide status and spreads the rest across tasks.
NARROW_SET_SIZE = 128


def hashtag_sets(statuses: DataFrame) -> DataFrame:
    """Materialize one row per distinct set of ``hashtags``, with a ``set_id`` and its totals.

    The totals are ``statuses``, ``smiling`` and ``smiles``. Copies and reposts of a text collapse
    into a single row for downstream processing.
    """
    return materialize(
        statuses.groupBy(sort_array("hashtags").alias("hashtags"))
        .agg(
            count("*").alias("statuses"),
            count_if(col("smiles") > 0).alias("smiling"),
            F.sum("smiles").alias("smiles"),
        )
        .withColumn("set_id", monotonically_increasing_id())
    )


def count_all_pairs(sets: DataFrame, strip_size: int = NARROW_SET_SIZE) -> DataFrame:
    """Return every co-occurring hashtag pair ``a < b``, with its status count as ``together``."""
    return _totals(
        _pairs(
            _split_into_strips(sets.filter(size("hashtags") > 1), "set_id", strip_size)
        )
    )


def count_recurring_pairs(
    sets: DataFrame, narrow_set_size: int = NARROW_SET_SIZE
) -> DataFrame:
    """Return hashtag pairs ``a < b`` in two or more statuses, with that count as ``together``."""
    is_wide = size("hashtags") > narrow_set_size
    narrow_pairs = _pairs(sets.filter(~is_wide).withColumn("firsts", col("hashtags")))
    if sets.filter(is_wide).isEmpty():
        return _totals(narrow_pairs).filter(col("together") >= 2)

    members = sets.filter(is_wide).select(
        struct(size("hashtags").alias("width"), "set_id").alias("set"),
        "statuses",
        explode("hashtags").alias("hashtag"),
    )
    # Exclude each hashtag from its widest single-status set. This undercounts a pair by at most
    # one, so recurring pairs are still found, and their counts are corrected afterwards.
    single_status_members = members.filter(col("statuses") == 1).drop("statuses")
    skipped = materialize(
        single_status_members.groupBy("hashtag").agg(F.max("set").alias("set"))
    )
    pruned_sets = (
        members.join(skipped, ["set", "hashtag"], "left_anti")
        .groupBy("set", "statuses")
        .agg(sort_array(collect_list("hashtag")).alias("hashtags"))
    )
    pair_counts = _totals(
        narrow_pairs.unionByName(
            _pairs(_split_into_strips(pruned_sets, "set", narrow_set_size))
        )
    )
    return _add_skipped_set_counts(pair_counts, skipped, single_status_members).filter(
        col("together") >= 2
    )


def _pairs(sets: DataFrame) -> DataFrame:
    """Pair each hashtag in ``firsts``, a prefix of the sorted ``hashtags``, with all later ones."""
    following = F.slice("hashtags", col("position") + 2, size("hashtags"))
    exploded = sets.select(
        "hashtags", "statuses", posexplode("firsts").alias("position", "a")
    )
    return exploded.select("a", explode(following).alias("b"), "statuses")


def _totals(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.sum("statuses").alias("together"))


def _split_into_strips(sets: DataFrame, key: str, strip_size: int) -> DataFrame:
    suffix = F.slice("hashtags", col("start"), size("hashtags"))
    starts = sequence(lit(1), size("hashtags"), lit(strip_size))
    num_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        sets.withColumn("start", explode(starts))
        .withColumn("hashtags", suffix)
        .repartition(num_partitions, key, "start")
        .withColumn("firsts", F.slice("hashtags", 1, strip_size))
    )


def _add_skipped_set_counts(
    pair_counts: DataFrame, skipped: DataFrame, members: DataFrame
) -> DataFrame:
    # Only the narrower of the two skipped sets can contain both hashtags. It is known to contain
    # one of them, so check for the other.
    hashtag_to_check = when(col("set_a") <= col("set_b"), col("b")).when(
        col("set_a") > col("set_b"), col("a")
    )
    candidates = pair_counts.join(skipped.toDF("a", "set_a"), "a").join(
        skipped.toDF("b", "set_b"), "b"
    )
    undercounted = candidates.select(
        "a",
        "b",
        least("set_a", "set_b").alias("set"),
        hashtag_to_check.alias("hashtag"),
    ).join(members, ["set", "hashtag"], "left_semi")
    corrections = undercounted.select("a", "b", lit(1).alias("extra"))
    corrected_count = col("together") + coalesce("extra", lit(0))
    return pair_counts.join(corrections, ["a", "b"], "left").select(
        "a", "b", corrected_count.alias("together")
    )
