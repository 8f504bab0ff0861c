"""Analysis of the hashtag co-occurrence graph."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from grinboard.operators.communities import find_communities
from grinboard.operators.cooccurrence import (
    count_all_pairs,
    hashtag_sets,
    count_recurring_pairs,
)
from grinboard.operators.deliveries import (
    explode_hashtags,
    smiling_statuses,
    tagged_statuses,
)
from grinboard.operators.graph import connected_components
from grinboard.operators.ordering import number_rows
from grinboard.operators.ranking import leaderboard_order, top_n_per_group
from grinboard.operators.skew import (
    join_salted,
    salt_count,
    salted_in_place,
    explode_salts,
)
from grinboard.sources.tables import read_statuses
from grinboard.workspace import checkpoint, materialize


def find_cooccurring_hashtags(statuses: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each hashtag's top co-occurring hashtags, requiring two or more shared smiling statuses.

    ``lift`` is the ratio of observed co-occurrences to those expected under independence.
    """
    sets = hashtag_sets(smiling_statuses(statuses))
    usage = materialize(_count_statuses_per_hashtag(sets))
    directed_pairs = array(
        struct(col("a").alias("hashtag"), col("b").alias("partner")),
        struct(col("b").alias("hashtag"), col("a").alias("partner")),
    )
    pair_counts = count_recurring_pairs(sets).select(inline(directed_pairs), "together")
    total_statuses = sets.agg(F.sum("statuses")).scalar()
    lift = (col("together") / col("statuses")) * (
        total_statuses / col("partner_statuses")
    )
    return (
        top_n_per_group(
            pair_counts, ["hashtag"], leaderboard_order("together", "partner"), top_n
        )
        .join(usage, "hashtag")
        .join(usage.toDF("partner", "partner_statuses"), "partner")
        .select("hashtag", "place", "partner", "together", lift.alias("lift"))
    )


def related_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-occurring hashtags for each hashtag."""
    return find_cooccurring_hashtags(read_statuses(spark, data_dir))


def find_hashtag_components(
    statuses: DataFrame, max_union_ratio: int = 10
) -> DataFrame:
    """Find connected components of hashtags, with each component's size and smile count.

    Edges are recurring pairs with a Jaccard similarity of at least ``1 / max_union_ratio``.
    """
    sets = hashtag_sets(tagged_statuses(statuses))
    usage = materialize(_count_statuses_per_hashtag(sets))
    union_size = col("a_statuses") + col("b_statuses") - col("together")
    edges = (
        count_recurring_pairs(sets)
        .join(usage.toDF("a", "a_statuses"), "a")
        .join(usage.toDF("b", "b_statuses"), "b")
        .filter(col("together") * max_union_ratio >= union_size)
    )
    members = materialize(connected_components(edges).toDF("hashtag", "group_tag"))
    sizes = members.groupBy("group_tag").agg(count("*").alias("group_size"))
    components = materialize(
        sizes.join(_aggregate_by_group(sets, members, "group_tag"), "group_tag")
    )
    return members.join(components, "group_tag").select(
        "hashtag", "group_tag", "group_size", col("smiles").alias("group_smiles")
    )


def hashtag_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign frequently co-occurring hashtags to connected components."""
    return find_hashtag_components(read_statuses(spark, data_dir))


def propagate_sentiment(
    statuses: DataFrame, iterations: int = 10, prior_weight: int = 5
) -> DataFrame:
    """Compute each hashtag's ``mood``: its smile rate, smoothed towards its neighbours' moods.

    The neighbours' mean mood acts as a prior worth ``prior_weight`` statuses, so it matters
    most for rare hashtags. To avoid generating pairs, the neighbour total for a status is
    computed as the sum of all its hashtags' moods minus the hashtag's own.
    """
    sets = hashtag_sets(tagged_statuses(statuses))
    occurrences = explode_hashtags(sets.withColumn("others", size("hashtags") - 1))
    has_neighbours = col("others") > 0
    hashtags = materialize(
        occurrences.groupBy("hashtag")
        .agg(
            F.sum("statuses").alias("statuses"),
            F.sum("smiling").alias("smiling"),
            F.sum(col("statuses") * col("others")).alias("link_weight"),
            salt_count(count_if(has_neighbours)),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    nodes = hashtags.drop("hashtag").filter(col("link_weight") > 0)
    members = (
        occurrences.filter(has_neighbours)
        .join(hashtags.select("hashtag", "node", "salts"), "hashtag")
        .select("set_id", "node", "salts", col("statuses").alias("weight"))
    )
    smile_rate = col("smiling") / col("statuses")
    weighted_prior = prior_weight * col("neighbour_moods") / col("link_weight")
    mood = (col("smiling") + weighted_prior) / (col("statuses") + prior_weight)
    set_total = F.sum("mood").over(Window.partitionBy("set_id"))
    neighbour_moods = (col("weight") * (set_total - col("mood"))).alias(
        "neighbour_moods"
    )

    moods = nodes.select("node", "salts", smile_rate.alias("mood"))
    with salted_in_place(members, "node", spread_by="set_id") as salted_members:
        for _ in range(iterations):
            moods = checkpoint(
                salted_members.join(explode_salts(moods), ["node", "salt"])
                .select("node", neighbour_moods)
                .groupBy("node")
                .agg(F.sum("neighbour_moods").alias("neighbour_moods"))
                .join(nodes, "node")
                .select("node", "salts", least(mood, lit(1.0)).alias("mood"))
            )
    return hashtags.join(moods, "node", "left").select(
        "hashtag", "statuses", "smiling", coalesce("mood", smile_rate).alias("mood")
    )


def hashtag_mood_spreading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a smoothed sentiment score for every hashtag, including rare ones."""
    return propagate_sentiment(read_statuses(spark, data_dir))


def rank_communities(statuses: DataFrame) -> DataFrame:
    """Assign each co-occurring hashtag to a community and rank the communities by smile count.

    An edge's weight is the number of statuses containing both hashtags. A community is named
    after its most used hashtag, and a status counts once for each community its hashtags are in.
    """
    sets = hashtag_sets(tagged_statuses(statuses))
    usage = materialize(
        _count_statuses_per_hashtag(sets).withColumn("node", xxhash64("hashtag"))
    )
    edges = count_all_pairs(sets).selectExpr(
        "xxhash64(a) AS a", "xxhash64(b) AS b", "together AS weight"
    )
    members = materialize(usage.join(find_communities(edges), "node"))
    communities = members.groupBy("community").agg(
        F.min(struct(-col("statuses"), "hashtag"))["hashtag"].alias("community_tag"),
        count("*").alias("community_size"),
    )
    totals = _aggregate_by_group(sets, members, "community").withColumnsRenamed(
        {"statuses": "community_statuses", "smiles": "community_smiles"}
    )
    ranked = number_rows(
        communities.join(totals, "community"),
        [],
        leaderboard_order("community_smiles", "community_tag"),
    )
    return members.join(ranked, "community").select(
        "place",
        "community_tag",
        "community_size",
        "community_statuses",
        "community_smiles",
        "hashtag",
        "statuses",
    )


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the full hashtag graph and rank them by smile count."""
    return rank_communities(read_statuses(spark, data_dir))


def _count_statuses_per_hashtag(sets: DataFrame) -> DataFrame:
    return (
        explode_hashtags(sets)
        .groupBy("hashtag")
        .agg(F.sum("statuses").alias("statuses"))
    )


def _aggregate_by_group(
    sets: DataFrame, members: DataFrame, group_col: str
) -> DataFrame:
    """Sum statuses and smiles for each group in ``members``, counting a status once per group."""
    return (
        join_salted(
            explode_hashtags(sets),
            members.select("hashtag", group_col),
            ["hashtag"],
            ["set_id"],
        )
        .select(group_col, "set_id", "statuses", "smiles")
        .distinct()
        .groupBy(group_col)
        .agg(F.sum("statuses").alias("statuses"), F.sum("smiles").alias("smiles"))
    )
