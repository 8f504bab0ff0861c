"""Topic modeling of smiling statuses.

A status is short enough to have one topic, so the model is a mixture of multinomials (Nigam et
al., 2000) over its words and hashtags. Fitting uses hard EM, alternating between counting each
topic's terms and reassigning each status to its most likely topic. The model is a table with one
row per term that occurs in multiple statuses, weighted by inverse document frequency. Only integers
are summed across tasks, so the result does not depend on partitioning. Statuses stay in their
blocks during fitting; only term scores and counts are shuffled.

Word frequencies are normalized within each language, as the topics would otherwise just separate
the languages. Hashtags are shared by all languages, so they link related words across them.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    log,
    log1p,
    lower,
    regexp_replace,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from grinboard.functions.hashtags import distinct_hashtags
from grinboard.functions.smiles import ALL_SMILES, contains_any, count_markers
from grinboard.functions.text import language_code, words
from grinboard.functions.time import hour_start
from grinboard.operators.blocks import Block, PackedSets, pack_sets
from grinboard.operators.deliveries import deduplicate_deliveries
from grinboard.operators.ordering import number_rows
from grinboard.operators.ranking import leaderboard_order, top_n_per_group
from grinboard.operators.skew import join_salted
from grinboard.options import require_at_least
from grinboard.sources.tables import read_statuses
from grinboard.workspace import delete_materialized, materialize

# Topic ID for statuses that share no term with any other status.
NO_TOPIC = -1

# Matches URLs, handles, inline hashtags, HTML entities and the repost prefix.
_NON_WORD_PATTERN = r"(?:https?://|[@#&])\S*|^RT "

# Additive smoothing applied to every term's count in every topic.
_PSEUDOCOUNT = 0.1
_FIXED_POINT_SCALE = 10_000


def assign_topics(
    statuses: DataFrame, topics: int = 24, tolerance: float = 0.002
) -> DataFrame:
    """Return each smiling status with its ``terms``, ``smiles``, ``hour_start`` and ``topic_id``.

    Fitting stops when the relative improvement in log-likelihood is at most ``tolerance``.
    """
    require_at_least(1, topics=topics)
    documents = materialize(
        deduplicate_deliveries(
            statuses,
            hour_start("created_at").alias("hour_start"),
            count_markers(ALL_SMILES).alias("smiles"),
            language_code().alias("language"),
            _extract_terms().alias("terms"),
            where=contains_any(ALL_SMILES),
        )
    )
    vocabulary = _build_vocabulary(documents)
    num_hashtags = vocabulary.filter(~col("is_word")).count()
    initialize_topics = partial(
        _initialize_topics, topics=topics, hashtags=num_hashtags
    )
    predict_topics = partial(_most_likely_topics, topics=topics)

    def assign_block(block: Block) -> pa.Table:
        return pa.table({"status_id": block.ids, "topic_id": predict_topics(block)[0]})

    with pack_sets(documents, "status_id", "terms", "term").in_place() as term_sets:
        term_ids = vocabulary.select("term", "term_id")
        term_counts = _count_terms_per_topic(
            term_sets, term_ids, initialize_topics, vocabulary, topics
        )
        prev_log_likelihood = None
        while True:
            prev_term_counts, model = term_counts, _term_scores(term_counts, topics)
            term_counts = _count_terms_per_topic(
                term_sets, model, predict_topics, vocabulary, topics
            )
            log_likelihood = term_counts.agg(F.sum("fit")).first()[0] or 0
            if (
                prev_log_likelihood is not None
                and log_likelihood - prev_log_likelihood
                <= tolerance * abs(int(prev_log_likelihood))
            ):
                break
            delete_materialized(prev_term_counts)
            prev_log_likelihood = log_likelihood
        assigned = materialize(
            term_sets.apply(model, assign_block, "status_id long, topic_id int")
        )
    delete_materialized(prev_term_counts)
    delete_materialized(term_counts)
    with_topics = documents.join(assigned, "status_id", "left")
    return with_topics.na.fill({"topic_id": NO_TOPIC})


def describe_topics(assigned: DataFrame, leading: int = 8) -> DataFrame:
    """Count ``statuses`` and ``smiles`` per topic and hour, with its top words and hashtags.

    Terms are ranked by salience: the term's status count in the topic, multiplied by the topic's
    share of all statuses containing the term.
    """
    assigned = materialize(assigned.select("topic_id", "terms", "hour_start", "smiles"))
    terms = assigned.select("topic_id", explode("terms").alias("term"))
    term_counts = materialize(terms.groupBy("topic_id", "term").count())
    totals = term_counts.groupBy("term").agg(F.sum("count").alias("total"))
    scored = (
        term_counts.join(totals, "term")
        .withColumn("salience", F.pow("count", 2) / col("total"))
        .withColumn("is_hashtag", col("term").startswith("#"))
    )
    labels = (
        top_n_per_group(
            scored,
            ["topic_id", "is_hashtag"],
            leaderboard_order("salience", "term"),
            leading,
        )
        .groupBy("topic_id")
        .agg(
            _collect_by_rank(~col("is_hashtag"), col("term")).alias("words"),
            _collect_by_rank(col("is_hashtag"), substr("term", lit(2))).alias(
                "hashtags"
            ),
        )
    )
    hourly_totals = assigned.groupBy("topic_id", "hour_start").agg(
        count("*").alias("statuses"), F.sum("smiles").alias("smiles")
    )
    return hourly_totals.join(labels, "topic_id", "left")


def happy_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics of smiling statuses, with each topic's smiles per creation hour."""
    return describe_topics(assign_topics(read_statuses(spark, data_dir)))


def _extract_terms() -> Column:
    hashtags = transform(distinct_hashtags(), lambda tag: concat(lit("#"), lower(tag)))
    return array_union(words(regexp_replace("text", _NON_WORD_PATTERN, " ")), hashtags)


def _build_vocabulary(documents: DataFrame) -> DataFrame:
    """Index the terms found in multiple statuses: hashtags first, then by descending frequency."""
    is_word = ~col("term").startswith("#")
    dominant_language = F.max(struct("count", "language"))["language"]
    shared_terms = (
        documents.select(explode("terms").alias("term"), "language")
        .groupBy("term", "language")
        .count()
        .groupBy("term")
        .agg(
            F.sum("count").alias("count"),
            is_word.alias("is_word"),
            xxhash64(is_word, when(is_word, dominant_language)).alias("language"),
        )
        .filter(col("count") > 1)
    )
    numbered = number_rows(
        shared_terms, [], ["is_word", *leaderboard_order("count", "term")]
    )
    idf_weight = log1p(documents.count() / col("count")).alias("weight")
    term_id = (col("place") - 1).alias("term_id")
    return materialize(numbered.select("*", term_id, idf_weight))


def _count_terms_per_topic(
    term_sets: PackedSets,
    model: DataFrame,
    assign_fn: Callable[[Block], tuple[np.ndarray, int]],
    vocabulary: DataFrame,
    topics: int,
) -> DataFrame:
    """Count each term's ``uses`` per topic, assigning each block's statuses with ``assign_fn``.

    ``assign_fn`` also returns the block's log-likelihood; summing ``fit`` gives the overall total.
    """

    def count_terms(block: Block) -> pa.Table:
        topic_ids, log_likelihood = assign_fn(block)
        occurrence_topics = topic_ids[block.rows]
        terms = block.values["term"]
        flat_indices = (block.keys * topics + occurrence_topics)[
            occurrence_topics != NO_TOPIC
        ]
        counts = np.bincount(flat_indices, minlength=len(terms) * topics)
        counts_by_term = pa.ListArray.from_arrays(
            np.arange(len(terms) + 1) * topics, counts
        )
        fit = np.where(np.arange(len(terms)) == 0, log_likelihood, 0)
        return pa.table({"term": terms, "uses": counts_by_term, "fit": fit})

    total_fit = F.sum(col("fit").cast("decimal(20, 0)")).alias("fit")
    return materialize(
        term_sets.apply(model, count_terms, "term string, uses array<long>, fit long")
        .groupBy("term")
        .agg(_added_up("uses", topics).alias("uses"), total_fit)
        .join(vocabulary.select("term", "language", "weight"), "term")
    )


def _term_scores(term_counts: DataFrame, topics: int) -> DataFrame:
    """Score each term per topic as its weight times its log probability within its language."""
    language_totals = term_counts.groupBy("language").agg(
        count("*").alias("count"), _added_up("uses", topics).alias("totals")
    )

    def score(term_count: Column, total: Column) -> Column:
        probability = (term_count + _PSEUDOCOUNT) / (
            total + _PSEUDOCOUNT * col("count")
        )
        return (_FIXED_POINT_SCALE * col("weight") * log(probability)).cast("long")

    with_totals = join_salted(
        term_counts, language_totals, ["language"], ["term"], sizes=language_totals
    )
    return with_totals.select("term", zip_with("uses", "totals", score).alias("scores"))


def _initialize_topics(
    block: Block, topics: int, hashtags: int
) -> tuple[np.ndarray, int]:
    """Seed topics by grouping tagged statuses on their most frequent hashtag, across languages.

    Words also serve as seeds, but only if there are fewer hashtags than topics.
    """
    no_term = np.iinfo(np.int64).max
    min_term_ids = np.full(len(block.ids), no_term)
    np.minimum.at(
        min_term_ids, block.rows, block.values["term_id"].to_numpy()[block.keys]
    )
    is_seed = min_term_ids < (no_term if hashtags < topics else hashtags)
    return np.where(is_seed, min_term_ids % topics, NO_TOPIC), 0


def _most_likely_topics(block: Block, topics: int) -> tuple[np.ndarray, int]:
    """Return each status's most likely topic (lowest ID on ties) and the total log-likelihood."""
    scores = (
        block.values["scores"].combine_chunks().flatten().to_numpy().reshape(-1, topics)
    )
    log_likelihoods = np.array(
        [
            block.row_sums(topic_scores)
            for topic_scores in np.ascontiguousarray(scores.T)
        ]
    )
    has_terms = np.bincount(block.rows, minlength=len(block.ids)) > 0
    topic_ids = np.where(has_terms, log_likelihoods.argmax(axis=0), NO_TOPIC).astype(
        np.int32
    )
    return topic_ids, int(log_likelihoods.max(axis=0).sum())


def _added_up(array_col: str, length: int) -> Column:
    return array(*(F.sum(col(array_col)[index]) for index in range(length)))


def _collect_by_rank(condition: Column, value: Column) -> Column:
    entries = collect_list(when(condition, struct("place", value.alias("value"))))
    return sort_array(entries)["value"]
