"""Weighted mixing of data sources, using only built-in DataFrame functions.

Words are counted per source, and the word budget is allocated by weight. A source's sampling rate
is its allocation divided by its size. Each document is emitted ``floor(rate)`` times, plus once
more if its seeded hash is below the fractional part of the rate.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    floor,
    get,
    least,
    lit,
    md5,
    sequence,
    shiftrightunsigned,
    struct,
    unhex,
    when,
    xxhash64,
)

from grinboard.llm.frames import word_count
from grinboard.operators.ordering import number_rows
from grinboard.operators.skew import join_salted
from grinboard.workspace import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

MIX_COLUMNS = ("source_size", "target", "rate", "copies")

# Maximum number of sources to broadcast. At a digest and three numbers each, this is under 10 MB.
BROADCAST_SOURCES = 100_000


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""
    _validate_weights([*weights.values(), default_weight])
    cases = [
        when(col("source").eqNullSafe(name), value) for name, value in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(default_weight))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""
    _validate_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [], [asc_nulls_last("source")])
        index = ((col("place") - 1) % len(weights)).cast("int")
        return numbered.withColumn("weight", get(lit(list(weights)), index)).drop(
            "place"
        )

    return assign_weights


def compute_source_rates(
    documents: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_repeats: float = 3.0,
) -> DataFrame:
    """Compute the word count (``source_size``), ``target`` and sampling ``rate`` per ``source``.

    Targets sum to ``budget`` times the corpus word count. Each is capped at ``max_repeats`` times
    the source size. Any excess is redistributed to the other sources by weight, and is dropped only
    if all are capped. Null is treated as a regular source, and null text counts as zero words.
    Sources with no words or zero weight get a rate of 0.
    """
    if budget < 0 or max_repeats <= 0:
        raise ValueError(
            "budget must not be negative, and max_repeats must be positive"
        )
    sizes = documents.groupBy("source").agg(
        F.sum(word_count()).alias("source_size"), count("*").alias("documents")
    )
    sources = materialize(weighting(materialize(sizes)))
    limit = col("source_size") * float(max_repeats)
    allocation = col("weight") * _solve_words_per_weight(sources, limit, budget)
    rate = least(allocation / col("source_size"), lit(float(max_repeats)))
    return sources.select(
        "*",
        least(allocation, limit).alias("target"),
        when(col("source_size") > 0, rate).otherwise(0.0).alias("rate"),
    )


def plan_mix(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Annotate each document with its source's ``source_size``, ``target`` and ``rate``, and the
    number of ``copies`` to emit.

    Sampling depends only on the seed and ``doc_id`` (or the text if the id is null), so it is
    deterministic across reruns and duplicate rows. Sources missing from ``rates`` get zero copies.
    Existing columns with any of the four output names are replaced.
    """
    keyed_docs = documents.drop(*MIX_COLUMNS).select(
        struct("*").alias("document"),
        _source_digest(),
        _uniform_draw(seed).alias("draw"),
    )
    rate_lookup = rates.select(_source_digest(), "source_size", "target", "rate")
    if rate_lookup.count() <= BROADCAST_SOURCES:
        with_rates = keyed_docs.join(broadcast(rate_lookup), "digest", "left")
    else:
        doc_counts = rates.select(_source_digest(), col("documents").alias("count"))
        with_rates = join_salted(
            keyed_docs, rate_lookup, ["digest"], ["draw"], "left", doc_counts
        )
    rate = coalesce("rate", lit(0.0))
    copies = floor(rate) + (col("draw") < rate - floor(rate)).cast("long")
    return with_rates.select(
        "document.*", "source_size", "target", "rate", copies.alias("copies")
    )


def repeat_documents(plan: DataFrame, keep_omitted: bool = False) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy`` index.

    If ``keep_omitted`` is set, rows with zero copies are emitted once with a null ``copy``.
    """
    copy_indices = when(col("copies") > 0, sequence(lit(1), "copies"))
    return plan.withColumn(
        "copy", (explode_outer if keep_omitted else explode)(copy_indices)
    )


def mix_sources(
    documents: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Downsample or upsample each source in ``documents`` to match the target weights.

    All columns pass through unchanged regardless of name, and empty input produces empty output.
    See ``compute_source_rates`` and ``plan_mix`` for how nulls and duplicate rows are handled.
    """
    rates = compute_source_rates(documents, weighting, budget, max_repeats)
    wrapped = documents.select(
        "doc_id", "text", "source", struct("*").alias("original")
    )
    return repeat_documents(plan_mix(wrapped, rates, seed)).select("original.*")


def _solve_words_per_weight(sources: DataFrame, limit: Column, budget: float) -> float:
    """Solve for words per unit of weight by water-filling until no more sources reach ``limit``."""
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = limit <= col("weight") * words_per_weight
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, limit).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (budget * total_words - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def _uniform_draw(seed: int) -> Column:
    """Hash each document to a deterministic, uniformly distributed value in [0, 1)."""
    sampling_key = coalesce(col("doc_id").cast("string"), "text")
    return shiftrightunsigned(xxhash64(lit(f"mix {seed}"), sampling_key), 11) / 2.0**53


def _source_digest() -> Column:
    source_key = coalesce(concat(lit("="), col("source").cast("string")), lit("null"))
    return unhex(md5(source_key)).alias("digest")


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or min(weights) < 0:
        raise ValueError("at least one weight is needed, and none may be negative")
