"""Multi-pattern substring matching of texts against a table of literal terms.

Terms are compiled into Aho-Corasick automata, which scan a text once regardless of the number of
terms. From about twenty terms, this is faster than one Spark ``contains`` per term. The term table
is split into shards of bounded size, each with its own automaton and pass over the texts.
"""

from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    equal_null,
    floor,
    get,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    when,
)
from pyspark.sql.types import ArrayType

from grinboard.operators.ordering import running_total
from grinboard.workspace import materialize

# Size limit for the terms in a shard. A shard may exceed it by one term.
SHARD_BYTES = 4 << 20

_ROW_BYTES = 32
_SHORT_ROW_BYTES = 1024


def with_matches(df: DataFrame, terms: DataFrame, term: str) -> DataFrame:
    """Add ``matches``: the sorted, distinct rows of ``terms`` whose ``term`` occurs in ``text``.

    Terms may have any length and are matched as literal, case-sensitive substrings.
    Null terms, empty terms and null texts never match.
    """
    shards = _iter_term_shards(terms.filter(F.col(term) != ""), term)
    match_cols = (_match_shard(shard, terms, term) for shard in shards)
    matched = df.withColumn("matches", next(match_cols))
    for col in match_cols:
        matched = materialize(matched).withColumn(
            "matches", sort_array(concat("matches", col))
        )
    return matched


def split_matches(matched: DataFrame, key: str) -> DataFrame:
    """Explode ``matches`` into one row per ``key``, each containing only that key's matches.

    ``key`` must be the first struct field and never null. The array is already sorted, so no
    shuffle is needed.
    """

    def is_key_boundary(index: Column) -> Column:
        return ~equal_null(get("matches", index - 1)[key], get("matches", index)[key])

    boundaries = F.filter(sequence(lit(0), size("matches")), is_key_boundary)
    start = get("borders", F.col("run") - 1)
    return (
        matched.withColumn("borders", boundaries)
        .select("*", posexplode_outer("borders").alias("run", "end"))
        .filter(F.col("run") > 0)
        .withColumn("matches", F.slice("matches", start + 1, F.col("end") - start))
        .select(*matched.columns, get("matches", 0)[key].alias(key))
    )


def _iter_term_shards(terms: DataFrame, term: str) -> Iterator[pa.Table]:
    row_bytes = octet_length(term) + _ROW_BYTES
    # Fast path: most tables fit in one small shard, which one bounded query verifies and collects.
    max_rows = SHARD_BYTES // _SHORT_ROW_BYTES
    short_term = when(row_bytes <= _SHORT_ROW_BYTES, F.col(term))
    head = (
        terms.withColumn(term, short_term)
        .orderBy(terms.columns)
        .limit(max_rows + 1)
        .toArrow()
    )
    if len(head) <= max_rows and not head[term].null_count:
        yield head
        return
    sized_terms = terms.distinct().withColumn("_size", row_bytes)
    totals = running_total(sized_terms, [], terms.columns, "_size", "_total")
    sharded = materialize(
        totals.withColumn("_shard", floor(F.col("_total") / SHARD_BYTES))
    )
    for (shard_id,) in sharded.select("_shard").distinct().collect():
        yield sharded.filter(F.col("_shard") == shard_id).select(
            terms.columns
        ).toArrow()


def _match_shard(shard: pa.Table, terms: DataFrame, term: str) -> Column:
    distinct_terms = shard.group_by(terms.columns).aggregate([]).select(terms.columns)
    sort_keys = [(name, "ascending") for name in terms.columns]
    sorted_terms = distinct_terms.sort_by(sort_keys, null_placement="at_start")
    broadcast_terms = terms.sparkSession.sparkContext.broadcast(sorted_terms)

    @arrow_udf(ArrayType(terms.schema))
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rows = broadcast_terms.value
        structs = pa.StructArray.from_arrays(
            [c.combine_chunks() for c in rows], fields=rows.schema
        )
        indexed_terms = pa.table({"term": rows[term], "row": np.arange(len(rows))})
        patterns, row_ids = (
            indexed_terms.group_by("term").aggregate([("row", "list")]).columns
        )
        lengths = pc.utf8_length(patterns).to_numpy()
        row_ids = row_ids.combine_chunks()
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(patterns.to_pylist()):
            automaton.add_word(pattern, pattern_id)
        automaton.make_automaton()

        for texts in batches:
            # Scan the batch as one concatenated string, then drop hits that cross a text boundary.
            joined = pc.binary_join(
                pa.ListArray.from_arrays([0, len(texts)], texts), ""
            )[0].as_py()
            hits = chain.from_iterable(automaton.iter(joined) if len(rows) else ())
            ends, pattern = np.fromiter(hits, np.int64).reshape(-1, 2).T
            starts = np.append(0, np.cumsum(pc.utf8_length(texts).to_numpy()))
            text_ids = np.searchsorted(starts, ends, "right") - 1
            hit_keys = np.unique(
                (text_ids << 32 | pattern)[
                    ends + 1 - lengths[pattern] >= starts[text_ids]
                ]
            )
            hit_row_ids = row_ids.take(hit_keys & 0xFFFFFFFF)
            text_ids = (hit_keys >> 32)[hit_row_ids.value_parent_indices().to_numpy()]
            pairs = np.sort(text_ids << 32 | hit_row_ids.flatten().to_numpy())
            offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) << 32)
            yield pa.ListArray.from_arrays(offsets, structs.take(pairs & 0xFFFFFFFF))

    return match(coalesce(make_valid_utf8("text"), lit("")))
