"""Two-pass shuffle of a corpus into shards, using only DataFrame functions.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second
loads each bucket and applies a Fisher-Yates shuffle. The concatenated buckets form a uniform
permutation of the corpus (Sandelius 1962), which is split into shards with equal row counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from grinboard.llm.frames import let, materialize_step
from grinboard.operators.ordering import running_total
from grinboard.options import require_at_least

BUCKET_BYTES = 4 << 20

_RECORD_OVERHEAD = 128
_REPEATS_PER_STEP = 4096


def shuffle_into_shards(
    documents: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign every row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Shard row counts differ by at most one. The result depends on the rows and the parameters,
    not on input partitioning or order. Rows with nulls are shuffled like any others, and duplicate
    rows are all kept and shuffled independently. A very long text enlarges only its own bucket.
    Existing ``shard`` and ``slot`` columns are overwritten and all others pass through. Empty
    input produces empty output.
    """
    require_at_least(1, shards=shards, bucket_bytes=bucket_bytes)
    records_df = documents.drop("shard", "slot").select(struct("*").alias("record"))
    record_size = octet_length(col("record").cast("string")) + _RECORD_OVERHEAD
    id_stats_df = records_df.groupBy("record.doc_id").agg(
        count("*").alias("rows"), F.sum(record_size).alias("size")
    )
    total_rows, total_bytes, max_rows_per_id = id_stats_df.agg(
        F.sum("rows"), F.sum("size"), F.max("rows")
    ).first()
    keyed_df = (
        _disambiguate_duplicate_ids(records_df)
        if (max_rows_per_id or 0) > 1
        else records_df.withColumn("twin", lit(0))
    )

    bucket_hash = xxhash64(lit(f"scatter {seed}"), "record.doc_id", "twin")
    bucketed_df = keyed_df.withColumn(
        "bucket", pmod(bucket_hash, (total_bytes or 0) // bucket_bytes + 1)
    )
    shuffled_df = _collect_buckets(bucketed_df).select(
        "offset",
        posexplode(_shuffle_records(col("records"), seed)).alias("index", "record"),
    )
    shard, slot = _shard_and_slot(col("offset") + col("index"), total_rows or 0, shards)
    return shuffled_df.select("record.*", shard.alias("shard"), slot.alias("slot"))


def write_shards(
    sharded_df: DataFrame, path: str, save_mode: str = "error"
) -> DataFrame:
    """Write Parquet partitioned by shard, with each file sorted by slot, and read it back."""
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.mode(save_mode).partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def fisher_yates(draws: Column) -> Column:
    """Permute 0..n-1 by swapping positions ``i`` and ``draws[i]``, for ``i`` from n-1 down to 0.

    Spark arrays are immutable, so each swap would copy the whole array. Instead, each position's
    value is traced back through the swaps. Swap ``i`` finalizes position ``i`` with the value at
    ``draws[i]``. The next higher swap with the same draw moved that value there from its own
    position, and so on. Pointer jumping resolves all of these chains in O(n log n).
    """
    length = size(draws)

    def make_access(position: Column, swap_index: Column, is_drawn: bool) -> Column:
        return struct(
            position.alias("place"),
            swap_index.alias("swap"),
            lit(is_drawn).alias("drawn"),
        )

    def link_previous_swaps(accesses: Column) -> Column:
        def link_previous_swap(access: Column, index: Column) -> Column:
            next_access = get(accesses, index + 1)
            return struct(
                access.drawn.alias("drawn"),
                access.swap.alias("swap"),
                access.place.alias("place"),
                when(next_access.place == access.place, next_access.swap).alias(
                    "supplier"
                ),
            )

        return sort_array(transform(accesses, link_previous_swap))

    def resolve_permutation(accesses: Column) -> Column:
        own_accesses = F.slice(accesses, 1, length)
        drawn_accesses = F.slice(accesses, length + 1, length)
        return aggregate(
            sequence(lit(0), ceil(log2(length + 1))),
            transform(
                own_accesses, lambda access: coalesce(access.supplier, access.place)
            ),
            lambda pointers, _: transform(
                pointers, lambda pointer: get(pointers, pointer)
            ),
            lambda pointers: transform(
                drawn_accesses,
                lambda access: coalesce(get(pointers, access.supplier), access.place),
            ),
        )

    accesses = concat(
        transform(
            draws, lambda _, swap_index: make_access(swap_index, swap_index, False)
        ),
        transform(draws, lambda draw, swap_index: make_access(draw, swap_index, True)),
    )
    return let(let(sort_array(accesses), link_previous_swaps), resolve_permutation)


def _disambiguate_duplicate_ids(records_df: DataFrame) -> DataFrame:
    """Add a ``twin`` tiebreaker for rows that share an id, deterministic across task retries."""
    counts_df = materialize_step(records_df.groupBy("record").count())
    # Explode heavily duplicated rows in batches to spread the work across tasks.
    batch_size = _REPEATS_PER_STEP
    extra_batch_starts = explode(
        sequence(lit(batch_size + 1), "count", lit(batch_size))
    )
    skewed_df = counts_df.filter(col("count") > batch_size).withColumn(
        "first", extra_batch_starts
    )
    batches_df = counts_df.withColumn("first", lit(1)).union(
        skewed_df.repartition("record.doc_id", "first")
    )
    copy_numbers = sequence("first", least(col("first") + batch_size - 1, col("count")))
    numbered_df = batches_df.withColumn("repeat", explode(copy_numbers))
    tiebreaker = xxhash64(col("record").cast("string"), "repeat")
    return numbered_df.select("record", tiebreaker.alias("twin"))


def _collect_buckets(bucketed_df: DataFrame) -> DataFrame:
    """Collect the ``records`` per ``bucket``, with the row count of earlier buckets as ``offset``."""
    totals_df = running_total(
        bucketed_df.groupBy("bucket").count(), [], ["bucket"], "count", "end"
    )
    offsets_df = totals_df.select("bucket", (col("end") - col("count")).alias("offset"))
    # Union the offsets with the records so they share one shuffle, avoiding a join.
    return (
        bucketed_df.select("bucket", struct("record", "twin").alias("entry"))
        .unionByName(offsets_df, allowMissingColumns=True)
        .repartition("bucket")
        .groupBy("bucket")
        .agg(collect_list("entry").alias("records"), F.max("offset").alias("offset"))
    )


def _shuffle_records(records: Column, seed: int) -> Column:
    def make_sort_key(entry: Column, index: Column) -> Column:
        return struct(entry.record.doc_id, entry.twin, index.alias("index"))

    def draw_swap_target(swap_index: Column) -> Column:
        return pmod(
            xxhash64(lit(f"swap {seed}"), "bucket", swap_index), swap_index + 1
        ).cast("int")

    permutation = let(
        transform(sequence(lit(0), size(records) - 1), draw_swap_target), fisher_yates
    )
    # Record order within a bucket is nondeterministic, so sort by id before permuting.
    return let(
        sort_array(transform(records, make_sort_key)),
        lambda sorted_keys: transform(
            permutation,
            lambda position: get(records, get(sorted_keys, position)["index"]).record,
        ),
    )


def _shard_and_slot(
    position: Column, total_rows: int, shards: int
) -> tuple[Column, Column]:
    def int_divide(dividend: Column, divisor: int) -> Column:
        return call_function("div", dividend, lit(max(divisor, 1)))

    shard = int_divide(position * shards, total_rows)
    return shard.cast("int"), position - int_divide(
        shard * total_rows + shards - 1, shards
    )
