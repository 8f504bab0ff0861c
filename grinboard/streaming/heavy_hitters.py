"""Daily heavy hitters: the hashtags with the largest share of smiles, in bounded memory.

Each day has a mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012) of
fewer than ``MAX_COUNTERS`` hashtags. Regardless of row order, a counter never overestimates its
hashtag's true total, and underestimates it by at most ``1 / MAX_COUNTERS`` of the day's smiles.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    explode,
    floor,
    lit,
    size,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from grinboard.functions.hashtags import distinct_hashtags
from grinboard.functions.smiles import EMOTICON, contains_any, emoticon_count
from grinboard.functions.time import utc_day
from grinboard.operators.ranking import leaderboard_order, top_n_per_group
from grinboard.options import DEFAULT_TRIGGER_SECONDS
from grinboard.schemas import LONG, STRING, record
from grinboard.sinks.stored_table import ShardedTable
from grinboard.sources.tables import stream_statuses
from grinboard.streaming.home import JobHome

MAX_COUNTERS = 1000

# The row with a null hashtag holds the exact daily total.
_COUNTER_SCHEMA = record(arrival_day=DateType(), hashtag=STRING, smiles=LONG)


def get_summary_table(home: JobHome) -> ShardedTable:
    """Return the table of counters, sharded by arrival day."""
    path = home.path("smile_summaries")
    return ShardedTable(
        home.spark, path, _COUNTER_SCHEMA, shard=unix_date("arrival_day")
    )


def start_smile_summaries(
    statuses: DataFrame, home: JobHome, trigger_seconds: int = DEFAULT_TRIGGER_SECONDS
) -> StreamingQuery:
    """Start or resume merging each delivery's smile count into its daily summary."""
    deliveries = statuses.filter(contains_any([EMOTICON])).select(
        utc_day("arrived_at").alias("arrival_day"),
        distinct_hashtags().alias("hashtags"),
        emoticon_count().alias("smiles"),
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table = get_summary_table(home)
        if table.has_batch(batch_id):
            return
        weight = when(col("hashtag").isNull(), size("hashtags")).otherwise(1)
        increments = batch.withColumn(
            "hashtag", explode(array_append("hashtags", lit(None)))
        ).select("arrival_day", "hashtag", (col("smiles") * weight).alias("smiles"))
        table.upsert(increments, _merge_counters, batch_id=batch_id)

    with_hashtags = deliveries.filter(size("hashtags") > 0)
    return home.start_batches(
        "smile_summaries", with_hashtags, upsert_batch, trigger_seconds
    )


def read_heavy_hitters(home: JobHome, min_per_mille: int = 5) -> DataFrame:
    """Return every hashtag with at least ``min_per_mille`` thousandths of a day's smiles.

    The result may include false positives just below the threshold.
    """
    is_total = col("hashtag").isNull()
    day_smiles = F.max(when(is_total, col("smiles"))).over(
        Window.partitionBy("arrival_day")
    )
    upper_bound = col("smiles") + floor(col("day_smiles") / MAX_COUNTERS)
    return (
        get_summary_table(home)
        .read()
        .withColumn("day_smiles", day_smiles)
        .filter(~is_total & (upper_bound * 1000 >= col("day_smiles") * min_per_mille))
    )


def approx_happiest_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the job and return the hashtags with at least 0.5% of an arrival day's smiles."""
    home = JobHome.for_run(spark, folder)
    start_smile_summaries(stream_statuses(spark, data_dir), home).awaitTermination()
    return read_heavy_hitters(home)


def _merge_counters(counters: DataFrame) -> DataFrame:
    """Sum the counters, subtract each day's ``MAX_COUNTERS``-th largest and keep positive ones."""
    is_total = col("hashtag").isNull()
    sums = counters.groupBy("arrival_day", "hashtag").agg(
        F.sum("smiles").alias("smiles")
    )
    group_cols = ["arrival_day", "is_total"]
    top_counters = top_n_per_group(
        sums.withColumn("is_total", is_total),
        group_cols,
        leaderboard_order("smiles", "hashtag"),
        MAX_COUNTERS,
    )
    cutoff_count = when(col("place") == MAX_COUNTERS, col("smiles")).otherwise(0)
    decremented = col("smiles") - F.max(cutoff_count).over(
        Window.partitionBy(*group_cols)
    )
    return top_counters.withColumn("smiles", decremented).filter(col("smiles") > 0)
