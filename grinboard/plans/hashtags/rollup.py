"""Dashboard metrics at every grain, from hashtag per day up to the grand total."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    transform,
)

from grinboard.functions.hashtags import distinct_hashtags
from grinboard.functions.smiles import emoticon_count
from grinboard.functions.time import utc_day
from grinboard.operators.deliveries import deduplicate_deliveries
from grinboard.sources.tables import read_statuses

_GROUP_KEYS = ("grain", "created_day", "lang", "hashtag")


def roll_up(statuses: DataFrame) -> DataFrame:
    """Count statuses, smiles and authors per ``grain``: ``hashtag``, ``lang``, ``day``, ``total``.

    Above the hashtag grain, a status counts once whether it has many hashtags or none. Each status
    is therefore exploded into its own grouping keys, instead of using ``rollup`` over exploded
    hashtags.
    """
    deduplicated = deduplicate_deliveries(
        statuses,
        utc_day("created_at").alias("created_day"),
        "lang",
        "author_id",
        distinct_hashtags().alias("hashtags"),
        emoticon_count().alias("smiles"),
    )
    day, lang = col("created_day"), col("lang")
    grouping_keys = concat(
        array(
            _grouping_key("total"),
            _grouping_key("day", day),
            _grouping_key("lang", day, lang),
        ),
        transform(
            "hashtags", lambda hashtag: _grouping_key("hashtag", day, lang, hashtag)
        ),
    )
    return (
        deduplicated.select(inline(grouping_keys), "author_id", "smiles")
        .groupBy(*_GROUP_KEYS)
        .agg(
            count("*").alias("statuses"),
            count_if(col("smiles") > 0).alias("smiling"),
            F.sum("smiles").alias("smiles"),
            count_distinct("author_id").alias("authors"),
        )
    )


def mood_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard table of status, smile and author counts."""
    return roll_up(read_statuses(spark, data_dir))


def _grouping_key(
    grain: str,
    day: Column | None = None,
    lang: Column | None = None,
    hashtag: Column | None = None,
) -> Column:
    values = (grain, day, lang, hashtag)
    return struct(*(lit(value).alias(name) for value, name in zip(values, _GROUP_KEYS)))
