"""Merge hashtag spelling variants and audit the feed's hashtag entities against the text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    col,
    count,
    count_if,
    equal_null,
    explode,
    get,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from grinboard.functions.hashtags import (
    distinct_hashtags,
    normalize_hashtags,
    extract_hashtags,
)
from grinboard.operators.deliveries import deduplicate_deliveries, tagged_statuses
from grinboard.sources.tables import read_statuses


def merge_spelling_variants(statuses: DataFrame) -> DataFrame:
    """Count statuses and smiles per hashtag, normalizing case, accent encoding and character width.

    A status with several spellings of a hashtag counts once for the hashtag and once per spelling.
    """
    mentions = arrays_zip(
        normalize_hashtags("hashtags").alias("tag_key"),
        col("hashtags").alias("spelling"),
    )
    # Sorting makes a status's spellings of one hashtag adjacent; count the status at the first.
    is_first_spelling = ~equal_null(
        "use.tag_key", get("uses", col("position") - 1)["tag_key"]
    )
    most_used_first = struct(-col("uses"), "spelling")
    return (
        tagged_statuses(statuses)
        .withColumn("uses", sort_array(mentions))
        .select("*", posexplode_outer("uses").alias("position", "use"))
        .groupBy("use.tag_key", "use.spelling")
        .agg(
            count("*").alias("uses"),
            count_if(is_first_spelling).alias("statuses"),
            F.sum(when(is_first_spelling, col("smiles"))).alias("smiles"),
        )
        .groupBy("tag_key")
        .agg(
            F.min(most_used_first)["spelling"].alias("usual_spelling"),
            count("*").alias("spellings"),
            F.sum("statuses").alias("statuses"),
            F.sum("smiles").alias("smiles"),
        )
    )


def merged_spelling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total smiles of each hashtag across all its spellings."""
    return merge_spelling_variants(read_statuses(spark, data_dir))


def audit_entities(statuses: DataFrame) -> DataFrame:
    """Return each status's hashtags ``found_in`` only its ``text`` or only its ``entities``."""
    differences = statuses.withColumns(
        {"written": extract_hashtags(), "listed": distinct_hashtags()}
    ).select(
        "status_id",
        "arrived_at",
        array_except("written", "listed").alias("text"),
        array_except("listed", "written").alias("entities"),
    )
    has_mismatch = size("text") + size("entities") > 0
    return (
        deduplicate_deliveries(differences, "text", "entities", where=has_mismatch)
        .unpivot("status_id", ["text", "entities"], "found_in", "hashtags")
        .select("status_id", explode("hashtags").alias("hashtag"), "found_in")
    )


def hashtag_entity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the text and the hashtag entities that all rankings rely on."""
    return audit_entities(read_statuses(spark, data_dir))
