"""Route statuses to subscriber jobs by tracked keyword."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, size, when

from grinboard.functions.hashtags import entity_hashtags
from grinboard.functions.smiles import emoticon_count
from grinboard.operators.deliveries import deduplicate_deliveries
from grinboard.operators.matching import split_matches, with_matches
from grinboard.sinks.files import write_table
from grinboard.sources.tables import read_statuses, read_table
from grinboard.workspace import create_scratch_dir


def route_statuses(statuses: DataFrame, track_terms: DataFrame) -> DataFrame:
    """Return one row per status and matching job, with the matched ``terms`` in order."""
    deduplicated = deduplicate_deliveries(
        statuses, "created_at", "lang", "text", entity_hashtags().alias("hashtags")
    )
    matched = with_matches(deduplicated, track_terms.select("job_id", "term"), "term")
    terms = col("matches.term").alias("terms")
    return split_matches(matched, "job_id").select(
        "job_id", terms, *deduplicated.columns
    )


def tracked_term_routing(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    save_mode: str = "error",
) -> DataFrame:
    """Write routed statuses partitioned by job; return the matched terms per job and status."""
    routed = route_statuses(
        read_statuses(spark, data_dir), read_table(spark, data_dir, "track_terms")
    )
    folder = folder or create_scratch_dir(spark, "routing")
    written = write_table(routed, f"{folder}/statuses", "job_id", save_mode)
    return written.select("job_id", "status_id", "terms")


def compute_term_stats(statuses: DataFrame, track_terms: DataFrame) -> DataFrame:
    """Count the matching ``statuses`` and their ``smiles`` per job and term.

    ``sole_statuses`` and ``sole_smiles`` cover statuses that match none of the job's other terms,
    i.e. what the job would lose by dropping the term. Unmatched terms get zero counts.
    """
    terms = track_terms.select("job_id", "term").filter(col("term") != "").distinct()
    matched = deduplicate_deliveries(
        with_matches(statuses, terms, "term"),
        "matches",
        emoticon_count().alias("smiles"),
        where=size("matches") > 0,
    )
    is_only_match = size("matches") == 1
    term_stats = (
        split_matches(matched, "job_id")
        .withColumn("term", explode("matches.term"))
        .groupBy("job_id", "term")
        .agg(
            count("*").alias("statuses"),
            F.sum("smiles").alias("smiles"),
            count_if(is_only_match).alias("sole_statuses"),
            F.sum(when(is_only_match, col("smiles"))).alias("sole_smiles"),
        )
    )
    return terms.join(term_stats, ["job_id", "term"], "left").na.fill(0)


def tracked_term_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match statistics per job and term to identify unmatched and redundant terms."""
    return compute_term_stats(
        read_statuses(spark, data_dir), read_table(spark, data_dir, "track_terms")
    )
