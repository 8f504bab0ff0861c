"""Measure how much of the hourly ranking is decided by the lexicographic tie-breaker."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from grinboard.functions.hashtags import entity_hashtags
from grinboard.options import DEFAULT_TOP_N, require_at_least
from grinboard.plans.rankings.hourly import extract_smile_mentions
from grinboard.sources.tables import read_statuses


def find_ties_at_cutoff(statuses: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the hours in which the top-N cutoff splits a tie.

    ``tied`` hashtags share the ``count_smiles`` of the last rank, but only the first ``placed`` in
    code point order are included. A limit of ``fair_top_n`` would include them all.
    """
    require_at_least(1, top_n=top_n)
    cumulative_window = Window.partitionBy("hour_start").orderBy(desc("count_smiles"))
    return (
        extract_smile_mentions(statuses, entity_hashtags())
        .distinct()
        .groupBy("hour_start", "count_smiles")
        .agg(count("*").alias("tied"))
        .withColumn("fair_top_n", F.sum("tied").over(cumulative_window))
        .withColumn("placed", top_n - (col("fair_top_n") - col("tied")))
        .filter((col("placed") > 0) & (col("placed") < col("tied")))
    )


def ranking_cut_ties(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Count the hashtags tied at the cutoff per hour, to help tune ``top_n``."""
    return find_ties_at_cutoff(read_statuses(spark, data_dir), top_n)
