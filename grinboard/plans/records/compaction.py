"""Compact the hourly job's text log, in which many batches report the same hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from grinboard.operators.ranking import build_leaderboard
from grinboard.options import DEFAULT_TOP_N
from grinboard.sinks.files import write_table
from grinboard.sinks.result_lines import read_hour_counts


def compact_result_log(
    spark: SparkSession, log_path: str, table_path: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Write and return one ranking per hour, with the number of times each line was logged."""
    results = (
        read_hour_counts(spark, log_path)
        .groupBy("hour_ts", "hashtag", "count_smiles")
        .agg(count("*").alias("times_logged"))
    )
    return write_table(
        build_leaderboard(results, ["hour_ts"], "count_smiles", top_n), table_path
    )
