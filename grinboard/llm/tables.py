"""Readers for the corpus tables: documents, labels for a subset of them, and benchmark items."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from grinboard.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table: ``doc_id`` and the 0/1 labels ``quality`` and ``toxic``."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id``, ``text``) that must be excluded from training data."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document belongs to ``fold``, based on the CRC-32 of its id as a string."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )
