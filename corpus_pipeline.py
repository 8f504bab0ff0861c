"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the table directory. Each result is materialized to shared storage before the next
stage reads it.
"""

from pyspark.sql import DataFrame, SparkSession

from grinboard.llm.decontamination import decontaminate
from grinboard.llm.frames import materialize_step
from grinboard.llm.mixing import round_robin_weights, mix_sources
from grinboard.llm.near_duplicates import drop_near_duplicates
from grinboard.llm.quality import filter_quality, train_quality_model
from grinboard.llm.queries import SHARDS, SOURCE_WEIGHTS
from grinboard.llm.sharding import shuffle_into_shards
from grinboard.llm.shingles import JaccardSimilarity
from grinboard.llm.tables import read_benchmark, read_documents, read_labels


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or classifier, including null texts."""
    return filter_quality(docs, train_quality_model(docs, read_labels(spark, sf_dir)))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs, JaccardSimilarity(words=5, threshold=0.8))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop mostly contaminated documents."""
    return decontaminate(docs, read_benchmark(spark, sf_dir), length_column="n_chars")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target word share. Repeated rows keep their id."""
    return mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows and assign each a ``shard`` and a ``slot`` within that shard."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training corpus.

    See each operator for its handling of nulls, duplicate rows and empty tables. Extra columns pass
    through every stage, except that the last stage overwrites ``shard`` and ``slot``.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_step(stage(spark, docs, sf_dir))
    return docs
