"""Reports that run the operators with production settings on the full tables in a data directory.

Each report returns one row per document, summarizing the operator's result without the text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    crc32,
    lit,
    sha2,
    size,
)

from grinboard.llm.decontamination import LeakThresholds, find_leaks
from grinboard.llm.frames import byte_count, word_count
from grinboard.llm.language_id import identify_languages, train_language_filters
from grinboard.llm.language_model import score_texts, train_language_model
from grinboard.llm.mixing import (
    round_robin_weights,
    plan_mix,
    repeat_documents,
    compute_source_rates,
)
from grinboard.llm.near_duplicates import jaccard_components
from grinboard.llm.quality import evaluate_quality, train_quality_model
from grinboard.llm.repeats import remove_repeats
from grinboard.llm.sharding import shuffle_into_shards, write_shards
from grinboard.llm.shingles import JaccardSimilarity
from grinboard.llm.tables import in_fold, read_benchmark, read_documents, read_labels
from grinboard.llm.toxicity import score_toxicity, train_toxicity_model
from grinboard.workspace import create_scratch_dir

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 24


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document adds to the mix, with its source's size and target."""
    documents = read_documents(spark, data_dir).select("doc_id", "text", "source")
    rates = compute_source_rates(
        documents, round_robin_weights(SOURCE_WEIGHTS), budget=1.0, max_repeats=3
    )
    plan_df = plan_mix(documents, rates).withColumn("size", word_count())
    return (
        repeat_documents(plan_df, keep_omitted=True)
        .groupBy("doc_id", "size", "source_size", "target")
        .agg(
            (col("size") * count("copy")).alias("taken"), count("copy").alias("copies")
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log probability under a model trained on 6/7 of the documents."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(2, 7)
    model = train_language_model(documents.filter(~held_out))
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.shape.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing all repeated 200-byte substrings."""
    return remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text"), 200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write 24 shuffled shards and report each document's position, read back from the files."""
    sharded_df = shuffle_into_shards(read_documents(spark, data_dir), SHARDS)
    return write_shards(
        sharded_df, f"{folder or create_scratch_dir(spark, 'shards')}/shards"
    ).select(
        "doc_id",
        (byte_count() + 8).alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with benchmark 10-grams; shorter items must match in full."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return find_leaks(
        documents, read_benchmark(spark, data_dir), LeakThresholds(words=10)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability from a model trained on 2/3 of the documents."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    model = train_toxicity_model(
        documents, read_labels(spark, data_dir).filter(~held_out)
    )
    scored_df = score_toxicity(documents, model, threshold=0.7)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents with word trigram Jaccard similarity >= 0.9."""
    return jaccard_components(
        read_documents(spark, data_dir), JaccardSimilarity(words=3, threshold=0.9)
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 2/3 of the documents."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    predictions_df = identify_languages(
        documents, train_language_filters(documents.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the rules and classifier."""
    documents = read_documents(spark, data_dir)
    model = train_quality_model(documents, read_labels(spark, data_dir))
    return evaluate_quality(documents, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_score",
    )
