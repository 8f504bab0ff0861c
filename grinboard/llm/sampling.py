"""Deterministic, size-limited stratified sampling of labelled texts for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, count_if, xxhash64

from grinboard.llm.frames import byte_count, materialize_step
from grinboard.operators.ordering import running_total
from grinboard.options import require_at_least

# Per-row overhead added to each text's size, so the byte limit also bounds the row count.
_ROW_BYTES = 64


def sample_by_labels(
    documents: DataFrame, labels: DataFrame, label_col: str, class_bytes: int
) -> DataFrame:
    """Sample the documents whose ``label_col`` in ``labels`` is 0 or 1; see ``sample_by_column``.

    The join with the labels shuffles only ids, hashes and sizes, not the texts.
    """
    labels_df = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    labelled_df = documents.select("doc_id", *_digest_and_size_columns()).join(
        labels_df, "doc_id"
    )
    return _sample(documents, labelled_df.filter("label IN (0, 1)"), class_bytes)


def sample_by_column(
    documents: DataFrame, label_col: str, class_bytes: int
) -> DataFrame:
    """Sample up to ``class_bytes`` of distinct, untruncated texts per non-null ``label_col`` value.

    Texts are deduplicated and selected in order of their hash, ``digest``. Each row includes its
    ``label`` and a sample ``weight``: the number of texts in its class that it represents. The
    caller must ensure that the number of classes is bounded.
    """
    labelled_df = documents.select(
        col(label_col).alias("label"), *_digest_and_size_columns()
    )
    return _sample(documents, labelled_df.filter("label IS NOT NULL"), class_bytes)


def _digest_and_size_columns() -> tuple[Column, Column]:
    return xxhash64("text").alias("digest"), (byte_count() + _ROW_BYTES).alias("size")


def _sample(
    documents: DataFrame, labelled_df: DataFrame, class_bytes: int
) -> DataFrame:
    require_at_least(1, class_bytes=class_bytes)
    candidates_df = materialize_step(
        labelled_df.filter(col("size") <= class_bytes)
        .select("label", "digest", "size")
        .distinct()
    )
    totals_df = running_total(candidates_df, ["label"], ["digest"], "size", "total")
    is_sampled = col("total") <= class_bytes
    weights_df = totals_df.groupBy("label").agg(
        (count("*") / count_if(is_sampled)).alias("weight")
    )
    sample_keys_df = (
        totals_df.filter(is_sampled)
        .select("digest", "label")
        .join(broadcast(weights_df), "label")
    )
    sample_df = documents.select("text", _digest_and_size_columns()[0]).join(
        broadcast(sample_keys_df), "digest"
    )
    n_partitions = min(documents.sparkSession.sparkContext.defaultParallelism, 32)
    return materialize_step(sample_df.distinct().repartition(n_partitions))
