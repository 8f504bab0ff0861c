"""Top-N ranking within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc

from grinboard.operators.ordering import number_rows
from grinboard.options import require_at_least

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def leaderboard_order(score_col: str, *tie_breakers: str) -> list[Column]:
    """Return the leaderboard order: score descending, then ties by code point with nulls last."""
    return [desc(score_col), *(asc_nulls_last(name) for name in tie_breakers)]


def get_window_group_limit(spark: SparkSession) -> int:
    """Return the largest top-N limit that Spark applies within each task, before the shuffle."""
    return int(spark.conf.get(_GROUP_LIMIT_SETTING))


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with their 1-based rank in ``place``.

    Spark limits each group to ``top_n`` rows per task before the shuffle, so a huge group costs no
    more than a small one. This optimization only applies up to a threshold; larger limits fall
    back to distributed row numbering.
    """
    require_at_least(1, top_n=top_n)
    if top_n <= get_window_group_limit(df.sparkSession):
        row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        return df.withColumn("place", row_number).filter(col("place") <= top_n)
    ranked = number_rows(df, by, order_by).filter(col("place") <= top_n)
    return ranked.withColumn("place", col("place").cast("int"))


def build_leaderboard(
    scores: DataFrame, by: Sequence[str], score_col: str, top_n: int
) -> DataFrame:
    """Return each group's ``top_n`` hashtags by score, with ``place`` after the ``by`` columns."""
    other_cols = [name for name in scores.columns if name not in by]
    return top_n_per_group(
        scores, by, leaderboard_order(score_col, "hashtag"), top_n
    ).select(*by, "place", *other_cols)
