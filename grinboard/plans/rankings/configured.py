"""Run all configured jobs of one kind over the same statuses in a single pass.

``job_settings`` holds each job's raw options and ``track_terms`` holds its tracked terms. Options
are attached to the rows as columns, so all jobs share the same computation. Only jobs whose top N
is too large for Spark to apply the limit before the shuffle are ranked separately.
"""

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    get,
    inline,
    inline_outer,
    lit,
    size,
    struct,
    transform,
    try_mod,
    when,
)

from grinboard.functions.hashtags import entity_hashtags
from grinboard.functions.smiles import EMOTICON, SMILE_EMOJI, contains_any
from grinboard.functions.time import add_seconds, time_bucket_end
from grinboard.operators.matching import with_matches
from grinboard.operators.panes import SlidingWindows, key_label
from grinboard.operators.ranking import get_window_group_limit
from grinboard.options import (
    DEFAULT_TOP_N,
    DEFAULT_TRIGGER_SECONDS,
    DEFAULT_WINDOW_SECONDS,
)
from grinboard.plans.rankings.hourly import (
    is_recent,
    rank_mentions,
    extract_smile_mentions,
)
from grinboard.plans.rankings.sliding import extract_english_mentions, is_english
from grinboard.sinks.files import write_table
from grinboard.sources.tables import read_statuses, read_table
from grinboard.workspace import create_scratch_dir

log = logging.getLogger(__name__)

# The options used by each job kind, mapped to their minimum allowed values.
_HOURLY_MINIMUMS = {"top_n": 1, "trigger_seconds": 1}
_WINDOW_MINIMUMS = {
    **_HOURLY_MINIMUMS,
    "window_seconds": 1,
    "slide_seconds": 1,
    "watermark_seconds": 0,
}
_DEFAULTS = {
    "top_n": DEFAULT_TOP_N,
    "trigger_seconds": DEFAULT_TRIGGER_SECONDS,
    "window_seconds": DEFAULT_WINDOW_SECONDS,
}


def parse_hourly_jobs(settings: DataFrame) -> DataFrame:
    """Parse hourly job options, apply defaults and collect validation errors in ``faults``."""
    return _parse_options(
        settings.filter(col("job_kind") == "hourly"), _HOURLY_MINIMUMS
    )


def parse_window_jobs(settings: DataFrame) -> DataFrame:
    """Parse and validate sliding job options. A null ``watermark_seconds`` allows any lateness."""
    jobs = _parse_options(
        settings.filter(col("job_kind") == "window"), _WINDOW_MINIMUMS
    )
    jobs = jobs.withColumn(
        "slide_seconds", coalesce("slide_seconds", "trigger_seconds")
    )
    alignment_error = when(
        try_mod("window_seconds", "slide_seconds") != 0,
        _validation_error("window_seconds", "is no multiple of the slide"),
    )
    return jobs.withColumn(
        "faults", array_compact(array_append("faults", alignment_error))
    )


def get_job_validation_errors(jobs: DataFrame) -> DataFrame:
    """Return one row per invalid option: ``job_id``, ``option``, ``value`` and ``reason``."""
    return jobs.select("job_id", inline("faults"))


def rank_for_hourly_jobs(
    statuses: DataFrame, jobs: DataFrame, terms: DataFrame
) -> DataFrame:
    """Compute the hourly ranking for each valid job and batch."""

    def rank_job_group(job_group: DataFrame, top_n: int) -> DataFrame:
        routed = _route_to_jobs(
            statuses.filter(contains_any([EMOTICON])), job_group, terms
        )
        mentions = extract_smile_mentions(
            routed, entity_hashtags(), "jobs", "arrived_at", "created_at"
        )
        batch_end = time_bucket_end("arrived_at", col("trigger_seconds"))
        recent = (
            _explode_jobs(mentions)
            .withColumn("batch_end", batch_end)
            .filter(is_recent(batch_end))
        )
        return rank_mentions(recent, top_n, ["job_id", "top_n", "batch_end"])

    return _rank_with_job_top_n(rank_job_group, jobs)


def rank_for_window_jobs(
    statuses: DataFrame, jobs: DataFrame, terms: DataFrame
) -> DataFrame:
    """Compute the ranking for each valid job and window, dropping statuses past its watermark."""
    allowed_lateness = col("watermark_seconds")
    is_on_time = allowed_lateness.isNull() | (
        col("arrived_at") <= add_seconds("created_at", allowed_lateness)
    )
    group_cols = ["job_id", "top_n", "window_seconds", "slide_seconds"]
    windows = SlidingWindows(col("window_seconds"), col("slide_seconds"), group_cols)

    def rank_job_group(job_group: DataFrame, top_n: int) -> DataFrame:
        routed = _route_to_jobs(
            statuses.filter(is_english() & contains_any(SMILE_EMOJI)), job_group, terms
        )
        mentions = _explode_jobs(
            extract_english_mentions(routed, "jobs", "created_at")
        ).filter(is_on_time)
        return windows.top_per_window(windows.first_per_pane(mentions), top_n)

    ranked = _rank_with_job_top_n(rank_job_group, jobs)
    return ranked.select("job_id", "window_end", "place", key_label(), "count_smiles")


def run_jobs(
    rank_fn: Callable[[DataFrame, DataFrame, DataFrame], DataFrame],
    statuses: DataFrame,
    jobs: DataFrame,
    terms: DataFrame,
    folder: str,
    save_mode: str = "error",
) -> DataFrame:
    """Write validation errors to ``folder/refused`` and per-job results to ``folder/results``."""
    errors = write_table(
        get_job_validation_errors(jobs), f"{folder}/refused", save_mode=save_mode
    )
    if log.isEnabledFor(logging.INFO):
        for error in errors.toLocalIterator():
            log.info("job %d is refused: %s %r %s", *error)
    return write_table(
        rank_fn(statuses, jobs, terms), f"{folder}/results", "job_id", save_mode
    )


def configured_hourly_jobs(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    save_mode: str = "error",
) -> DataFrame:
    """Run all valid hourly jobs and read the results back from their output partitions."""
    return run_jobs(
        rank_for_hourly_jobs,
        read_statuses(spark, data_dir),
        parse_hourly_jobs(read_table(spark, data_dir, "job_settings")),
        read_table(spark, data_dir, "track_terms"),
        folder or create_scratch_dir(spark, "hourly-jobs"),
        save_mode,
    )


def configured_window_jobs(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    save_mode: str = "error",
) -> DataFrame:
    """Run all valid sliding jobs and read the results back from their output partitions."""
    return run_jobs(
        rank_for_window_jobs,
        read_statuses(spark, data_dir),
        parse_window_jobs(read_table(spark, data_dir, "job_settings")),
        read_table(spark, data_dir, "track_terms"),
        folder or create_scratch_dir(spark, "window-jobs"),
        save_mode,
    )


def _parse_options(settings: DataFrame, minimums: dict[str, int]) -> DataFrame:
    option_cols, error_cols = [], []
    for name, minimum in minimums.items():
        raw_value = col(name)
        int_value = col(name).try_cast("int")
        is_valid = raw_value.rlike(r"\A[0-9]{1,5}\z") & (int_value >= minimum)
        value = when(raw_value.isNull(), _DEFAULTS.get(name)).when(is_valid, int_value)
        option_cols.append(value.alias(name))
        error_cols.append(
            when(
                ~is_valid,
                _validation_error(name, f"is no number from {minimum} to 99999"),
            )
        )
    validated = settings.withColumn("faults", array_compact(array(*error_cols)))
    return validated.select("job_id", *option_cols, "faults")


def _validation_error(option: str, reason: str) -> Column:
    return struct(
        lit(option).alias("option"),
        col(option).cast("string").alias("value"),
        lit(reason).alias("reason"),
    )


def _valid(jobs: DataFrame) -> DataFrame:
    return jobs.filter(size("faults") == 0).drop("faults")


def _route_to_jobs(statuses: DataFrame, jobs: DataFrame, terms: DataFrame) -> DataFrame:
    """Return statuses with hashtags, adding the options of each distinct job whose terms match."""
    subscriptions = jobs.join(terms.select("job_id", "term"), "job_id")
    matched = with_matches(
        statuses.filter(size(entity_hashtags()) > 0), subscriptions, "term"
    )

    def is_first_match_for_job(match: Column, index: Column) -> Column:
        return ~match.job_id.eqNullSafe(get("matches", index - 1).job_id)

    deduplicated_matches = F.filter("matches", is_first_match_for_job)
    return matched.withColumn(
        "jobs", transform(deduplicated_matches, lambda job: job.dropFields("term"))
    )


def _explode_jobs(mentions: DataFrame) -> DataFrame:
    # With a plain inline, Spark would evaluate the term matching again to filter out empty arrays.
    return mentions.select("*", inline_outer("jobs")).filter(col("job_id").isNotNull())


def _rank_with_job_top_n(
    rank_fn: Callable[[DataFrame, int], DataFrame], jobs: DataFrame
) -> DataFrame:
    jobs = _valid(jobs)
    exceeds_limit = col("top_n") > get_window_group_limit(jobs.sparkSession)
    max_top_n_by_group = dict(
        jobs.groupBy(exceeds_limit).agg(F.max("top_n")).collect()
    ) or {False: DEFAULT_TOP_N}
    rankings = (
        rank_fn(jobs.filter(exceeds_limit == group_key), top_n)
        for group_key, top_n in sorted(max_top_n_by_group.items())
    )
    return (
        reduce(DataFrame.unionByName, rankings).filter("place <= top_n").drop("top_n")
    )
