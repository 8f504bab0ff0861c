"""Registry of the reports that run on a table directory, indexed by category and by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from grinboard.plans.authors import attention, automation, campaigns, conversations
from grinboard.plans.feed import coverage, drift, gaps, ingest, lateness, load
from grinboard.plans.hashtags import audiences, network, profiles, rollup, spelling
from grinboard.plans.learning import (
    forecast,
    happy_words,
    ratings,
    rhythms,
    suggestions,
    topics,
)
from grinboard.plans.rankings import (
    boards,
    confidence,
    configured,
    evidence,
    hourly,
    markers,
    restatement,
    sliding,
    ties,
    totals,
)
from grinboard.plans.records import archive, exports, quarantine, routing, validation
from grinboard.streaming import (
    bursts,
    event_time,
    fading,
    heavy_hitters,
    intake,
    messages,
    metrics,
    record_highs,
    redelivery,
    retractions,
    run_log,
    variety,
    wire,
)
from grinboard.streaming import hourly as hourly_job
from grinboard.streaming import sliding as sliding_job
from grinboard.streaming import totals as serving_totals

Report = Callable[[SparkSession, str], DataFrame]

REPORTS_BY_CATEGORY: dict[str, tuple[Report, ...]] = {
    "The hourly ranking": (
        hourly.happiest_by_hour,
        hourly.happiest_by_hour_backfill,
        hourly.live_versus_backfill,
        ties.ranking_cut_ties,
        hourly_job.hourly_job_stream,
        hourly_job.hourly_job_restart,
        wire.hourly_job_from_feed,
        messages.hourly_job_from_messages,
        metrics.batch_metrics_stream,
        configured.configured_hourly_jobs,
    ),
    "The sliding ranking": (
        sliding.happiest_by_window,
        sliding.sorted_key_export,
        sliding_job.window_job_stream,
        sliding_job.window_job_defaults,
        sliding_job.window_job_restart,
        wire.window_job_from_feed,
        messages.window_job_from_messages,
        configured.configured_window_jobs,
    ),
    "Other leaderboards": (
        totals.smile_totals_by_hour,
        totals.smile_totals_by_window,
        totals.happiest_by_language,
        totals.happiest_by_local_day,
        totals.one_vote_per_author,
        evidence.happiest_with_evidence,
        markers.marker_set_rankings,
        markers.marker_usage_by_language,
        boards.rank_movers,
        boards.leaderboard_streaks,
        boards.emoticon_emoji_agreement,
        restatement.deletion_restatement,
        confidence.leaderboard_confidence,
    ),
    "Live views": (
        event_time.event_time_window_stream,
        redelivery.redelivery_filter_stream,
        serving_totals.hourly_totals_upsert_stream,
        bursts.hashtag_bursts_stream,
        record_highs.record_highs_stream,
        retractions.retractions_stream,
        fading.fading_scores_stream,
        heavy_hitters.approx_happiest_stream,
        variety.approx_window_variety,
        run_log.run_log_stream,
    ),
    "Records": (
        intake.record_intake_stream,
        validation.message_validation,
        validation.created_at_repair,
        quarantine.quarantine_replay,
        exports.status_records_export,
        exports.text_count_records,
        exports.hourly_counts_csv_export,
        routing.tracked_term_routing,
        routing.tracked_term_yield,
        archive.status_archive_merge,
    ),
    "The feed": (
        ingest.feed_ingest,
        drift.feed_schema_drift,
        gaps.feed_gaps,
        coverage.rate_limit_coverage,
        lateness.watermark_loss,
        lateness.approx_delay_quantiles,
        load.trigger_load_profile,
    ),
    "Hashtags": (
        profiles.hashtag_smile_rates,
        profiles.trending_hashtags,
        profiles.hashtag_lifecycle,
        rollup.mood_rollup,
        spelling.merged_spelling_totals,
        spelling.hashtag_entity_audit,
        audiences.approx_hashtag_reach,
        audiences.approx_shared_audiences,
        network.related_hashtags,
        network.hashtag_groups,
        network.hashtag_mood_spreading,
        network.hashtag_communities,
    ),
    "Authors": (
        attention.repost_amplification,
        attention.author_influence,
        conversations.reply_mood_shift,
        conversations.reply_thread_mood,
        campaigns.copied_text_campaigns,
        automation.automated_account_scores,
        automation.happiest_discounting_automation,
    ),
    "Learned models": (
        happy_words.smile_from_words,
        ratings.rated_mood_model,
        ratings.marker_weight_fit,
        forecast.hashtag_smile_forecast,
        suggestions.hashtag_suggestions,
        suggestions.untagged_smile_credits,
        rhythms.hashtag_rhythm_clusters,
        topics.happy_topics,
    ),
}

REPORTS: dict[str, Report] = {
    report.__name__: report
    for reports in REPORTS_BY_CATEGORY.values()
    for report in reports
}


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
