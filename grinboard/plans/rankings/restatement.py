"""Restate stored hourly leaderboards after authors delete statuses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import equal_null, unix_date

from grinboard.functions.time import utc_day
from grinboard.options import DEFAULT_TOP_N
from grinboard.plans.rankings.boards import (
    select_leaderboard_statuses,
    build_hourly_leaderboards,
)
from grinboard.schemas import INT, LONG, STRING, TIMESTAMP, record
from grinboard.sinks.stored_table import ShardedTable
from grinboard.sources.tables import read_statuses, read_table
from grinboard.workspace import create_scratch_dir, materialize

LEADERBOARD_SCHEMA = record(
    hour_start=TIMESTAMP, place=INT, hashtag=STRING, smiles=LONG
)


def get_leaderboard_table(spark: SparkSession, path: str) -> ShardedTable:
    """Return the leaderboard table, sharded by day."""
    return ShardedTable(
        spark, path, LEADERBOARD_SCHEMA, shard=unix_date(utc_day("hour_start"))
    )


def restate_leaderboards(
    table: ShardedTable,
    source_statuses: DataFrame,
    deletions: DataFrame,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Rebuild the stored leaderboards for hours affected by deletions and return the changed ranks.

    ``source_statuses`` is the ``select_leaderboard_statuses`` output the table was built from, and
    ``deletions`` holds all deletion notices to date. Affected hours are fully recomputed, so
    hashtags can move up from below the cutoff and applying a notice is idempotent.
    """
    deleted_ids = deletions.select("status_id").distinct()
    affected_hours = materialize(
        source_statuses.join(deleted_ids, "status_id", "left_semi")
        .select("hour_start")
        .distinct()
    )
    remaining_statuses = source_statuses.join(
        affected_hours, "hour_start", "left_semi"
    ).join(deleted_ids, "status_id", "left_anti")
    new_leaderboards = materialize(build_hourly_leaderboards(remaining_statuses, top_n))

    shards = table.shards_of(affected_hours)
    existing = table.read(shards)
    changes = materialize(
        _diff_leaderboards(
            existing.join(affected_hours, "hour_start", "left_semi"), new_leaderboards
        )
    )
    table.replace(
        existing.join(affected_hours, "hour_start", "left_anti").unionByName(
            new_leaderboards
        ),
        shards,
    )
    return changes


def deletion_restatement(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store leaderboards for all statuses, apply the deletion notices and return the changes.

    Existing leaderboards in ``folder`` are reused, so only new notices produce changes.
    """
    source_statuses = materialize(
        select_leaderboard_statuses(read_statuses(spark, data_dir))
    )
    table = get_leaderboard_table(spark, folder or create_scratch_dir(spark, "boards"))
    if not table.exists():
        table.replace(build_hourly_leaderboards(source_statuses))
    return restate_leaderboards(
        table, source_statuses, read_table(spark, data_dir, "deletions")
    )


def _diff_leaderboards(
    old_leaderboards: DataFrame, new_leaderboards: DataFrame
) -> DataFrame:
    old = old_leaderboards.withColumnsRenamed(
        {"hashtag": "old_hashtag", "smiles": "old_smiles"}
    )
    new = new_leaderboards.withColumnsRenamed(
        {"hashtag": "new_hashtag", "smiles": "new_smiles"}
    )
    is_unchanged = equal_null("old_hashtag", "new_hashtag") & equal_null(
        "old_smiles", "new_smiles"
    )
    return old.join(new, ["hour_start", "place"], "full").filter(~is_unchanged)
