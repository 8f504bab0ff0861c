"""Sliding windows that keep the first value to arrive for each key.

Exploding every row into all of its windows multiplies the data by window / slide, or 60x with the
default options. Rows are therefore pre-aggregated per *pane* (one slide interval of arrivals), and
each pane entry is exploded only into the windows whose result it can affect.

Window and slide may be columns, so that jobs with different options can share one pass. In that
case, ``by`` lists the columns that identify a job, including the option columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
    struct,
    unix_seconds,
)

from grinboard.functions.time import format_utc_hour, time_bucket_end
from grinboard.operators.ranking import leaderboard_order, top_n_per_group

KEY_COLUMNS = ("hour_start", "hashtag")


def first_mention() -> Column:
    """Aggregate to the first row by arrival time, row id and count, as the struct ``first``."""
    return F.min(struct("arrived_at", "row_id", "count_smiles")).alias("first")


def first_count() -> Column:
    """Aggregate to the ``count_smiles`` of the ``first_mention``."""
    return first_mention()["count_smiles"].alias("count_smiles")


def key_order() -> list[Column]:
    """Return the sort order of keys within a window, consistent with the order of their labels."""
    return leaderboard_order("count_smiles", *KEY_COLUMNS)


def key_label() -> Column:
    """Format a key as its published label, e.g. ``2024-03-29 07, sunrise``."""
    return concat(format_utc_hour("hour_start"), lit(", "), "hashtag").alias(
        "hour_hashtag"
    )


@dataclass(frozen=True)
class SlidingWindows:
    """Windows of ``window_seconds`` that end on epoch-aligned multiples of ``slide_seconds``.

    If a key can have several entries in one pane, the ``within_pane`` columns define their order.
    """

    window_seconds: Column | int
    slide_seconds: Column | int
    by: Sequence[str] = ()
    within_pane: Sequence[str] = ()

    def pane_end(self, timestamp: Column | str) -> Column:
        """Return the end of the pane that contains ``timestamp``."""
        return time_bucket_end(timestamp, self.slide_seconds).alias("pane_end")

    def each_window_end(self, pane_end: Column | str = "pane_end") -> Column:
        """Explode a pane into one ``window_end`` per window that contains it."""
        first_end = unix_seconds(pane_end)
        return self._each_end(
            first_end, first_end + self.window_seconds - self.slide_seconds
        )

    def first_per_pane(self, mentions: DataFrame) -> DataFrame:
        """Aggregate mentions to one row per pane and key, keeping the first mention's count."""
        return mentions.groupBy(
            *self.by, self.pane_end("arrived_at"), *KEY_COLUMNS
        ).agg(first_count())

    def first_per_window(self, panes: DataFrame) -> DataFrame:
        """Return one row per window and key, with the count from the key's first pane in it."""
        return self._spread(self._with_reach(panes))

    def top_per_window(
        self,
        panes: DataFrame,
        top_n: int,
        after: int | None = None,
        until: int | None = None,
    ) -> DataFrame:
        """Return the ``top_n`` keys of each window ending in ``(after, until]`` (epoch seconds).

        Entries that cover the same range of windows are always ranked against each other, so only
        their ``top_n`` are exploded. That row count does not grow with input volume.
        """
        entries = self._with_reach(panes)
        if after is not None:
            earliest_end = lit(after).cast("long") + self.slide_seconds
            entries = entries.withColumn(
                "first_end", greatest("first_end", earliest_end)
            )
        if until is not None:
            entries = entries.withColumn("last_end", least("last_end", lit(until)))
        entries = entries.filter(col("first_end") <= col("last_end"))
        candidates = top_n_per_group(
            entries, [*self.by, "first_end", "last_end"], key_order(), top_n
        )
        return top_n_per_group(
            self._spread(candidates), [*self.by, "window_end"], key_order(), top_n
        )

    def _with_reach(self, panes: DataFrame) -> DataFrame:
        # An entry supplies its key's value from when the key's previous pane leaves the window
        # until its own pane does. Even a hot key has only one row per pane here.
        end = unix_seconds("pane_end")
        key_window = Window.partitionBy(*self.by, *KEY_COLUMNS).orderBy(
            "pane_end", *self.within_pane
        )
        previous_end = lag(end).over(key_window)
        return panes.select(
            *self.by,
            *KEY_COLUMNS,
            "count_smiles",
            greatest(end, previous_end + self.window_seconds).alias("first_end"),
            (end + self.window_seconds - self.slide_seconds).alias("last_end"),
        ).filter(col("first_end") <= col("last_end"))

    def _spread(self, entries: DataFrame) -> DataFrame:
        window_end = self._each_end(col("first_end"), col("last_end"))
        return entries.select(*self.by, window_end, *KEY_COLUMNS, "count_smiles")

    def _each_end(self, first_end: Column, last_end: Column) -> Column:
        ends = sequence(first_end, last_end, lit(self.slide_seconds).cast("long"))
        return explode(ends.cast("array<timestamp>")).alias("window_end")
