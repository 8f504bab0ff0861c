"""Running totals over a stream, counting each status once by its earliest delivery.

Each micro-batch appends its partial aggregates to a table, and these are merged on read. If a batch
contains an earlier delivery of a status that was already counted, the affected keys are recomputed
from a narrow log of first deliveries. Results are therefore independent of micro-batch boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructType

from grinboard.operators.deliveries import summarize_deliveries
from grinboard.schemas import LONG, record
from grinboard.sinks.segments import SegmentedTable
from grinboard.streaming.home import JobHome

# A row with ``resets`` set is a tombstone that invalidates its key's rows from earlier batches.
_VERSION_SCHEMA = record(batch_id=LONG, resets=BooleanType())


@dataclass(frozen=True)
class StatusTotals:
    """An aggregate table with the given ``schema`` and one row per ``key``.

    ``shares`` maps statuses to rows of that schema. ``sums`` takes the latest arrival time in epoch
    microseconds and returns the aggregate expressions that merge those rows as of that time.
    """

    name: str
    key: Sequence[str]
    schema: StructType
    shares: Callable[[DataFrame], DataFrame]
    sums: Callable[[int], list[Column]]

    def start(
        self, summaries: DataFrame, home: JobHome, trigger_seconds: int
    ) -> StreamingQuery:
        """Start or resume aggregating a stream from ``summarize_deliveries`` into the table."""
        update = partial(self._update, home, self._table(home))
        return home.start_batches(
            self.name, summaries, update, trigger_seconds, "update"
        )

    def read(self, home: JobHome) -> DataFrame:
        """Read the current totals."""
        table = self._table(home)
        return self._added_up(self._valid(table.read()), table.notes.get("clock", 0))

    def _table(self, home: JobHome) -> SegmentedTable:
        schema = StructType([*self.schema, *_VERSION_SCHEMA])
        return SegmentedTable(home.spark, home.path(self.name), schema)

    def _update(
        self, home: JobHome, table: SegmentedTable, batch: DataFrame, batch_id: int
    ) -> None:
        if table.has_batch(batch_id):
            return
        is_revised = col("is_earliest") & col("seen_before")
        latest_arrival, has_revisions = batch.agg(
            F.max(unix_micros("last_arrived_at")), bool_or(is_revised)
        ).first()
        as_of_micros = max(latest_arrival, table.notes.get("clock", latest_arrival))
        first_deliveries = batch.filter("is_earliest").select(
            "status_id", "arrived_at", "facts"
        )
        delivery_log = home.log(f"{self.name}_firsts", first_deliveries.schema)
        contributions = self._shares_of(delivery_log.append(first_deliveries, batch_id))
        stale_keys = contributions.select(*self.key).limit(0)
        if has_revisions:
            versions = delivery_log.read().join(
                batch.filter(is_revised), "status_id", "left_semi"
            )
            stale_keys = self._shares_of(versions).select(*self.key)
            current = summarize_deliveries(
                delivery_log.read(), "facts.*", where=col("facts").isNotNull()
            )
            contributions = contributions.join(
                stale_keys, [*self.key], "left_anti"
            ).unionByName(
                self._shares_of(current).join(stale_keys, [*self.key], "left_semi")
            )

        def build_segment(df: DataFrame, reset_keys: DataFrame) -> DataFrame:
            tombstones = reset_keys.select(
                *self.key, lit(True).alias("resets")
            ).distinct()
            segment = self._added_up(df, as_of_micros).unionByName(
                tombstones, allowMissingColumns=True
            )
            return segment.withColumn("batch_id", lit(batch_id))

        table.append(
            build_segment(contributions, stale_keys),
            lambda df: build_segment(self._valid(df), df.filter("resets")),
            batch_id=batch_id,
            clock=as_of_micros,
        )

    def _shares_of(self, deliveries: DataFrame) -> DataFrame:
        return self.shares(
            deliveries.filter("facts IS NOT NULL").select("arrived_at", "facts.*")
        )

    def _valid(self, df: DataFrame) -> DataFrame:
        last_reset = F.max(when(col("resets"), col("batch_id")).otherwise(0))
        with_last_reset = df.withColumn(
            "since", last_reset.over(Window.partitionBy(*self.key))
        )
        return with_last_reset.filter("resets IS NULL AND batch_id >= since")

    def _added_up(self, df: DataFrame, as_of_micros: int) -> DataFrame:
        return df.groupBy(*self.key).agg(*self.sums(as_of_micros))
