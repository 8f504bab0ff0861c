"""A log-structured Parquet table that supports appends without rewriting existing data."""

import uuid
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from grinboard.filesystem import Location
from grinboard.operators.conform import conform_to_schema, empty_frame
from grinboard.sinks.bookmark import Bookmark

MERGED_AT_ONCE = 16

MergeFunction = Callable[[DataFrame], DataFrame]


class SegmentedTable:
    """A table of immutable *segment* directories. A bookmark serves as the manifest of active
    segments and their metadata, which makes commits atomic.

    Segments written by this instance are deleted one commit after they become inactive, giving
    readers time to finish. Segments from earlier runs are only removed from the manifest.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._bookmark = Bookmark(spark, f"{path}/_bookmark")
        self._written: dict[str, Location] = {}

    @property
    def segments(self) -> dict[str, Any]:
        """The active segments, oldest first."""
        return self._bookmark.load().get("segments", {})

    @property
    def notes(self) -> dict[str, Any]:
        """The commit metadata, with the latest value for each key."""
        return self._bookmark.load().get("notes", {})

    def has_batch(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` has already been committed."""
        return self.notes.get("batch_id", -1) >= batch_id

    def read(self, names: Iterable[str] | None = None) -> DataFrame:
        """Read the named segments, or all active segments by default."""
        paths = [
            f"{self._path}/{name}"
            for name in (self.segments if names is None else names)
        ]
        if not paths:
            return empty_frame(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def write(self, df: DataFrame) -> str:
        """Write an uncommitted segment and return its name."""
        name = f"segment-{uuid.uuid4().hex}"
        segment_dir = Location(self._spark, f"{self._path}/{name}")
        conform_to_schema(df, self._schema).write.parquet(segment_dir.path)
        self._written[name] = segment_dir
        return name

    def commit(self, segments: dict[str, Any], **notes: Any) -> None:
        """Atomically replace the set of active segments with ``segments``."""
        previous = self._bookmark.load()
        self._bookmark.save(
            {"segments": segments, "notes": previous.get("notes", {}) | notes}
        )
        for name in (
            self._written.keys() - segments.keys() - previous.get("segments", {}).keys()
        ):
            self._written.pop(name).remove_folder()

    def append(self, df: DataFrame, merge: MergeFunction, **notes: Any) -> None:
        """Append ``df``, compacting the newest segments with ``merge`` when their level is full.

        With this tiered compaction, each row is rewritten O(log n) times over n appends.
        """
        levels = self.segments | {self.write(df): 0}
        while len(candidates := list(levels)[-MERGED_AT_ONCE:]) == MERGED_AT_ONCE:
            if levels[candidates[0]] != levels[candidates[-1]]:
                break
            level = max(levels.pop(name) for name in candidates)
            levels[self.write(merge(self.read(candidates)))] = level + 1
        self.commit(levels, **notes)

    def compact(self, merge: MergeFunction) -> None:
        """Compact all segments added by ``append`` into one using ``merge``."""
        self.commit(
            {self.write(merge(self.read())): max(self.segments.values(), default=0) + 1}
        )
