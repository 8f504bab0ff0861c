"""An updatable Parquet table for a single writer and concurrent readers."""

from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from grinboard.operators.conform import conform_to_schema, empty_frame
from grinboard.sinks.bookmark import Bookmark


class ShardedTable:
    """A table with atomic updates that rewrite only the affected shards.

    ``shard`` is an integer expression over a row, such as its day. Each shard has two directories
    (*sides*). An update writes to the inactive side and then activates it in the table's bookmark,
    so an interrupted update leaves the table unchanged. Deleted rows remain on the inactive side
    until the shard's next update.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        shard: Column | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._shard = lit(0) if shard is None else shard
        self._bookmark = Bookmark(spark, f"{path}/_bookmark")

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata saved with the latest commit."""
        return self._bookmark.load().get("notes", {})

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return bool(self._bookmark.load())

    def has_batch(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` has already been committed."""
        return self.notes.get("batch_id", -1) >= batch_id

    def shards_of(self, df: DataFrame) -> list[int]:
        """Collect the distinct shard IDs of ``df``: one integer per shard directory."""
        return [row[0] for row in df.select(self._shard).distinct().collect()]

    def read(self, shards: Collection[int] | None = None) -> DataFrame:
        """Read ``shards`` (default: all). The snapshot stays readable during the next update."""
        paths = [
            f"{self._path}/shard={shard}/side={side}"
            for shard, side in self._sides().items()
            if shards is None or shard in shards
        ]
        if not paths:
            return empty_frame(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def replace(
        self, df: DataFrame, shards: Collection[int] | None = None, **notes: Any
    ) -> None:
        """Overwrite ``shards`` (default: the whole table) with ``df``."""
        sides = self._sides()
        side_zero_shards = [shard for shard, side in sides.items() if side == 0]
        observation = Observation()
        (
            conform_to_schema(df, self._schema)
            .withColumn("shard", self._shard)
            .withColumn("side", col("shard").isin(side_zero_shards).cast("int"))
            .observe(observation, collect_set("shard").alias("shards"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("shard", "side")
            .parquet(self._path)
        )
        unchanged = (
            {} if shards is None else {s: sides[s] for s in sides if s not in shards}
        )
        updated = {
            shard: int(shard in side_zero_shards) for shard in observation.get["shards"]
        }
        self._bookmark.save({"sides": unchanged | updated, "notes": notes})

    def upsert(
        self, updates: DataFrame, merge: Callable[[DataFrame], DataFrame], **notes: Any
    ) -> None:
        """Rewrite the affected shards by applying ``merge`` to their rows plus ``updates``."""
        shards = self.shards_of(updates)
        self.replace(merge(self.read(shards).unionByName(updates)), shards, **notes)

    def _sides(self) -> dict[int, int]:
        return {
            int(shard): side
            for shard, side in self._bookmark.load().get("sides", {}).items()
        }
