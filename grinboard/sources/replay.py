"""Replay an archived table as a time-ordered file stream.

Archives are unordered, but streaming jobs expect time to advance from one micro-batch to the
next. A replay lets a job process a long history one chunk at a time, and be stopped and resumed
between chunks. The rows themselves are not modified.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, unix_seconds
from pyspark.sql.types import StructType

from grinboard.filesystem import Location
from grinboard.options import require_at_least
from grinboard.sources.tables import stream_files
from grinboard.workspace import create_scratch_dir


class Replay:
    """A table staged for replay in ``instalments`` chunks of equal ``time_column`` duration."""

    def __init__(self, df: DataFrame, time_column: str, instalments: int):
        require_at_least(1, instalments=instalments)
        self._spark = df.sparkSession
        self._schema = df.schema
        self._instalments = instalments
        self._delivered = 0
        scratch_dir = create_scratch_dir(self._spark, "replay")
        self._waiting = f"{scratch_dir}/waiting"
        self._inbox = f"{scratch_dir}/inbox"

        epoch_seconds = unix_seconds(time_column)
        min_ts, max_ts = (
            df.agg(F.min(epoch_seconds), F.max(epoch_seconds)).na.fill(0).first()
        )
        chunk_seconds = (max_ts - min_ts) // instalments + 1
        chunked = df.withColumn(
            "instalment", floor((epoch_seconds - min_ts) / chunk_seconds)
        )
        chunked.write.partitionBy("instalment").parquet(self._waiting)
        Location(self._spark, self._inbox).make_folder()

    @property
    def finished(self) -> bool:
        """Whether all chunks have been delivered."""
        return self._delivered == self._instalments

    def deliver_next(self) -> None:
        """Move the next chunk's files, if any, into the stream's input directory."""
        chunk_dir = Location(
            self._spark, f"{self._waiting}/instalment={self._delivered}"
        )
        if chunk_dir.exists():
            chunk_dir.rename_to(
                Location(self._spark, f"{self._inbox}/{self._delivered}")
            )
        self._delivered += 1

    def stream(self, schema: StructType | None = None) -> DataFrame:
        """Stream delivered and future chunks using ``schema``, or the full schema by default."""
        return stream_files(self._spark, self._inbox, schema or self._schema)
