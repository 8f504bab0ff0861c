"""Append-only directory sink that writes each streaming micro-batch exactly once."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from grinboard.filesystem import Location
from grinboard.operators.conform import conform_to_schema, empty_frame
from grinboard.sources.tables import stream_files


@dataclass(frozen=True)
class BatchLog:
    """A log with one subdirectory per micro-batch, named to sort in write order.

    Each batch is written to a hidden staging directory and then renamed, so readers never see a
    partial batch. Like Spark checkpoints, this requires a file system with atomic renames.
    """

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` unless the batch is already committed; return the batch's stored rows."""
        target = Location(self.spark, f"{self.path}/batch-{batch_id:012d}")
        if not target.exists():
            staging = Location(self.spark, f"{self.path}/_draft-{uuid.uuid4().hex}")
            conform_to_schema(df, self.schema).write.format(self.file_format).save(
                staging.path
            )
            staging.rename_to(target)
        return self._read(target.path)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        if not Location(self.spark, self.path).exists():
            return empty_frame(self.spark, self.schema)
        return self._read(self.path)

    def stream(self) -> DataFrame:
        """Read the log as a streaming source for a downstream query."""
        Location(self.spark, self.path).make_folder()
        return stream_files(self.spark, self.path, self.schema, self.file_format)

    def _read(self, path: str) -> DataFrame:
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        return reader.option("recursiveFileLookup", True).load(path)
