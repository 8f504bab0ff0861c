"""A small store for job metadata, kept on shared storage and replaced atomically."""

import json
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from grinboard.filesystem import Location

_PARTIAL_WRITE_ERRORS = (
    "org.apache.hadoop.fs.ChecksumException",
    "java.io.EOFException",
)


class Bookmark:
    """Metadata in two alternating JSON files, so a partial write preserves the previous version."""

    def __init__(self, spark: SparkSession, path: str):
        self._copies = [Location(spark, f"{path}-{slot}.json") for slot in (0, 1)]

    def load(self) -> dict[str, Any]:
        """Return the last saved values, or an empty dict before the first save."""
        return self._latest()["values"]

    def save(self, values: dict[str, Any]) -> None:
        version = self._latest()["version"] + 1
        self._copies[version % 2].write_text(
            json.dumps({"version": version, "values": values})
        )

    def _latest(self) -> dict[str, Any]:
        snapshots = [{"version": -1, "values": {}}]
        for location in self._copies:
            try:
                if location.exists():
                    snapshots.append(json.loads(location.read_text()))
            except json.JSONDecodeError:
                continue
            except Py4JJavaError as error:
                if (
                    error.java_exception.getClass().getName()
                    not in _PARTIAL_WRITE_ERRORS
                ):
                    raise
        return max(snapshots, key=lambda snapshot: snapshot["version"])
