"""Persist intermediate results to shared storage so that jobs survive executor loss."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from grinboard.filesystem import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_lock = threading.Lock()
_overrides: dict[tuple, tuple[int, dict[str, str]]] = {}
_shipped_app_ids: set[str] = set()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all machines of the cluster can reach, from ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="grinboard-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage for the lifetime of the application."""
    scratch_dir = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    Location(spark, scratch_dir).make_temporary_folder()
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet on shared storage and read it back, truncating its lineage.

    Spark then knows the actual size of the result: it broadcasts the table in joins if it is under
    the session's threshold, and otherwise shuffles it and splits skewed partitions.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, "step")
    df.write.parquet(f"{scratch_dir}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
    _materialized_paths[materialized_df] = scratch_dir
    return materialized_df


def delete_materialized(df: DataFrame) -> None:
    """Delete the files backing a ``materialize`` result. Call only after its last read."""
    if df in _materialized_paths:
        Location(df.sparkSession, _materialized_paths.pop(df)).remove_folder()


def checkpoint(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but preserves partitions and ordering and is faster for small steps."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration with ``values``.

    If threads request the same overrides concurrently, the last to exit restores the originals.
    """
    override_key = (id(spark), *values.items())
    with _lock:
        ref_count, original_conf = _overrides.get(override_key) or (
            0,
            {key: spark.conf.get(key) for key in values},
        )
        _overrides[override_key] = (ref_count + 1, original_conf)
        for key, value in values.items():
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _lock:
            ref_count, _ = _overrides.pop(override_key)
            if ref_count > 1:
                _overrides[override_key] = (ref_count - 1, original_conf)
            else:
                for key, value in original_conf.items():
                    spark.conf.set(key, value)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so Python tasks can import it on executors that lack it."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parent
        zip_buffer = io.BytesIO()
        if package_dir.is_dir():
            with zipfile.ZipFile(zip_buffer, "w") as archive:
                for module in sorted(package_dir.rglob("*.py")):
                    archive.writestr(
                        str(module.relative_to(package_dir.parent)), module.read_bytes()
                    )
            path = f"{create_scratch_dir(spark, 'library')}/{package_dir.name}.zip"
            Location(spark, path).write_bytes(zip_buffer.getvalue())
            sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)
