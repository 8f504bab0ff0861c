"""Shared fixtures: a small Spark session and the test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path
from threading import Event

import pytest
from pyspark.sql import SparkSession

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with DST and a half-hour UTC offset to expose time zone dependencies."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.stage.maxConsecutiveAttempts", "50")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Spread small inputs across several shuffle partitions to mimic larger datasets."""
    overrides = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def lost_shuffles(spark):
    """Simulate executor loss by unregistering all shuffle output every second."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    executor_id = spark.conf.get("spark.executor.id")
    stop_event = Event()

    def drop_shuffle_outputs():
        while not stop_event.wait(1):
            tracker.removeOutputsOnExecutor(executor_id)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(drop_shuffle_outputs)
        yield
        stop_event.set()
        future.result()


@pytest.fixture
def shuffled_per_pass(spark, monkeypatch):
    """Spy on a function called once per iteration and record the bytes shuffled between calls."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]

    def track_shuffle_bytes(module, name: str) -> list[int]:
        original_func = getattr(module, name)
        snapshots = []
        shuffle_bytes = []

        def wrapper(*args):
            file_sizes = {}
            for local_dir in local_dirs:
                for file in local_dir.glob("*/shuffle_*.data"):
                    with suppress(FileNotFoundError):
                        file_sizes[file] = file.stat().st_size
            if snapshots:
                shuffle_bytes.append(
                    sum(file_sizes[file] for file in file_sizes.keys() - snapshots[-1])
                )
            snapshots.append(file_sizes)
            return original_func(*args)

        monkeypatch.setattr(module, name, wrapper)
        return shuffle_bytes

    return track_shuffle_bytes


@pytest.fixture(scope="session")
def small_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    from tests.odd_tables import write_edge_case_tables

    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    from tests.support import write_tables

    return write_tables(tmp_path_factory.mktemp("empty"))
