"""The working directory that holds a streaming job's output, checkpoints and clock ticks."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from grinboard.filesystem import Location
from grinboard.options import DEFAULT_TRIGGER_SECONDS, require_at_least
from grinboard.schemas import LONG, STRING, TABLE_SCHEMAS, TIMESTAMP, record
from grinboard.sinks.batch_log import BatchLog
from grinboard.sinks.bookmark import Bookmark
from grinboard.sources.replay import Replay
from grinboard.sources.tables import read_table, stream_files, table_path
from grinboard.workspace import create_scratch_dir

# The minimum watermark delay. It keeps a timestamp open, since more rows with the same
# timestamp may arrive in the next micro-batch.
MIN_WATERMARK_SECONDS = 0.001

RUN_LOG_SCHEMA = record(job=STRING, due_at=TIMESTAMP, results=LONG, message=STRING)

_MAX_TIMESTAMP = datetime(9999, 1, 1, tzinfo=timezone.utc)
_TICK_FILENAME_FORMAT = "%Y%m%dT%H%M%S%f.json"

# Defaults for settings the session leaves unset. State is stored on disk with changelog
# checkpointing, and row count tracking is disabled because it costs a read per write. Session
# windows are merged before the shuffle so that a hot key does not send all its rows to one task.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_STATE_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class JobHome:
    """A job's directory on shared storage. Restarting with the same home resumes the job.

    With ``catch_up``, queries stop after processing the available input; otherwise they keep
    running on a processing-time trigger.

    Event time is the arrival time stored in each row, so a replay gives the same results as a live
    run. Time spans close when a later row arrives or ``advance_clock`` is called.
    """

    spark: SparkSession
    folder: str
    catch_up: bool = False
    is_scratch: bool = False

    @classmethod
    def scratch(cls, spark: SparkSession) -> "JobHome":
        """Create a temporary home in catch-up mode that lasts as long as the application."""
        return cls(
            spark, create_scratch_dir(spark, "job"), catch_up=True, is_scratch=True
        )

    @classmethod
    def for_run(cls, spark: SparkSession, folder: str | None) -> "JobHome":
        """Return a home for a run that processes the available input and then stops.

        With ``folder``, the job resumes from its last checkpoint and leaves open spans for the
        next run. Without it, the job starts with no state and treats its input as complete.
        """
        if folder is not None:
            return cls(spark, folder, catch_up=True)
        home = cls.scratch(spark)
        home.close_input()
        return home

    @classmethod
    def for_instalments(cls, spark: SparkSession, folder: str | None) -> "JobHome":
        """Like ``for_run``, but for a job that runs once per chunk yielded by ``instalments``."""
        return (
            cls.scratch(spark) if folder is None else cls(spark, folder, catch_up=True)
        )

    def path(self, name: str) -> str:
        """Return the path of ``name`` in the job directory."""
        return f"{self.folder}/{name}"

    def log(
        self, name: str, schema: StructType, file_format: str = "parquet"
    ) -> BatchLog:
        """Return the output log ``name``, to which each micro-batch appends idempotently."""
        return BatchLog(self.spark, self.path(name), schema, file_format)

    def run_log(self) -> BatchLog:
        """Return the log in which a ranking job records its batches or windows."""
        return self.log("run_log", RUN_LOG_SCHEMA)

    def pin(self, name: str, **options: int | str) -> None:
        """Persist the options the job's state depends on, and raise if they change on restart."""
        bookmark = Bookmark(self.spark, self.path(f"progress/{name}-options"))
        saved_options = bookmark.load()
        if not saved_options:
            bookmark.save(options)
        elif saved_options != options:
            raise ValueError(
                f"{self.folder} holds a job started with {saved_options}, not {options}"
            )

    def advance_clock(self, timestamp: datetime) -> None:
        """Write a tick signaling that all rows that arrived before ``timestamp`` have landed.

        For chained queries, the upstream query must also have emitted those rows.
        """
        if timestamp.utcoffset() is None:
            raise ValueError(f"{timestamp} has no time zone")
        filename = timestamp.astimezone(timezone.utc).strftime(_TICK_FILENAME_FORMAT)
        tick_file = Location(self.spark, self.path(f"clock/{filename}"))
        if not tick_file.exists():
            temp_file = Location(self.spark, self.path(f"clock/_{filename}"))
            temp_file.write_text(f'{{"tick": "{timestamp.isoformat()}"}}\n')
            temp_file.rename_to(tick_file)

    def close_input(self) -> None:
        """Mark the input as complete so that all pending results are published."""
        self.advance_clock(_MAX_TIMESTAMP)

    def latest_tick(self) -> float | None:
        """Return the latest timestamp passed to ``advance_clock``, in epoch seconds."""
        filenames = Location(self.spark, self.path("clock")).names_inside()
        latest = max((name for name in filenames if name[0].isdigit()), default=None)
        return (
            latest
            and datetime.strptime(
                f"{latest}Z", f"{_TICK_FILENAME_FORMAT}%z"
            ).timestamp()
        )

    def ticks(self, time_column: str = "arrived_at") -> DataFrame:
        """Return a stream of the timestamps passed to ``advance_clock``."""
        Location(self.spark, self.path("clock")).make_folder()
        ticks = stream_files(
            self.spark, self.path("clock"), record(tick=TIMESTAMP), "json"
        )
        return ticks.toDF(time_column)

    def with_clock(
        self,
        df: DataFrame,
        watermark_seconds: float = 0,
        time_column: str = "arrived_at",
    ) -> DataFrame:
        """Union ``df`` with the clock ticks and apply a watermark that both advance.

        Tick rows are null in every column except ``time_column``.
        """
        # Make every column nullable. Spark would reject the state schema if a column were
        # nullable only in micro-batches that contain a tick.
        has_time = col(time_column).isNotNull()
        nullable_df = df.select(
            [when(has_time, col(name)).alias(name) for name in df.columns]
        )
        with_ticks = nullable_df.unionByName(
            self.ticks(time_column), allowMissingColumns=True
        )
        return with_ticks.withWatermark(time_column, f"{watermark_seconds:.3f} seconds")

    def instalments(
        self, data_dir: str, table: str, columns: Sequence[str], num_chunks: int
    ) -> Iterator[DataFrame]:
        """Yield one stream of the table's ``columns`` for each run of the job.

        A scratch home replays the full history in ``num_chunks`` chunks, in arrival order, and
        closes its input with the last one. Any other home reads the files added since its last run.
        """
        schema = StructType([TABLE_SCHEMAS[table][name] for name in columns])
        if not self.is_scratch:
            yield stream_files(self.spark, table_path(data_dir, table), schema)
            return
        history = read_table(self.spark, data_dir, table)
        replay = Replay(
            history.select(*dict.fromkeys([*columns, "arrived_at"])),
            "arrived_at",
            num_chunks,
        )
        while not replay.finished:
            replay.deliver_next()
            if replay.finished:
                self.close_input()
            yield replay.stream(schema)

    def start_batches(
        self,
        name: str,
        df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        trigger_seconds: int = DEFAULT_TRIGGER_SECONDS,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler`` with each non-empty micro-batch and its ID.

        The handler must be idempotent, since a batch may be retried.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Spark 4.1 fails to cache a micro-batch with a known sort order. This coalesce
            # merges no partitions, but drops the ordering from the plan.
            batch = batch.coalesce(2**31 - 1).persist()
            try:
                # count() also forces every partition to commit its state, even if none is written.
                if batch.count():
                    batch_handler(batch, batch_id)
            finally:
                batch.unpersist()

        writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        return self.start(name, writer, trigger_seconds)

    def start_table(
        self, name: str, df: DataFrame, trigger_seconds: int = DEFAULT_TRIGGER_SECONDS
    ) -> StreamingQuery:
        """Start a query that appends ``df`` to the Parquet table ``name``, exactly once."""
        writer = df.writeStream.format("parquet").option("path", self.path(name))
        return self.start(name, writer, trigger_seconds)

    def read_table(self, name: str, schema: StructType) -> DataFrame:
        """Read the rows committed by ``start_table``."""
        return self.spark.read.schema(schema).parquet(self.path(name))

    def start(
        self, name: str, writer: DataStreamWriter, trigger_seconds: int
    ) -> StreamingQuery:
        """Start a query that checkpoints its progress and state under ``name``."""
        require_at_least(1, trigger_seconds=trigger_seconds)
        if self.catch_up:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
        with _state_settings(self.spark):
            return writer.option(
                "checkpointLocation", self.path(f"progress/{name}")
            ).start()


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    settings = dict(_STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # State partitions are never coalesced, and the default 200 would overload one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # A query copies the session config on startup, so these settings can be unset afterwards.
    with _QUERY_START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
