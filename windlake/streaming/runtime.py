"""Helpers to read feeds as streams and write them with exactly-once semantics across restarts."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from windlake.operators.frames import cached
from windlake.plans.row_log import RowLog
from windlake.schema import BATCH_NO, YEAR_MONTH, Feed
from windlake.session import apply_runtime_defaults
from windlake.sources.tables import Table

BatchWriter = Callable[[DataFrame, int], None]

# Use RocksDB to keep state on disk rather than on the heap, unless the session overrides it.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_settings_lock = threading.Lock()


def read_deliveries(
    spark: SparkSession,
    feed: Feed,
    input_dir: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream typed feed rows from the Parquet files that arrive under `input_dir`."""
    return (
        create_file_stream_reader(spark, max_files_per_batch)
        .schema(feed.delivery_schema)
        .parquet(input_dir)
    )


def create_file_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None
) -> DataStreamReader:
    """Create a recursive file stream reader that also picks up copies with old modification times."""
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader


@dataclass(frozen=True)
class StreamTarget:
    """The output location, checkpoint location and trigger of a streaming job.

    Attributes:
        folder: A directory on shared storage. A job started on it resumes from its last checkpoint.
        interval: A trigger interval such as `5 minutes`. If unset, the job processes all available
            data and then stops.
        partitions: The number of state store partitions, which cannot change after the job's first
            run. Defaults to the session's number of shuffle partitions.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    partitions: int | None = None

    def __post_init__(self) -> None:
        apply_runtime_defaults(self.spark)

    def table(self, *partition_by: str) -> Table:
        """Return the job's output table, partitioned by the given columns."""
        return Table(self.spark, f"{self.folder}/table", partition_by)

    def log(self, name: str) -> RowLog:
        """Return the named log of rows that the job has already processed."""
        return RowLog(self.spark, f"{self.folder}/seen_{name}")

    def read(self) -> DataFrame:
        """Read the job's output table without its batch and month columns."""
        return self.table().read().drop(BATCH_NO, YEAR_MONTH)

    def start(
        self,
        stream_df: DataFrame,
        write_batch: BatchWriter,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a checkpointed query that calls `write_batch` with each micro-batch and its ID.

        The last batch is replayed after a failure, so `write_batch` must be idempotent.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
        )
        conf = self.spark.conf
        settings = {
            key: conf.get(key, None) or value
            for key, value in _STATE_STORE_SETTINGS.items()
        }
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        # A query copies the session's settings when it starts, so they are needed only until then.
        with _settings_lock, _override_session_settings(self.spark, settings):
            return writer.start()


def with_batch_cache(write_batch: BatchWriter) -> BatchWriter:
    """Cache each batch for a writer that reads it several times. Lost blocks are recomputed."""

    def write_cached(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            write_batch(batch_df, batch_id)

    return write_cached


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
