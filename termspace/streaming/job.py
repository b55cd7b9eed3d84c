"""Base classes for streaming jobs: directory layout, checkpointing and exactly-once micro-batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from termspace.sources.filesystem import Location
from termspace.sources.versioned import VersionedTable

# Duplicates can arrive at any time, so deduplication state is unbounded. RocksDB keeps it on disk, off the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for config keys the session has not set. A query copies the config on start."""
    defaults = dict(STATE_STORE_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition has its own state store, and Spark's default of 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that writes its output to ``FOLDER/table`` and its checkpoint to ``FOLDER/checkpoint``.

    When restarted on the same directory, it resumes from the checkpoint without losing or duplicating rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start consuming ``stream``. ``trigger`` is passed to Spark, for example ``processingTime="1 minute"``."""
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with _state_store_defaults(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all currently available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()
        return self

    def result(self) -> DataFrame:
        return self.read(self.spark, self.folder)

    @classmethod
    @abstractmethod
    def read(cls, spark: SparkSession, folder: str) -> DataFrame:
        """Return the output as of the last committed batch. Safe to call from any session while the job runs."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter: ...


class VersionedTableJob(StreamJob):
    """A streaming job that commits to a ``VersionedTable`` once per micro-batch.

    The batch id is committed atomically with the data, which makes writes idempotent: a batch that Spark replays
    after a restart is detected and skipped.
    """

    schema: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self.table_in(spark, folder)

    @classmethod
    def table_in(cls, spark: SparkSession, folder: str) -> VersionedTable:
        return VersionedTable(spark, f"{folder}/table", cls.schema, cls._combine)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> DataFrame:
        return cls.table_in(spark, folder).read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operations."""
        return stream

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        """Merge the rows appended by different batches."""
        return df

    @abstractmethod
    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        """Commit the batch to the table, recording ``batch_id`` in the commit metadata (``facts``)."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        if (
            "batch_id" in self.table.facts()
            and not Location(self.spark, f"{self.folder}/checkpoint").exists()
        ):
            raise RuntimeError(
                f"{self.folder} has lost its checkpoint, so new batches could not be told from old ones"
            )
        return (
            self._prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_once)
        )

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self.table.facts().get("batch_id", -1):
            self._apply(batch, batch_id)
        else:
            # Spark commits its state store only if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
