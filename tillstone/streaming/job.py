"""Base class for streaming jobs, handling state storage and exactly-once batch commits."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstone.session import shuffle_partitions, max_partition_bytes
from tillstone.sources.published import Transaction, Snapshot, load_current_snapshot
from tillstone.sources.scratch import scratch_scope
from tillstone.streaming.inputs import get_max_file_bytes, parquet_stream

# Config for jobs whose state grows with the input and should be kept off the JVM heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _override_conf(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _apply_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    return _override_conf(spark, {name: settings[name] for name in unset_keys})


class StreamJob(ABC):
    """Incrementally updates the tables in an output folder from a stream.

    Each micro-batch's changes are committed in a single snapshot along with its batch ID. If Spark
    replays the last batch after a stop or crash, the ID identifies it as already committed. The
    Spark checkpoint is stored in the same folder so that it stays with the tables.
    """

    output_mode: ClassVar[str] = "append"
    default_settings: ClassVar[Mapping[str, str]] = {}
    task_bytes: ClassVar[int | None] = None
    """Maximum input bytes per task, for jobs whose rows are much larger in memory than on disk."""

    def __init__(self, spark: SparkSession, output_folder: str):
        self.spark = spark
        self.output_folder = output_folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming transformation whose micro-batches are passed to `apply`."""
        return stream

    @abstractmethod
    def apply(self, txn: Transaction, batch: DataFrame) -> None:
        """Write one micro-batch's changes to the transaction."""

    @abstractmethod
    def summarize(self, snapshot: Snapshot) -> DataFrame:
        """Compute the job's result from a snapshot of its tables."""

    def result(self) -> DataFrame:
        """Return the result as of the last committed batch. Safe to call while the job is running."""
        return self.summarize(load_current_snapshot(self.spark, self.output_folder))

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that triggers every `interval` or, if unset, stops after the available data."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _apply_conf_defaults(self.spark, self.default_settings):
            return (
                self.prepare(stream)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.output_folder}/_checkpoint")
                .foreachBatch(self._publish_batch)
                .trigger(**trigger)
                .start()
            )

    def run(self, stream: DataFrame, interval: str | None = None) -> DataFrame:
        """Start the job, wait for it to terminate, and return its result."""
        self.start(stream, interval).awaitTermination()
        return self.result()

    def run_on_files(self, path: str, interval: str | None = None) -> DataFrame:
        """Run the job on the Parquet files at `path`, limiting each task's input to `task_bytes`.

        A backlog produces more batches, not larger ones. The number of state partitions is fixed on
        the first run, sized for the largest file present at that time.
        """
        spark = self.spark
        max_task_bytes = self.task_bytes
        if not max_task_bytes:
            return self.run(parquet_stream(spark, path), interval)
        num_tasks = max(
            shuffle_partitions(spark),
            math.ceil(get_max_file_bytes(spark, path) / max_task_bytes),
        )
        partition_conf = {
            "spark.sql.shuffle.partitions": num_tasks,
            "spark.sql.files.maxPartitionBytes": min(
                max_task_bytes, max_partition_bytes(spark)
            ),
        }
        with _override_conf(spark, partition_conf):
            return self.run(
                parquet_stream(spark, path, batch_bytes=num_tasks * max_task_bytes),
                interval,
            )

    def _publish_batch(self, batch: DataFrame, batch_id: int) -> None:
        txn = Transaction(batch.sparkSession, self.output_folder)
        if batch_id <= txn.notes.get("batch_id", -1):
            # Stateful operators save their state only when their output is consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(batch.sparkSession):
            self.apply(txn, batch)
        for table in txn.tables:
            txn.compact(table)
        txn.notes["batch_id"] = batch_id
        txn.publish()
