"""Run checkpointed streaming queries that can be stopped and resumed at any point."""

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from relaylens.session import scoped_settings, get_shuffle_partitions
from relaylens.sources.folders import Directory

# For state that grows with the data: store it on disk in RocksDB, with changelog checkpointing.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs an extra read on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# For output that depends on the watermark: emit it even if no new rows arrive.
NO_DATA_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}

# Prevents session settings from leaking between queries started in different threads.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location, table paths and trigger of a streaming job.

    Without an ``interval`` such as ``"30 seconds"``, a run processes the available data and returns;
    with one, it runs until stopped. A later run in the same folder resumes from the checkpoint.

    The first run permanently fixes the number of state partitions. It uses ``state_partitions``,
    which should be sized for the eventual state, or defaults to the session's shuffle partitions.
    """

    folder: str
    interval: str | None = None
    state_partitions: int | None = None
    settings: Mapping[str, str] = field(default_factory=dict)

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def preferring(self, defaults: Mapping[str, str]) -> "StreamRun":
        """Return a copy with default Spark settings added; existing settings take precedence."""
        return replace(self, settings={**defaults, **self.settings})

    def append(self, stream: DataFrame, table: str) -> DataFrame:
        """Append a stream to a Parquet table exactly once, and return that table."""
        spark = stream.sparkSession
        self._run(
            spark, stream.writeStream.format("parquet").option("path", self.path(table))
        )
        return spark.read.schema(stream.schema).parquet(self.path(table))

    def for_each_batch(
        self,
        stream: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Call ``batch_fn`` with each micro-batch and its id. A batch is retried after a failure."""
        self._run(
            stream.sparkSession,
            stream.writeStream.outputMode(output_mode).foreachBatch(batch_fn),
        )

    def state(self, spark: SparkSession) -> DataFrame | None:
        """Return the latest state as ``key`` and ``value`` columns, or None if no batch committed."""
        if not any(
            map(str.isdigit, Directory(spark, self.path("checkpoint")).names("commits"))
        ):
            return None
        return spark.read.format("statestore").load(self.path("checkpoint"))

    def _run(self, spark: SparkSession, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", self.path("checkpoint")
        )
        n_partitions = self.state_partitions or get_shuffle_partitions(spark)
        settings = {"spark.sql.shuffle.partitions": str(n_partitions), **self.settings}
        # A query snapshots the session settings when it starts.
        with _QUERY_START_LOCK, scoped_settings(spark, settings):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
