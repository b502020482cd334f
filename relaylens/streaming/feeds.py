"""Parquet file streaming sources, and replay of stored tables through them."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from relaylens.functions.clock import epoch_micros
from relaylens.functions.numbers import quotient
from relaylens.plans.sizing import TASK_BYTES, estimate_num_partitions
from relaylens.sources.folders import Directory, resolve_output_dir
from relaylens.sources.schemas import SCHEMAS
from relaylens.sources.tables import read_table
from relaylens.streaming.runs import StreamRun

NUM_DELIVERIES = 3
# Approximate maximum input size per micro-batch when processing a backlog.
BATCH_BYTES = 64 * 1024**3
# Jobs that need roughly time-ordered input tolerate events out of order by less than this.
MAX_OUT_OF_ORDER_MINUTES = 60

# By default, the file source skips files that are a week older than the newest it has seen.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# Maps a DataFrame to a column that assigns each row a delivery index below ``NUM_DELIVERIES``.
DeliverySchedule = Callable[[DataFrame], Column]
# Takes one streaming DataFrame per table and a ``StreamRun``; returns the job's persisted result.
StreamingJob = Callable[..., DataFrame]


def read_feed(
    spark: SparkSession, table_name: str, inbox: str, **options: str
) -> DataFrame:
    """Stream a session table from Parquet files as they arrive anywhere under ``inbox``.

    ``options`` are passed to the file source; ``maxBytesPerTrigger`` limits the micro-batch size.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        **_FILE_SOURCE_OPTIONS | options
    )
    return reader.parquet(inbox)


def schedule_by_hash(*columns: str) -> DeliverySchedule:
    """Assign rows to deliveries by hash, so that most of them arrive late."""
    return lambda df: pmod(xxhash64(*columns), NUM_DELIVERIES)


def schedule_by_time(time_col: str) -> DeliverySchedule:
    """Assign rows to deliveries by consecutive, equal-width ranges of ``time_col``."""

    def assign_delivery(df: DataFrame) -> Column:
        min_us, max_us = df.agg(
            epoch_micros(F.min(time_col)), epoch_micros(F.max(time_col))
        ).first()
        if min_us is None:
            return lit(0)
        return quotient(
            epoch_micros(time_col) - min_us, (max_us - min_us) // NUM_DELIVERIES + 1
        )

    return assign_delivery


class StreamReplayer:
    """Replays stored tables through a streaming job, for backfills and restart testing.

    Each table is copied into deliveries regardless of its size and layout, and the job is restarted
    after each delivery. If the output directory already holds a replay, that replay is resumed.
    By default, ``estimate_num_partitions`` sizes the state store for the replayed tables only; set
    ``state_partitions`` explicitly if a live stream will continue from the replay.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        name: str,
        state_partitions: int | None = None,
        bytes_per_task: int = TASK_BYTES,
    ):
        self._spark, self._data_dir = spark, data_dir
        self._state_partitions = state_partitions
        self._bytes_per_task = bytes_per_task
        self._folder = f"{resolve_output_dir(spark, out_dir)}/{name}"

    def on_schedule(
        self, job: StreamingJob, **schedules: DeliverySchedule
    ) -> DataFrame:
        """Replay the named tables to an order-dependent job, with one micro-batch per delivery."""
        return self._replay(job, schedules, {})

    def in_any_order(
        self, job: StreamingJob, table_name: str, schedule: DeliverySchedule
    ) -> DataFrame:
        """Replay a table to an order-independent job, in micro-batches of up to ``BATCH_BYTES``."""
        return self._replay(
            job, {table_name: schedule}, {"maxBytesPerTrigger": str(BATCH_BYTES)}
        )

    def _replay(
        self, job: StreamingJob, schedules: dict[str, DeliverySchedule], options: dict
    ) -> DataFrame:
        partition_counts = (
            estimate_num_partitions(self._read(name), self._bytes_per_task)
            for name in schedules
        )
        run = StreamRun(
            self._folder,
            state_partitions=self._state_partitions or max(partition_counts),
        )
        deliveries = zip(
            *(
                self._deliveries(*table_schedule, options)
                for table_schedule in schedules.items()
            )
        )
        return [job(*stream_dfs, run) for stream_dfs in deliveries][-1]

    def _deliveries(
        self, table_name: str, schedule: DeliverySchedule, options: dict
    ) -> Iterator[DataFrame]:
        """Move staged deliveries into the inbox one at a time, yielding the stream after each."""
        replay_dir = Directory(self._spark, f"{self._folder}/replay/{table_name}")
        if not replay_dir.has("inbox"):
            df = self._read(table_name)
            writer = df.withColumn("delivery", schedule(df)).write.partitionBy(
                "delivery"
            )
            writer.mode("overwrite").parquet(f"{replay_dir.path}/staged")
            replay_dir.make("inbox")
        stream_df = read_feed(
            self._spark, table_name, f"{replay_dir.path}/inbox", **options
        )
        for index in range(NUM_DELIVERIES):
            if replay_dir.has(f"staged/delivery={index}"):
                replay_dir.rename(f"staged/delivery={index}", f"inbox/{index}")
            yield stream_df

    def _read(self, table_name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, table_name)
