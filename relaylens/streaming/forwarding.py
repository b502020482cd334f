"""Forward out-of-order and duplicated chunks in sequence, exactly once per byte stream.

Each stream has a cursor: the number of chunks forwarded so far. Chunks after a sequence gap are
buffered until the missing chunk arrives, however late. Cursors and buffers are stored in tables
rather than per-key streaming state, because one lost chunk can leave a hot stream with more
buffered bytes than a single task could handle.

A buffered chunk is written once, by the batch it arrived in. It is not read again until its stream
receives the missing chunk, so a permanently lost chunk adds no cost to later batches.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, length, lit, when

from relaylens.functions.columns import case_when
from relaylens.functions.numbers import coalesce_zero, sum_if
from relaylens.operators.joins import lookup_join
from relaylens.operators.ranking import latest_per_key
from relaylens.operators.windows import RowNumber, RunningSum, apply_windows
from relaylens.plans.lineage import cached, materialize, scratch_scope
from relaylens.sources.schemas import CHUNK_KEY, STREAM_KEY
from relaylens.streaming.feeds import StreamReplayer, schedule_by_time
from relaylens.streaming.runs import StreamRun
from relaylens.streaming.tables import AppendOnlyTable, LayeredTable

# ``held_since`` is the earliest batch that may contain a chunk still buffered for the stream.
_CURSOR_SCHEMA = """
    conn_id BIGINT, direction STRING, batch BIGINT, n_forwarded BIGINT, bytes_forwarded BIGINT,
    ended BOOLEAN, last_seq BIGINT, held_since BIGINT"""


class Forwarder:
    """Manages the tables of a forwarding job and updates them for each micro-batch."""

    def __init__(self, chunks: DataFrame, run: StreamRun):
        spark = chunks.sparkSession
        keep_latest = partial(latest_per_key, keys=STREAM_KEY, order=["batch"])
        self.forwarded = AppendOnlyTable(spark, run.path("forwarded"), chunks.schema)
        self.held = AppendOnlyTable(
            spark, run.path("held"), _with_chunk_size(chunks).schema
        )
        self.cursors = LayeredTable(
            spark, run.path("cursors"), _CURSOR_SCHEMA, keep_latest
        )

    def advance(self, batch_df: DataFrame, batch_id: int) -> None:
        """Advance the cursors, forward contiguous chunks, and buffer new chunks that follow a gap.

        Safe to retry: it reads the tables as of the previous batch and commits the cursors last.
        """
        seq, cursor = col("seq"), col("n_forwarded")
        with cached(_with_chunk_size(batch_df)) as new_chunks, scratch_scope():
            prev_cursors = materialize(
                self.cursors.read(batch_id, among=new_chunks.select(STREAM_KEY))
            )
            candidates = new_chunks.unionByName(
                self._unblocked(prev_cursors, new_chunks, batch_id)
            )
            next_cursors = materialize(
                _advance_cursors(prev_cursors, candidates, batch_id)
            )

            def join_cursors(chunks: DataFrame) -> DataFrame:
                return lookup_join(chunks, next_cursors, STREAM_KEY, ["seq"])

            to_forward = join_cursors(candidates.distinct()).filter(
                (seq >= col("start")) & (seq < cursor)
            )
            self.forwarded.append(to_forward.sortWithinPartitions(CHUNK_KEY), batch_id)
            to_buffer = join_cursors(new_chunks.distinct()).filter(
                (seq > cursor) & ~col("ended")
            )
            self.held.append(to_buffer.sortWithinPartitions(CHUNK_KEY), batch_id)
            self.cursors.add(next_cursors, batch_id)

    def stream_states(self) -> DataFrame:
        """Return each stream's progress and state: ended, waiting for a chunk, or open."""
        cursors = self.cursors.read()
        is_waiting = col("held_since").isNotNull()
        buffered_keys = self.held.read().select(CHUNK_KEY).distinct()
        backlogs = (
            lookup_join(
                buffered_keys, cursors.filter(is_waiting), STREAM_KEY, ["seq"], "inner"
            )
            .groupBy(STREAM_KEY)
            .agg(count_if(col("seq") > col("n_forwarded")).alias("n_waiting"))
        )
        state_cases = [(col("ended"), "ended"), (is_waiting, "waiting")]
        return cursors.join(backlogs, STREAM_KEY, "left").select(
            *STREAM_KEY,
            "n_forwarded",
            "bytes_forwarded",
            case_when(state_cases, otherwise="open").alias("state"),
            coalesce_zero("n_waiting").alias("n_waiting"),
        )

    def _unblocked(
        self, cursors: DataFrame, new_chunks: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the buffered chunks of streams whose next expected chunk is in ``new_chunks``."""
        expected_chunks = cursors.filter("held_since IS NOT NULL").withColumnRenamed(
            "n_forwarded", "seq"
        )
        unblocked_streams = materialize(
            expected_chunks.join(new_chunks, CHUNK_KEY, "left_semi")
        )
        [(first_batch_id,)] = unblocked_streams.agg(
            coalesce(F.min("held_since"), lit(batch_id))
        ).collect()
        buffered_chunks = self.held.read(range(first_batch_id, batch_id))
        return lookup_join(
            buffered_chunks, unblocked_streams, STREAM_KEY, ["seq"], "left_semi"
        )


def forward_in_order(chunks: DataFrame, run: StreamRun) -> DataFrame:
    """Append each chunk to the ``forwarded`` table once all preceding chunks are forwarded."""
    forwarder = Forwarder(chunks, run)
    run.for_each_batch(chunks, forwarder.advance)
    return forwarder.stream_states()


def forwarded_streams(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forward a feed of chunks in order and exactly once per byte stream, across restarts."""
    replayer = StreamReplayer(spark, data_dir, out_dir, "forwarded_streams")
    return replayer.in_any_order(
        forward_in_order, "relay_chunks", schedule_by_time("shipped_at")
    )


def _with_chunk_size(chunks: DataFrame) -> DataFrame:
    return chunks.withColumn("n_bytes", length("chunk"))


def _advance_cursors(
    cursors: DataFrame, candidates: DataFrame, batch_id: int
) -> DataFrame:
    """Advance each cursor from ``start`` over contiguous chunks, using only their keys and sizes.

    A chunk is contiguous if its offset from the cursor equals its zero-based rank among the
    pending chunks. An empty chunk marks the end of the stream.
    """
    seq, n_bytes = col("seq"), col("n_bytes")
    prev_cursors = cursors.withColumnRenamed("n_forwarded", "start")
    chunk_sizes = candidates.select(*CHUNK_KEY, "n_bytes").distinct()
    joined = lookup_join(
        chunk_sizes,
        prev_cursors.select(*STREAM_KEY, "start", "ended"),
        STREAM_KEY,
        ["seq"],
    )

    start = coalesce_zero("start")
    is_pending = (seq >= start) & ~col("ended").eqNullSafe(True)
    window_fns = {
        "place": RowNumber(),
        "n_marks": RunningSum((n_bytes == 0).cast("long")),
    }
    ranked = apply_windows(
        joined.withColumn("ahead", is_pending),
        [*STREAM_KEY, "ahead"],
        [seq],
        window_fns,
    )
    is_contiguous = when(col("ahead"), seq - start == col("place") - 1)
    can_forward = is_contiguous & (col("n_marks") == 0)

    cursor = F.max(start) + count_if(can_forward)
    last_seq = F.max(coalesce(seq, "last_seq"))
    has_ended = count_if(col("ended") | (is_contiguous & (n_bytes == 0))) > 0
    bytes_forwarded = coalesce_zero(F.max("bytes_forwarded")) + sum_if(
        can_forward, n_bytes
    )
    current_batch = lit(batch_id).cast("long")
    held_since = when(
        ~has_ended & (last_seq > cursor), least(F.min("held_since"), current_batch)
    )
    return (
        ranked.unionByName(prev_cursors, allowMissingColumns=True)
        .groupBy(STREAM_KEY)
        .agg(
            current_batch.alias("batch"),
            F.max(start).alias("start"),
            cursor.alias("n_forwarded"),
            bytes_forwarded.alias("bytes_forwarded"),
            has_ended.alias("ended"),
            last_seq.alias("last_seq"),
            held_since.alias("held_since"),
        )
    )
