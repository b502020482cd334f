"""Split and reassemble byte streams stored as ``(stream keys, seq, chunk)`` rows.

Sequence numbers start at 0, rows with the same sequence number are duplicates, and an empty chunk
is the end-of-stream marker. Bytes are never decoded.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_set,
    get,
    greatest,
    isnull,
    length,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from relaylens.functions.columns import evaluate_once
from relaylens.functions.numbers import coalesce_zero, quotient, quotient_up
from relaylens.operators.batches import portable
from relaylens.operators.windows import Lag, RunningSum, apply_windows
from relaylens.plans.lineage import materialize
from relaylens.session import scoped_settings

# Maximum number of bytes a relay reads from its caller at once.
READ_SIZE = 65_536
# Maximum size of a stored stream part, in bytes.
PART_BYTES = 4 * 1024 * 1024
# Number of consecutive sequence numbers sorted together as one block.
BLOCK_CHUNKS = 64

_DIGESTS_PER_BATCH = 1_024
# Spark's default batch of 4,096 rows would not fit in memory if every row were a large part.
_SMALL_BATCH_CONFIG = {"spark.sql.parquet.columnarReaderBatchSize": "16"}


def split_payloads(
    payloads: DataFrame, keys: Sequence[str], payload: str, size: int = READ_SIZE
) -> DataFrame:
    """Split each payload into ``(seq, chunk)`` rows of at most ``size`` bytes, without a shuffle.

    An empty payload produces one empty chunk; a null payload produces no rows.
    """
    chunks = posexplode(_split_bytes(col(payload), size)).alias("seq", "chunk")
    chunks_df = payloads.where(col(payload).isNotNull()).select(*keys, chunks)
    return chunks_df.withColumn("seq", col("seq").cast("long"))


def assemble_parts(
    chunks_df: DataFrame,
    keys: Sequence[str],
    part_bytes: int = PART_BYTES,
    block_chunks: int = BLOCK_CHUNKS,
) -> DataFrame:
    """Concatenate each stream's chunks in order up to its first end marker, skipping gaps.

    A stream may be too large for a single value, so it is assembled in blocks of ``block_chunks``
    sequence numbers, and each block is split into parts of at most ``part_bytes``. To recover the
    stream, concatenate ``payload`` ordered by ``block_no`` and ``part_no``. Each part also has its
    ``n_bytes`` and ``part_md5`` and the stream's ``n_parts``. The first part of a block carries the
    block's ``n_chunks``, ``n_expected`` (chunks with ``seq >= 0``), and ``end_seq`` if the stream
    ends in that block.
    """
    block_keys = [*keys, "block_no"]
    # Apply all null filters up front so both consumers of the blocks reuse one scan and shuffle.
    bucketed_df = chunks_df.withColumn("block_no", quotient("seq", block_chunks))
    for name in block_keys:
        bucketed_df = bucketed_df.where(col(name).isNotNull())
    sorted_chunks = sort_array(collect_set(struct("seq", "chunk")))
    blocks_df = _truncate_at_end_marker(
        bucketed_df.groupBy(*block_keys).agg(sorted_chunks.alias("chunks"))
    )

    # These windows process one small metadata row per block, without the payload bytes.
    stream_window = Window.partitionBy(*keys)
    block_no = col("block_no")
    last_block_no = F.min(when(col("end_seq").isNotNull(), block_no)).over(
        stream_window
    )
    n_bytes = aggregate(
        "chunks.chunk", lit(0).cast("long"), lambda acc, x: acc + length(x)
    )
    n_parts = greatest(quotient_up("n_bytes", part_bytes), lit(1))
    part_counts_df = (
        blocks_df.select(*block_keys, "end_seq", n_bytes.alias("n_bytes"))
        .withColumn("last", last_block_no)
        .where(block_no <= coalesce("last", block_no))
        .select(*block_keys, F.sum(n_parts).over(stream_window).alias("n_parts"))
    )

    # array_join does not support binary arrays; the casts leave the bytes unchanged.
    block_bytes = array_join(col("chunks.chunk").cast("array<string>"), "").cast(
        "binary"
    )
    block_stats = {
        "n_chunks": F.size("chunks").cast("long"),
        "n_expected": F.size(F.filter("chunks.seq", lambda seq: seq >= 0)).cast("long"),
        "end_seq": col("end_seq"),
    }
    return (
        blocks_df.select(
            *block_keys,
            block_bytes.alias("bytes"),
            *(v.alias(n) for n, v in block_stats.items()),
        )
        .join(part_counts_df, block_keys)
        .select(
            "*",
            posexplode(_split_bytes(col("bytes"), part_bytes)).alias(
                "part_no", "payload"
            ),
        )
        .select(
            *block_keys,
            "part_no",
            "n_parts",
            "payload",
            length("payload").cast("long").alias("n_bytes"),
            F.md5("payload").alias("part_md5"),
            *(when(col("part_no") == 0, col(name)).alias(name) for name in block_stats),
        )
    )


def describe_payloads(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize ``assemble_parts`` output per stream: size, MD5, and ended/complete flags."""
    with scoped_settings(parts.sparkSession, _SMALL_BATCH_CONFIG):
        digests_df = materialize(
            _compute_multipart_digests(parts.where("n_parts > 1"), keys)
        )
    single_part_md5 = when(col("n_parts") == 1, col("part_md5"))
    has_ended = F.min("end_seq").isNotNull()
    return (
        parts.withColumn("payload_md5", single_part_md5)
        .unionByName(digests_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.sum("n_chunks").alias("n_chunks"),
            F.sum("n_bytes").alias("n_bytes"),
            F.max("payload_md5").alias("payload_md5"),
            has_ended.alias("ended"),
            (has_ended & (F.sum("n_expected") >= F.min("end_seq"))).alias("complete"),
        )
    )


def find_missing_ranges(chunks_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each stream's missing ``seq`` ranges, from 0 to its end marker or last chunk."""
    end_flag = _is_end_marker(col("chunk")).cast("long")
    received_df = chunks_df.select(*keys, "seq", end_flag.alias("ends")).distinct()
    window_exprs = {"before": Lag("seq"), "ends_so_far": RunningSum("ends")}
    first_missing = greatest(coalesce_zero(col("before") + 1), lit(0))
    return (
        apply_windows(received_df, keys, ["seq"], window_exprs)
        .where((col("ends_so_far") == col("ends")) & (first_missing < col("seq")))
        .select(
            *keys,
            first_missing.alias("first_missing"),
            (col("seq") - 1).alias("last_missing"),
            (col("seq") - first_missing).alias("n_missing"),
        )
    )


def _is_end_marker(chunk: Column) -> Column:
    return chunk == lit(b"")


def _split_bytes(payload: Column, size: int) -> Column:
    """Split into an array of chunks of at most ``size`` bytes; empty input gives one empty chunk."""
    if size < 1:
        raise ValueError("The chunk size must be at least one byte")

    def split(data: Column) -> Column:
        last_index = greatest(quotient_up(length(data), size) - 1, lit(0)).cast("int")
        indices = sequence(lit(0), last_index)
        return transform(indices, lambda i: substring(data, i * size + 1, size))

    # Without evaluate_once, the whole payload would be copied out of its row for every chunk.
    return evaluate_once(payload, split)


def _truncate_at_end_marker(blocks_df: DataFrame) -> DataFrame:
    """Truncate sorted ``chunks`` before the first end marker and add its ``seq`` as ``end_seq``."""
    end_seq = get(F.filter("chunks", lambda row: _is_end_marker(row["chunk"])), 0)[
        "seq"
    ]
    chunks_before_end = F.filter(
        "chunks", lambda row: isnull("end_seq") | (row["seq"] < col("end_seq"))
    )
    return blocks_df.withColumn("end_seq", end_seq).withColumn(
        "chunks", chunks_before_end
    )


@portable
def _compute_multipart_digests(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the MD5 digest of each multipart stream.

    Partial MD5 digests cannot be merged, so a single task must read each stream sequentially. The
    task holds one batch of parts in memory at a time, never the whole stream.
    """
    schema = parts.select(*keys, lit("").alias("payload_md5")).schema
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for stream_key, stream_parts in groupby(
            rows, lambda row: {key: row[key] for key in keys}
        ):
            md5 = hashlib.md5(usedforsecurity=False)
            for part in stream_parts:
                md5.update(part["payload"])
            yield stream_key | {"payload_md5": md5.hexdigest()}

    def iter_digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while records := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    sorted_df = parts.repartition(*keys).sortWithinPartitions(
        *keys, "block_no", "part_no"
    )
    return sorted_df.select(*keys, "payload").mapInArrow(iter_digest_batches, schema)
