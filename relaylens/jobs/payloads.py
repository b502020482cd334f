"""Jobs that split payloads into chunks, reassemble them and detect missing chunks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, md5

from relaylens.operators import chunks
from relaylens.plans.lineage import scratch_scope
from relaylens.sources.folders import resolve_output_dir
from relaylens.sources.schemas import STREAM_KEY
from relaylens.sources.tables import LARGE_VALUE_WRITE_OPTIONS, read_table, write_table


def payload_chunks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = chunks.READ_SIZE,
) -> DataFrame:
    """Split payloads into numbered chunks, write them for sending, and return sizes and MD5s."""
    payloads = read_table(spark, data_dir, "payloads")
    chunks_df = chunks.split_payloads(payloads, ["payload_id"], "payload", size)
    return write_table(
        chunks_df, f"{resolve_output_dir(spark, out_dir)}/payload_chunks"
    ).select(
        "payload_id",
        "seq",
        length("chunk").cast("long").alias("n_bytes"),
        md5("chunk").alias("chunk_md5"),
    )


def reassembled_payloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    part_bytes: int = chunks.PART_BYTES,
) -> DataFrame:
    """Reassemble, write and summarize the byte stream for each connection and direction.

    ``payload_parts`` stores each stream as rows of at most ``part_bytes``, ordered by ``block_no``
    and ``part_no``. Returns ``payload_summaries``, which has one row per stream.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    received_chunks = read_table(spark, data_dir, "relay_chunks")
    parts = chunks.assemble_parts(received_chunks, STREAM_KEY, part_bytes)
    stored_parts = write_table(
        parts, f"{output_dir}/payload_parts", LARGE_VALUE_WRITE_OPTIONS
    )
    with scratch_scope():
        summaries = chunks.describe_payloads(stored_parts, STREAM_KEY)
        return write_table(summaries, f"{output_dir}/payload_summaries")


def chunk_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of missing chunks that must be retransmitted to complete each stream."""
    return chunks.find_missing_ranges(
        read_table(spark, data_dir, "relay_chunks"), STREAM_KEY
    )
