"""Queries that apply a user-defined Python rule per row, batch, group or cogroup.

Filtering, column pruning and deduplication run in the JVM first, so a rule only receives the data
it needs. Grouped rules declare their own output columns and never receive a skewed group at once.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, pandas_udf, udf, udtf

from relaylens.functions.clock import epoch_micros
from relaylens.functions.numbers import finite_or_null
from relaylens.operators.user_code import (
    GroupAggregator,
    GroupScanner,
    aggregate_groups,
    scan_groups,
)
from relaylens.plans.lineage import materialize, release
from relaylens.queries import group_rules, rules
from relaylens.sources.schemas import CHUNK_KEY
from relaylens.sources.tables import read_distinct_chunks, read_chunks, read_table
from relaylens.sources.views import query_directory

MASKED_TOKENS_SQL = (
    "SELECT request_id, mask_token(token) AS masked_token FROM session_requests"
)

SCRIPT_COMMANDS_SQL = """
    SELECT statement_id, command_no, command
    FROM (SELECT DISTINCT statement_id, sql_text FROM sql_statements),
         LATERAL split_commands(sql_text)
"""

# Output schemas of the rules.
_COMMAND_SCHEMA = "command_no BIGINT, command STRING"
_ENTROPY_SCHEMA = (
    "payload_id BIGINT, n_bytes BIGINT, n_symbols BIGINT, entropy_bits DOUBLE"
)


def masked_tokens(
    spark: SparkSession, data_dir: str, rule: Callable = rules.mask_token
) -> DataFrame:
    """Mask request tokens with a scalar UDF, registered in SQL as ``mask_token``."""
    spark.udf.register("mask_token", udf(rule, "string", useArrow=True))
    return query_directory(spark, MASKED_TOKENS_SQL, data_dir)


def script_commands(
    spark: SparkSession, data_dir: str, rule: type = rules.SplitCommands
) -> DataFrame:
    """Split SQL scripts into commands with a UDTF, registered in SQL as ``split_commands``."""
    spark.udtf.register("split_commands", udtf(rule, returnType=_COMMAND_SCHEMA))
    return query_directory(spark, SCRIPT_COMMANDS_SQL, data_dir)


def chunk_wire_sizes(
    spark: SparkSession, data_dir: str, rule: Callable = rules.wire_bytes
) -> DataFrame:
    """Compute each chunk's wire size with a pandas UDF over ``direction`` and ``n_bytes``."""
    wire_size = pandas_udf(rule, "long")("direction", "n_bytes")
    return read_chunks(spark, data_dir).select(
        *CHUNK_KEY, wire_size.alias("wire_bytes")
    )


def payload_entropy(
    spark: SparkSession, data_dir: str, rule: Callable = rules.byte_entropy
) -> DataFrame:
    """Estimate the compressibility of non-empty payloads with a ``mapInPandas`` function."""
    return (
        read_table(spark, data_dir, "payloads")
        .where(length("payload") > 0)
        .select("payload_id", "payload")
        .mapInPandas(rule, _ENTROPY_SCHEMA)
    )


def ping_jitter(
    spark: SparkSession,
    data_dir: str,
    rule: GroupAggregator = group_rules.MedianAndDeviation(),
) -> DataFrame:
    """Compute each connection's jitter with a Python aggregator over ``sent_at`` and ``rtt_ms``."""
    return aggregate_groups(
        [_read_answered_pings(spark, data_dir)], ["conn_id"], ["sent_at"], rule
    )


def smoothed_ping_times(
    spark: SparkSession, data_dir: str, rule: GroupScanner = group_rules.SmoothedRtt()
) -> DataFrame:
    """Smooth each connection's ``rtt_ms``, ordered by ``sent_at``, with a grouped-map rule."""
    return scan_groups(
        _read_answered_pings(spark, data_dir), ["conn_id"], ["sent_at"], rule
    )


def connection_silences(
    spark: SparkSession,
    data_dir: str,
    rule: GroupAggregator = group_rules.ActivityGaps(),
) -> DataFrame:
    """Measure how much pings shortened each connection's longest idle gap, with a cogrouped rule.

    The rule receives the distinct read timestamps and ping timestamps, each as epoch microseconds
    in column ``at``.
    """
    reads_df = _select_distinct_timestamps(read_chunks(spark, data_dir), "read_at")
    pings_df = _select_distinct_timestamps(
        read_table(spark, data_dir, "relay_pings"), "sent_at"
    )
    return aggregate_groups([reads_df, pings_df], ["conn_id"], ["at"], rule)


def slow_reader_backlog(
    spark: SparkSession,
    data_dir: str,
    model: GroupAggregator = group_rules.ConstantRateBuffer(),
) -> DataFrame:
    """Replay downstream traffic against a slow-reader model to measure buffer growth.

    A relay applies no backpressure, so its write buffer is unbounded. The model receives the
    connection row, with a ``closed`` flag, and the ``seq`` and ``n_bytes`` of its non-empty chunks.
    Both inputs have an ``at`` column in epoch microseconds: the read time for a chunk, and the
    close time for the connection (or the open time if it never closed). Connections without such
    chunks are excluded.
    """
    connections_df = read_table(spark, data_dir, "relay_connections").select(
        "conn_id",
        epoch_micros(coalesce("closed_at", "opened_at")).alias("at"),
        col("closed_at").isNotNull().alias("closed"),
    )
    chunks_df = (
        read_distinct_chunks(
            spark, data_dir, epoch_micros("read_at").alias("at"), "n_bytes"
        )
        .where((col("direction") == "down") & (col("n_bytes") > 0))
        .drop("direction")
    )
    input_dfs = [connections_df, materialize(chunks_df)]
    backlogs_df = aggregate_groups(
        input_dfs, ["conn_id"], ["at"], model, only_matched=True
    )
    release(*input_dfs)
    return backlogs_df


def _read_answered_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "relay_pings")
        .where(finite_or_null("rtt_ms").isNotNull())
        .groupBy("conn_id", "sent_at")
        .agg(F.min("rtt_ms").alias("rtt_ms"))
    )


def _select_distinct_timestamps(df: DataFrame, time_col: str) -> DataFrame:
    return df.select("conn_id", epoch_micros(time_col).alias("at")).distinct()
