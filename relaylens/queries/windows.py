"""Window function queries. All of them split skewed groups across tasks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from relaylens.functions.clock import SECONDS_PER_HOUR, micros_between
from relaylens.functions.numbers import descending
from relaylens.operators.ranking import with_ranks
from relaylens.operators.sequences import with_trailing_sums
from relaylens.operators.windows import (
    Lead,
    ForwardFill,
    MovingAverage,
    NthNonNull,
    Lag,
    RunningSum,
    apply_windows,
)
from relaylens.plans.lineage import materialize
from relaylens.sources.schemas import CHUNK_KEY
from relaylens.sources.tables import read_distinct_chunks, read_distinct_statements


def statement_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank statements within their application, slowest first."""
    statements_df = read_distinct_statements(
        spark, data_dir, "app_id", "duration_ms"
    ).filter(col("duration_ms").isNotNull())
    ranked_df = with_ranks(
        statements_df, ["app_id"], descending("duration_ms"), "statement_id", tiles=4
    )
    return ranked_df.drop("duration_ms").withColumnRenamed("tile", "quartile")


def statement_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement with its session's previous, next, first and second statement IDs."""
    statements_df = read_distinct_statements(
        spark, data_dir, "request_id", "submitted_at", "status"
    )
    window_functions = {
        "previous": Lag(struct("statement_id", "submitted_at")),
        "next_id": Lead("statement_id"),
        "first_id": NthNonNull("statement_id", 1),
        "second_id": NthNonNull("statement_id", 2),
        "last_known_status": ForwardFill("status"),
    }
    order_by = ["submitted_at", "statement_id"]
    return apply_windows(
        statements_df, ["request_id"], order_by, window_functions
    ).select(
        "statement_id",
        "request_id",
        col("previous.statement_id").alias("previous_id"),
        "next_id",
        micros_between("previous.submitted_at", "submitted_at").alias("gap_us"),
        "first_id",
        "second_id",
        "last_known_status",
    )


def running_traffic(
    spark: SparkSession, data_dir: str, mean_chunks: int = 10
) -> DataFrame:
    """Compute each application's running byte total and moving average chunk size."""
    chunks_df = _materialize_chunk_sizes(spark, data_dir)
    window_functions = {
        "running_bytes": RunningSum("n_bytes"),
        "moving_mean_bytes": MovingAverage("n_bytes", mean_chunks),
    }
    windowed_df = apply_windows(
        chunks_df, ["app_id"], ["read_at", *CHUNK_KEY], window_functions
    )
    return windowed_df.drop("read_at", "n_bytes")


def trailing_hour_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each chunk, compute its application's traffic over the trailing hour."""
    chunks_df = _materialize_chunk_sizes(spark, data_dir)
    sums = {"hour_chunks": lit(1), "hour_bytes": col("n_bytes")}
    windowed_df = with_trailing_sums(
        chunks_df, ["app_id"], "read_at", CHUNK_KEY, SECONDS_PER_HOUR, sums
    )
    return windowed_df.drop("read_at", "n_bytes")


def _materialize_chunk_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize chunks without payloads, since windows over skewed groups rescan their input."""
    return materialize(
        read_distinct_chunks(spark, data_dir, "app_id", "read_at", "n_bytes")
    )
