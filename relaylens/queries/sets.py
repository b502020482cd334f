"""Union, intersect and except queries. ``n_copies`` is a row's count under multiset semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, lit

from relaylens.functions.clock import timestamp_literal
from relaylens.operators.summaries import count_rows_per_side
from relaylens.sources.tables import read_table

DEFAULT_BOUNDARY = "2025-03-10"


def tokens_given_by_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and count the ``(home_id, token)`` pairs from session requests and CLI launches."""
    key_cols = ["home_id", "token"]
    requests = read_table(spark, data_dir, "session_requests").select(key_cols)
    launches = read_table(spark, data_dir, "relay_launches").select(key_cols)
    return requests.union(launches).groupBy(key_cols).agg(count("*").alias("n_copies"))


def all_relay_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union session requests and CLI launches by name, filling missing columns with null."""
    requests = read_table(spark, data_dir, "session_requests").select(
        lit("session").alias("origin"),
        col("request_id").alias("start_id"),
        "home_id",
        col("requested_at").alias("started_at"),
        col("bind_address").alias("address"),
        "app_id",
    )
    launches = read_table(spark, data_dir, "relay_launches").select(
        lit("launch").alias("origin"),
        col("launch_id").alias("start_id"),
        "home_id",
        col("launched_at").alias("started_at"),
        col("listen_address").alias("address"),
        "url",
    )
    return requests.unionByName(launches, allowMissingColumns=True)


def clusters_used_in_both_periods(
    spark: SparkSession, data_dir: str, boundary: str = DEFAULT_BOUNDARY
) -> DataFrame:
    """Find homes that requested the same cluster both before and on or after ``boundary``."""
    intersect_count = least("n_left", "n_right")
    return (
        _count_cluster_usage_by_period(spark, data_dir, boundary)
        .filter(intersect_count > 0)
        .select("home_id", "cluster_id", intersect_count.alias("n_copies"))
    )


def clusters_used_less(
    spark: SparkSession, data_dir: str, boundary: str = DEFAULT_BOUNDARY
) -> DataFrame:
    """Find homes whose requests for a cluster decreased or stopped from ``boundary`` onward."""
    decrease = col("n_left") - col("n_right")
    has_stopped = col("n_right") == 0
    return (
        _count_cluster_usage_by_period(spark, data_dir, boundary)
        .filter(decrease > 0)
        .select(
            "home_id",
            "cluster_id",
            decrease.alias("n_copies"),
            has_stopped.alias("gone"),
        )
    )


def _count_cluster_usage_by_period(
    spark: SparkSession, data_dir: str, boundary: str
) -> DataFrame:
    requests = read_table(spark, data_dir, "session_requests")
    is_before = col("requested_at") < timestamp_literal(boundary)
    key_cols = ["home_id", "cluster_id"]
    return count_rows_per_side(
        requests.filter(is_before).select(key_cols),
        requests.filter(~is_before).select(key_cols),
    )
