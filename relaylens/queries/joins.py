"""Queries that join tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, lit, struct

from relaylens.functions.clock import (
    micros_between,
    time_bucket_index,
    interval_seconds,
)
from relaylens.functions.columns import case_when
from relaylens.functions.numbers import binary_digits, coalesce_zero
from relaylens.operators.chunks import READ_SIZE
from relaylens.operators.joins import (
    MAX_REQUESTED_BROADCAST_BYTES,
    full_outer_lookup_join,
    join_asof,
    join_ranges,
    join_with_strategy,
    lookup_join,
    cross_join_options,
)
from relaylens.operators.ranking import top_n_per_group
from relaylens.sources.tables import (
    read_chunks_for_aggregation,
    read_distinct_statements,
    read_chunks,
    read_table,
)

# (name, min chunk bytes, max chunk bytes). Bounds are inclusive; a max of None means unbounded.
Band = tuple[str, int, int | None]
SIZE_BANDS: Sequence[Band] = (
    ("end", 0, 0),
    ("small", 1, 127),
    ("medium", 128, 4_095),
    ("large", 4_096, READ_SIZE - 1),
    ("full", READ_SIZE, READ_SIZE),
    ("oversize", READ_SIZE + 1, None),
)
_MAX_VALUE_BYTES = 2**31 - 1


def connections_with_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each connection to its session request and compute the wait time between them."""
    connections = read_table(spark, data_dir, "relay_connections")
    requests = read_table(spark, data_dir, "session_requests").select(
        "request_id", "home_id", "cluster_id", "requested_at"
    )
    return lookup_join(
        connections, requests, ["request_id"], ["conn_id"], "inner"
    ).select(
        "conn_id",
        "request_id",
        "home_id",
        "cluster_id",
        micros_between("requested_at", "opened_at").alias("wait_us"),
    )


def requests_against_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile requests with applications, keeping unmatched rows from both sides."""
    requests = read_table(spark, data_dir, "session_requests").select(
        "request_id", "app_id", col("cluster_id").alias("requested_cluster")
    )
    apps = read_table(spark, data_dir, "spark_apps").select(
        "app_id", col("cluster_id").alias("actual_cluster")
    )
    side_cases = [
        (col("request_id").isNull(), "app_only"),
        (col("actual_cluster").isNull(), "request_only"),
    ]
    return full_outer_lookup_join(requests, apps, ["app_id"], ["request_id"]).select(
        "request_id",
        "app_id",
        case_when(side_cases, otherwise="both").alias("side"),
        "requested_cluster",
        "actual_cluster",
    )


def applications_with_full_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List applications whose traffic filled the relay's read buffer at least once."""
    full_reads = read_chunks(spark, data_dir).filter(col("n_bytes") >= READ_SIZE)
    apps = read_table(spark, data_dir, "spark_apps").select("app_id", "cluster_id")
    return apps.join(full_reads.select("app_id").distinct(), "app_id", "left_semi")


def silent_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List connections with no recorded reads."""
    active_conn_ids = read_chunks(spark, data_dir).select("conn_id").distinct()
    return (
        read_table(spark, data_dir, "relay_connections")
        .join(active_conn_ids, "conn_id", "left_anti")
        .select("conn_id", "request_id", "opened_at", "outcome")
    )


def application_region_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each application fits within each cloud region's highest executor limit."""
    regions = (
        read_table(spark, data_dir, "compute_clusters")
        .filter(col("cloud_region").isNotNull())
        .groupBy("cloud_region")
        .agg(F.max("max_executors").cast("long").alias("region_limit"))
    )
    apps = read_table(spark, data_dir, "spark_apps")
    is_within_limit = col("executors") <= col("region_limit")
    return cross_join_options(apps, regions, ["app_id"]).select(
        "app_id", "cloud_region", "region_limit", is_within_limit.alias("fits")
    )


def launches_matching_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests matching each launch on ``home_id`` and ``token``, using null-safe keys."""
    # Null struct fields compare as equal, so this is a plain equi-join key that can be salted.
    join_key = struct("home_id", "token").alias("owner")
    requests = (
        read_table(spark, data_dir, "session_requests")
        .groupBy(join_key)
        .agg(
            F.count("*").alias("n_requests"),
            F.min("requested_at").alias("first_requested_at"),
        )
    )
    launches = read_table(spark, data_dir, "relay_launches").select(
        "launch_id", join_key
    )
    return lookup_join(launches, requests, ["owner"], ["launch_id"]).select(
        "launch_id",
        coalesce_zero("n_requests").alias("n_requests"),
        "first_requested_at",
    )


def traffic_by_cluster_and_version(
    spark: SparkSession,
    data_dir: str,
    strategy: str | None = None,
    max_broadcast_bytes: int = MAX_REQUESTED_BROADCAST_BYTES,
) -> DataFrame:
    """Aggregate traffic by cluster and Spark version, using the given join ``strategy``.

    Chunks are pre-aggregated per application, so their skew never affects the join.
    """
    traffic = (
        read_chunks_for_aggregation(spark, data_dir, "app_id", "n_bytes")
        .groupBy("app_id")
        .agg(F.count("*").alias("n_chunks"), F.sum("n_bytes").alias("n_bytes"))
    )
    apps = read_table(spark, data_dir, "spark_apps").select(
        "app_id", "cluster_id", "spark_version"
    )
    return (
        join_with_strategy(traffic, apps, ["app_id"], strategy, max_broadcast_bytes)
        .groupBy("cluster_id", "spark_version")
        .agg(F.sum("n_chunks").alias("n_chunks"), F.sum("n_bytes").alias("n_bytes"))
    )


def traffic_by_size_band(
    spark: SparkSession, data_dir: str, bands: Sequence[Band] | DataFrame = SIZE_BANDS
) -> DataFrame:
    """Aggregate chunks by direction and size band. ``bands`` may be a sequence or a DataFrame."""
    if not isinstance(bands, DataFrame):
        rows = [
            struct(lit(name), lit(low), lit(high).cast("long"))
            for name, low, high in bands
        ]
        bands = spark.tvf.inline(array(*rows))
    ranges = bands.toDF("band", "low", "high").fillna(_MAX_VALUE_BYTES, "high")
    size_counts = (
        read_chunks_for_aggregation(spark, data_dir, "n_bytes")
        .groupBy("direction", "n_bytes")
        .count()
    )
    return (
        join_ranges(
            size_counts,
            ranges,
            "n_bytes",
            "low",
            "high",
            binary_digits,
            ["direction", "n_bytes"],
        )
        .groupBy("band", "direction")
        .agg(
            F.sum("count").alias("n_chunks"),
            F.sum(col("count") * col("n_bytes")).alias("n_bytes"),
        )
    )


def statements_before_drops(
    spark: SparkSession, data_dir: str, lead_seconds: int = 60
) -> DataFrame:
    """For each dropped connection, list its app's statements in the preceding ``lead_seconds``."""
    dropped_connections = (
        read_table(spark, data_dir, "relay_connections")
        .filter(col("outcome") == "dropped")
        .select(
            "conn_id",
            "app_id",
            col("request_id").alias("dropped_request"),
            (col("closed_at") - interval_seconds(lead_seconds)).alias("lead_from"),
            "closed_at",
        )
    )
    joined = join_ranges(
        read_distinct_statements(
            spark, data_dir, "app_id", "request_id", "submitted_at"
        ),
        dropped_connections,
        value="submitted_at",
        low="lead_from",
        high="closed_at",
        cell_of=lambda ts: time_bucket_index(ts, max(lead_seconds, 1)),
        identity=["statement_id"],
        keys=["app_id"],
    )
    return joined.select(
        "conn_id",
        "statement_id",
        micros_between("submitted_at", "closed_at").alias("lead_us"),
        (col("request_id") == col("dropped_request")).alias("same_session"),
    )


def latest_connection_per_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each statement to the most recently opened connection to its application."""
    statements = read_distinct_statements(spark, data_dir, "app_id", "submitted_at")
    connections = read_table(spark, data_dir, "relay_connections").select(
        "app_id", "conn_id", "opened_at", "outcome"
    )
    joined = join_asof(
        statements,
        connections,
        ["app_id"],
        "submitted_at",
        "opened_at",
        "statement_id",
        "conn_id",
    )
    age_us = micros_between("opened_at", "submitted_at")
    return joined.select("statement_id", "conn_id", age_us.alias("age_us"), "outcome")


def largest_applications_within_limit(
    spark: SparkSession, data_dir: str, count: int = 2
) -> DataFrame:
    """Return each cluster's ``count`` largest applications within its executor limit.

    The limit is applied before the lateral join because Spark would plan a correlated inequality
    as a nested loop join over all applications.
    """
    clusters = read_table(spark, data_dir, "compute_clusters").select(
        "cluster_id", "max_executors"
    )
    apps = read_table(spark, data_dir, "spark_apps")
    eligible_apps = lookup_join(
        apps, clusters, ["cluster_id"], ["app_id"], "inner"
    ).filter(col("executors") <= coalesce("max_executors", "executors"))
    top_apps = top_n_per_group(
        eligible_apps, ["cluster_id"], [desc("executors"), "app_id"], count
    )
    is_same_cluster = col("cluster_id") == col("cluster.cluster_id").outer()
    cluster_apps = top_apps.filter(is_same_cluster).select(
        "app_id", col("executors").cast("long"), "place"
    )
    return (
        clusters.select("cluster_id")
        .alias("cluster")
        .lateralJoin(cluster_apps, how="left")
    )
