"""Relay audits covering connection termination, keep-alive and network exposure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from relaylens.functions import log_lines
from relaylens.functions.clock import MICROS_PER_SECOND, epoch_micros, micros_between
from relaylens.functions.numbers import (
    descending,
    finite_or_null,
    coalesce_zero,
    sum_if,
)
from relaylens.jobs import settings
from relaylens.operators.joins import lookup_join
from relaylens.operators.windows import Lag, RunningSum, apply_windows
from relaylens.plans.lineage import materialize
from relaylens.sources.tables import (
    read_chunks_for_aggregation,
    read_distinct_chunks,
    read_table,
)

# A ping is overdue when the gap exceeds this many ping intervals.
OVERDUE_INTERVALS = 1.5


def relay_close_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which side closed each connection, the bytes transferred, and the data dropped.

    A relay closes both directions as soon as either reaches EOF. Ties are attributed to 'up'.
    """
    first_eof = max_by(
        struct(col("direction").alias("ended_by"), col("read_at").alias("ended_at")),
        struct(descending(epoch_micros("read_at")), "direction"),
    )
    chunks = materialize(read_distinct_chunks(spark, data_dir, "read_at", "n_bytes"))
    close_events = (
        chunks.filter(col("n_bytes") == 0)
        .groupBy("conn_id")
        .agg(first_eof.alias("end"))
        .select("conn_id", "end.*")
    )
    is_after_close = coalesce(col("read_at") > col("ended_at"), lit(False))
    aggregations = {
        "bytes_up": sum_if(~is_after_close & (col("direction") == "up"), "n_bytes"),
        "bytes_down": sum_if(~is_after_close & (col("direction") == "down"), "n_bytes"),
        "n_cut": count_if(is_after_close & (col("n_bytes") > 0)),
        "bytes_cut": sum_if(is_after_close, "n_bytes"),
    }
    traffic = (
        lookup_join(chunks, close_events, ["conn_id"], ["direction", "seq"])
        .groupBy("conn_id", "ended_by", "ended_at")
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
    )
    connections = read_table(spark, data_dir, "relay_connections").select("conn_id")
    return connections.join(traffic, "conn_id", "left").fillna(0, list(aggregations))


def keepalive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that connections with keep-alive enabled were pinged at their configured interval.

    The longest gap is measured across the combined open, ping and close timestamps.
    """
    ping_intervals = (
        read_table(spark, data_dir, "session_requests")
        .filter(settings.expects_pings())
        .select("request_id", "ping_interval")
    )
    served_connections = read_table(spark, data_dir, "relay_connections").filter(
        settings.was_served()
    )
    keepalive_connections = lookup_join(
        served_connections, ping_intervals, ["request_id"], ["conn_id"], "inner"
    )

    boundary_events = served_connections.select(
        "conn_id", explode(array_compact(array("opened_at", "closed_at"))).alias("at")
    )
    pings = read_table(spark, data_dir, "relay_pings").select(
        "conn_id",
        col("sent_at").alias("at"),
        finite_or_null("rtt_ms").isNotNull().alias("answered"),
    )
    events = (
        pings.unionByName(boundary_events, allowMissingColumns=True)
        .groupBy("conn_id", "at")
        .agg(bool_or("answered").alias("answered"))
    )
    ping_stats = (
        apply_windows(events, ["conn_id"], ["at"], {"before": Lag("at")})
        .groupBy("conn_id")
        .agg(
            count("answered").alias("n_pings"),
            count_if(~col("answered")).alias("n_unanswered"),
            F.max(micros_between("before", "at")).alias("longest_gap_us"),
        )
    )
    # Events with the same timestamp were merged above, but their gap should be 0 rather than null.
    has_multiple_events = (col("n_pings") > 0) | col("closed_at").isNotNull()
    gap_us = coalesce("longest_gap_us", when(has_multiple_events, 0))
    threshold_us = col("ping_interval") * (OVERDUE_INTERVALS * MICROS_PER_SECOND)
    return keepalive_connections.join(ping_stats, "conn_id").select(
        "conn_id",
        "n_pings",
        "n_unanswered",
        gap_us.alias("longest_gap_us"),
        coalesce(gap_us > threshold_us, lit(False)).alias("overdue"),
    )


def exposed_relay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find relays that listened on all interfaces and served remote hosts.

    A relay attaches its owner's token for any client, so each of these connections was
    authenticated as the owner.
    """
    listeners = settings.with_listener_columns(
        read_table(spark, data_dir, "session_requests")
    )
    exposed_relays = listeners.filter(
        ~col("use_java") & settings.is_all_interfaces(col("listen_address"))
    ).select("request_id", "home_id")

    host = col("peer.host")
    remote_connections = read_table(spark, data_dir, "relay_connections").filter(
        settings.was_served() & (host != "::1") & ~host.startswith("127.")
    )
    downloads = (
        read_chunks_for_aggregation(spark, data_dir, "n_bytes")
        .filter(col("direction") == "down")
        .groupBy("conn_id")
        .agg(F.sum("n_bytes").alias("n_bytes"))
    )
    remote_access_stats = (
        remote_connections.join(downloads, "conn_id", "left")
        .groupBy("request_id")
        .agg(
            count("*").alias("n_connections"),
            count_distinct(host).alias("n_hosts"),
            F.min("opened_at").alias("first_opened_at"),
            coalesce_zero(F.sum("n_bytes")).alias("bytes_down"),
        )
    )
    return exposed_relays.join(remote_access_stats, "request_id")


def logged_connection_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each TCP client's log lines into connections, including incomplete ones.

    Client ports are reused and log lines can be lost, so every 'connected' line starts a connection
    and every 'closed' line ends one. Clients on a local socket are logged without a peer and cannot
    be distinguished.
    """
    event = col("event")
    client_keys = ["home_id", "peer"]
    events = materialize(
        read_table(spark, data_dir, "relay_logs")
        .select("home_id", inline(array(log_lines.parse_log_line("log_line"))))
        .filter(col("peer") != "")
        .select(*client_keys, "logged_at", "event")
        .distinct()
    )
    close_flag = (event == "closed").cast("long")
    order_by = ["logged_at", close_flag, "event"]
    window_exprs = {
        "n_boundaries": RunningSum(event.isin("connected", "closed").cast("long"))
    }
    return (
        apply_windows(events, client_keys, order_by, window_exprs)
        .groupBy(*client_keys, col("n_boundaries") - close_flag)
        .agg(
            F.max(when(event == "connected", col("logged_at"))).alias("connected_at"),
            F.max(when(event == "closed", col("logged_at"))).alias("closed_at"),
            count_if(event == "exception").alias("n_exceptions"),
        )
        .withColumn("open_us", micros_between("connected_at", "closed_at"))
        .select(*client_keys, "connected_at", "closed_at", "open_us", "n_exceptions")
    )
