"""Session request jobs: credential resolution, connection planning, funnel and retry analysis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, isnan, when

from relaylens.functions.clock import to_calendar_date, micros_between
from relaylens.functions.columns import case_when
from relaylens.functions.urls import gateway_url
from relaylens.jobs import settings
from relaylens.jobs.credentials import parse_profiles
from relaylens.operators.defaults import OK, fill_and_validate
from relaylens.operators.graphs import find_roots
from relaylens.operators.joins import lookup_join
from relaylens.plans.lineage import cached
from relaylens.sources.folders import resolve_output_dir
from relaylens.sources.tables import read_table, write_table


def resolve_credentials(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Fill each request's missing token and account from its file's profile, and add ``status``.

    Only nulls count as missing; empty strings are kept. The profile does not have to exist if no
    value is needed from it.
    """
    profiles = files.select("file_id", inline(parse_profiles("text")))
    return fill_and_validate(
        requests,
        profiles,
        ["file_id", "profile"],
        ["request_id"],
        _build_validation_rules,
    )


def _build_validation_rules(profile_found: Column) -> list[tuple[Column, Column | str]]:
    def get_rejection_reason(no_profile_reason: str) -> Column:
        cases = [
            (col("profile").isNull(), no_profile_reason),
            (~profile_found, "unknown_profile"),
        ]
        return case_when(cases, otherwise="incomplete_profile")

    return [
        (col("app_id").isNull(), "missing_app"),
        (col("cluster_id").isNull(), "missing_cluster"),
        (col("token").isNull(), get_rejection_reason("missing_token")),
        (col("account_id").isNull(), get_rejection_reason("missing_account")),
    ]


def plan_connections(accepted_requests: DataFrame) -> DataFrame:
    """Derive each request's gateway URL, listener settings and cleanup action on stop."""
    use_java = col("use_java")
    url = gateway_url("scheme", "host", "cluster_id", "app_id", "account_id")
    is_unix_socket = col("transport") == "unix"
    return settings.with_listener_columns(accepted_requests).select(
        "request_id",
        "account_id",
        when(use_java, "java").otherwise("relay").alias("bridge"),
        when(~use_java, url).alias("gateway_url"),
        "listen_address",
        "listen_port",
        "transport",
        (~use_java & (col("ping_interval") > 0) & ~isnan("ping_interval")).alias(
            "keepalive"
        ),
        case_when(
            [(is_unix_socket, "remove_socket"), (use_java, "stop_bridge")], "none"
        ).alias("cleanup"),
    )


def validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each request's missing credentials and label it with its first validation failure."""
    return _load_resolved_requests(spark, data_dir).select(
        "request_id", "app_id", "cluster_id", "profile", "token", "account_id", "status"
    )


def connection_plans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a connection plan for each accepted request, and quarantine the rejected requests.

    Neither ``connection_plans`` nor ``rejected_requests`` contains tokens. No connection is opened.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    is_accepted = col("status") == OK
    with cached(
        _load_resolved_requests(spark, data_dir).drop("token", "configs")
    ) as resolved:
        write_table(resolved.filter(~is_accepted), f"{output_dir}/rejected_requests")
        return write_table(
            plan_connections(resolved.filter(is_accepted)),
            f"{output_dir}/connection_plans",
        )


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily requests at each funnel stage: connected, queried, succeeded and stopped."""
    first_connections = (
        read_table(spark, data_dir, "relay_connections")
        .filter(settings.was_served())
        .groupBy("request_id")
        .agg(F.min("opened_at").alias("connected_at"))
    )
    # A session ran a statement after connecting if and only if its latest one came after
    # connecting, so the two max timestamps are sufficient.
    last_statements = (
        read_table(spark, data_dir, "sql_statements")
        .groupBy("request_id")
        .agg(
            F.max("submitted_at").alias("queried_at"),
            F.max(when(col("status") == "ok", col("submitted_at"))).alias(
                "succeeded_at"
            ),
        )
    )
    has_succeeded = col("succeeded_at") >= col("connected_at")
    return (
        read_table(spark, data_dir, "session_requests")
        .join(first_connections, "request_id", "left")
        .join(last_statements, "request_id", "left")
        .groupBy(to_calendar_date("requested_at").alias("request_day"))
        .agg(
            count("*").alias("n_requested"),
            count("connected_at").alias("n_connected"),
            count_if(col("queried_at") >= col("connected_at")).alias("n_queried"),
            count_if(has_succeeded).alias("n_succeeded"),
            count_if(has_succeeded & col("stopped_at").isNotNull()).alias("n_stopped"),
        )
    )


def retry_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each request's retry chain back to the first attempt; nulls indicate a cycle."""
    requests = read_table(spark, data_dir, "session_requests")
    attempts = requests.select("request_id", "retry_of", "requested_at")
    with_roots = find_roots(attempts, "request_id", "retry_of")
    root_times = requests.select("request_id", "requested_at").toDF("root", "root_at")
    return lookup_join(with_roots, root_times, ["root"], ["request_id"]).select(
        "request_id",
        col("root").alias("root_id"),
        "depth",
        micros_between("root_at", "requested_at").alias("since_root_us"),
    )


def _load_resolved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "session_requests")
    return resolve_credentials(requests, read_table(spark, data_dir, "profile_files"))
