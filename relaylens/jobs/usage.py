"""Gateway usage metrics per account and application."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, min_by, stack, struct

from relaylens.functions.clock import to_calendar_date
from relaylens.functions.numbers import descending, coalesce_zero, sum_if
from relaylens.operators.joins import lookup_join
from relaylens.operators.windows import RunningSum, apply_windows
from relaylens.sources.folders import resolve_output_dir
from relaylens.sources.tables import (
    read_chunks_for_aggregation,
    read_distinct_statements,
    read_table,
    write_table,
)


def with_cluster_details(apps: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add the cluster's account and region to each application; both are null if it is retired."""
    cluster_details = clusters.select("cluster_id", "account_id", "cloud_region")
    return lookup_join(apps, cluster_details, ["cluster_id"], ["app_id"])


def account_usage_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily connection, statement and traffic totals for each account.

    Unattributed usage is reported under a null account, so the totals reconcile.
    """
    daily_aggregates = [
        _aggregate_by_app_and_day(
            read_table(spark, data_dir, "relay_connections"),
            "opened_at",
            n_connections=count("*"),
            n_dropped=count_if(col("outcome") == "dropped"),
        ),
        _aggregate_by_app_and_day(
            read_distinct_statements(
                spark, data_dir, "app_id", "submitted_at", "duration_ms"
            ),
            "submitted_at",
            n_statements=count("*"),
            statement_ms=sum_if(col("duration_ms") > 0, "duration_ms"),
        ),
        _aggregate_by_app_and_day(
            read_chunks_for_aggregation(
                spark, data_dir, "app_id", "read_at", "n_bytes"
            ),
            "read_at",
            n_bytes=F.sum("n_bytes"),
        ),
    ]
    usage = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), daily_aggregates
    )
    metric_cols = usage.drop("app_id", "usage_day").columns
    apps = read_table(spark, data_dir, "spark_apps")
    app_accounts = with_cluster_details(
        apps, read_table(spark, data_dir, "compute_clusters")
    )
    # After aggregation an application has at most three rows per day, so this join cannot skew.
    report = (
        usage.join(app_accounts, "app_id", "left")
        .groupBy("account_id", "usage_day")
        .agg(*(coalesce_zero(F.sum(name)).alias(name) for name in metric_cols))
    )
    return write_table(
        report, f"{resolve_output_dir(spark, out_dir)}/account_usage_report"
    )


def peak_open_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's peak concurrent connections and when that peak was first reached.

    A connection that closes at the instant another opens does not overlap it.
    """
    opened_at = col("opened_at")
    closed_at = col("closed_at")
    events = stack(lit(2), opened_at, lit(1), closed_at, lit(-1)).alias("at", "step")
    deltas = (
        read_table(spark, data_dir, "relay_connections")
        .filter(closed_at.isNull() | (closed_at > opened_at))
        .select("app_id", events)
        .filter(col("at").isNotNull())
        .groupBy("app_id", "at")
        .agg(F.sum("step").alias("change"), count_if(col("step") > 0).alias("n_opened"))
    )
    concurrency = apply_windows(
        deltas, ["app_id"], ["at"], {"n_open": RunningSum("change")}
    )
    return concurrency.groupBy("app_id").agg(
        F.sum("n_opened").alias("n_connections"),
        F.max("n_open").alias("peak_open"),
        min_by("at", struct(descending("n_open"), "at")).alias("peak_at"),
    )


def _aggregate_by_app_and_day(
    df: DataFrame, time_col: str, **metrics: Column
) -> DataFrame:
    grouped = df.groupBy("app_id", to_calendar_date(time_col).alias("usage_day"))
    return grouped.agg(*(metric.alias(name) for name, metric in metrics.items()))
