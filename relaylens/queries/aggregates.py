"""Aggregation queries."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bit_count,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    covar_samp,
    explode,
    grouping,
    grouping_id,
    kurtosis,
    lit,
    max_by,
    min_by,
    skewness,
    sort_array,
    stddev_samp,
    struct,
    sum_distinct,
    try_divide,
    var_samp,
    when,
)

from relaylens.functions.clock import (
    SECONDS_PER_HOUR,
    to_calendar_date,
    time_bucket_index,
    time_bucket_start,
)
from relaylens.functions.columns import case_when
from relaylens.functions.numbers import descending, coalesce_zero
from relaylens.functions.text import normalize_sql
from relaylens.operators.quantiles import (
    build_histogram,
    interpolated_quantiles,
    nearest_rank_quantiles,
)
from relaylens.operators.sequences import concat_in_order, explode_range
from relaylens.operators.summaries import profile_columns, with_total_if_empty
from relaylens.plans.lineage import checkpoint, materialize
from relaylens.queries.rows import STATEMENT_MEASURES
from relaylens.sources.tables import (
    read_chunks_for_aggregation,
    read_distinct_statements,
    read_chunks,
    read_table,
)

logger = logging.getLogger(__name__)

OUTCOMES = ["closed", "dropped", "refused"]
STATUSES = ["ok", "failed", "cancelled"]


def traffic_by_application(
    spark: SparkSession, data_dir: str, least_chunks: int = 10
) -> DataFrame:
    """Summarize traffic per application and direction, for groups with ``least_chunks`` or more."""
    return (
        read_chunks_for_aggregation(spark, data_dir, "app_id", "read_at", "n_bytes")
        .groupBy("app_id", "direction")
        .agg(
            count("*").alias("n_chunks"),
            count_if(col("n_bytes") == 0).alias("n_empty"),
            F.sum("n_bytes").alias("n_bytes"),
            avg("n_bytes").alias("mean_bytes"),
            F.max("n_bytes").alias("max_bytes"),
            F.min("read_at").alias("first_read_at"),
        )
        .filter(col("n_chunks") >= least_chunks)
    )


def daily_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily distinct counts of active applications, connections and byte streams."""
    return (
        read_chunks(spark, data_dir)
        .groupBy(to_calendar_date("read_at").alias("read_day"))
        .agg(
            count_distinct("app_id").alias("n_apps"),
            count_distinct("conn_id").alias("n_connections"),
            count_distinct("conn_id", "direction").alias("n_streams"),
            sum_distinct("n_bytes").alias("distinct_size_sum"),
        )
    )


def hourly_outcome_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connections per hour and outcome over the full time range, filling gaps with zero."""
    counts_df = (
        read_table(spark, data_dir, "relay_connections")
        .groupBy(
            time_bucket_index("opened_at", SECONDS_PER_HOUR).alias("hour"), "outcome"
        )
        .count()
    )
    hour_range_df = counts_df.agg(
        F.min("hour").alias("first"), F.max("hour").alias("last")
    )
    calendar_df = explode_range(hour_range_df, "first", "last", "hour").select(
        "hour", explode(lit(OUTCOMES)).alias("outcome")
    )
    return calendar_df.join(counts_df, ["hour", "outcome"], "left").select(
        time_bucket_start("hour", SECONDS_PER_HOUR).alias("hour_start"),
        "outcome",
        coalesce_zero("count").alias("n_connections"),
    )


def application_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up application and executor counts by cluster (subtotal 0), account (1) and overall (2)."""
    apps_df = read_table(spark, data_dir, "spark_apps")
    cluster_totals_df = apps_df.groupBy("cluster_id").agg(
        count("*").alias("n_apps"), F.sum("executors").alias("n_executors")
    )
    subtotals_df = (
        cluster_totals_df.join(
            read_table(spark, data_dir, "compute_clusters"), "cluster_id", "left"
        )
        .rollup("account_id", "cluster_id")
        .agg(
            bit_count(grouping_id()).cast("long").alias("subtotal"),
            F.sum("n_apps").alias("n_apps"),
            F.sum("n_executors").alias("n_executors"),
        )
        .select("subtotal", "account_id", "cluster_id", "n_apps", "n_executors")
    )
    return with_total_if_empty(subtotals_df, apps_df, subtotal=2, n_apps=0)


def statement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate statements by kind and status (subtotal 0), kind (1), status (2) and overall (3)."""
    # Pre-aggregate at the finest grain so that the cube expands groups rather than statements.
    preaggregated_df = (
        read_distinct_statements(spark, data_dir, "kind", "status", "duration_ms")
        .groupBy("kind", "status")
        .agg(count("*").alias("n_statements"), F.sum("duration_ms").alias("total_ms"))
    )
    subtotals_df = (
        preaggregated_df.cube("kind", "status")
        .agg(
            grouping_id().alias("subtotal"),
            F.sum("n_statements").alias("n_statements"),
            F.sum("total_ms").alias("total_ms"),
        )
        .select("subtotal", *preaggregated_df.columns)
    )
    statements_df = read_table(spark, data_dir, "sql_statements")
    return with_total_if_empty(subtotals_df, statements_df, subtotal=3, n_statements=0)


def request_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and distinct home IDs by scheme, by host and port, and overall."""
    requests_df = read_table(spark, data_dir, "session_requests")
    breakdown_cases = [
        (grouping("scheme") == 0, "scheme"),
        (grouping("host") == 0, "endpoint"),
    ]
    subtotals_df = (
        requests_df.groupingSets(
            [["scheme"], ["host", "port"], []], "scheme", "host", "port"
        )
        .agg(
            case_when(breakdown_cases, otherwise="all").alias("breakdown"),
            count("*").alias("n_requests"),
            count_distinct("home_id").alias("n_homes"),
        )
        .select(
            "breakdown",
            "scheme",
            "host",
            col("port").cast("long"),
            "n_requests",
            "n_homes",
        )
    )
    return with_total_if_empty(
        subtotals_df, requests_df, breakdown="all", n_requests=0, n_homes=0
    )


def statuses_by_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate statements by application and status."""
    status = when(col("status").isin(STATUSES), col("status")).otherwise("other")
    return (
        read_distinct_statements(
            spark, data_dir, "app_id", concat(lit("n_"), status).alias("cell")
        )
        .groupBy("app_id")
        .pivot("cell", [f"n_{name}" for name in [*STATUSES, "other"]])
        .count()
        .fillna(0)
    )


def duration_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statement duration statistics and their correlation with input size, per kind."""
    size_col = "input_bytes"
    duration_col = "duration_ms"
    size_varies, duration_varies = (
        F.min(name) < F.max(name) for name in (size_col, duration_col)
    )
    has_higher_moments = duration_varies & (count("*") >= 3)
    covariance = covar_samp(size_col, duration_col)
    correlation = try_divide(
        covariance, stddev_samp(size_col) * stddev_samp(duration_col)
    )
    return (
        read_distinct_statements(spark, data_dir, "kind", size_col, duration_col)
        .filter(col(size_col).isNotNull() & col(duration_col).isNotNull())
        .groupBy("kind")
        .agg(
            count("*").alias("n"),
            var_samp(duration_col).alias("var_ms"),
            stddev_samp(duration_col).alias("stddev_ms"),
            covariance.alias("covariance"),
            when(size_varies & duration_varies, correlation).alias("correlation"),
            when(size_varies, try_divide(covariance, var_samp(size_col))).alias(
                "slope"
            ),
            when(has_higher_moments, skewness(duration_col)).alias("skew"),
            when(has_higher_moments, kurtosis(duration_col)).alias("excess_kurtosis"),
        )
    )


def chunk_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles of the size of each application's non-empty chunks."""
    chunks_df = read_chunks_for_aggregation(
        spark, data_dir, "app_id", "n_bytes"
    ).filter(col("n_bytes") > 0)
    probabilities = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    # The histogram is read more than once; materialize it so that the chunks are scanned only once.
    histogram_df = materialize(build_histogram(chunks_df, ["app_id"], "n_bytes"))
    quantiles_df = interpolated_quantiles(
        histogram_df, ["app_id"], "n_bytes", probabilities
    )
    return quantiles_df.withColumnRenamed("count", "n_chunks")


def session_kinds_and_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each session's statement kinds in submission order, and its distinct statuses."""
    statements_df = read_distinct_statements(
        spark, data_dir, "request_id", "submitted_at", "kind"
    )
    kinds_df = concat_in_order(
        statements_df, ["request_id"], ["submitted_at", "statement_id"], "kind", ","
    )
    statuses_df = (
        read_table(spark, data_dir, "sql_statements")
        .groupBy("request_id")
        .agg(array_join(sort_array(collect_set("status")), ",").alias("statuses"))
    )
    return kinds_df.withColumnRenamed("kind", "kinds").join(statuses_df, "request_id")


def application_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each application's first and last statement status and its slowest statement."""
    submission_order = struct("submitted_at", "statement_id")
    duration_order = when(
        col("duration_ms").isNotNull(),
        struct("duration_ms", descending("statement_id")),
    )
    return (
        read_table(spark, data_dir, "sql_statements")
        .groupBy("app_id")
        .agg(
            min_by("status", submission_order).alias("first_status"),
            max_by("status", submission_order).alias("last_status"),
            max_by("statement_id", duration_order).alias("slowest_id"),
            F.max("duration_ms").alias("slowest_ms"),
        )
    )


def statement_column_profile(
    spark: SparkSession, data_dir: str, observation: Observation | None = None
) -> DataFrame:
    """Profile the numeric columns of the raw statement history.

    The input row count is collected in the same pass, logged, and exposed as the ``rows_read``
    metric of ``observation``.
    """
    observation = observation or Observation()
    statements_df = read_table(spark, data_dir, "sql_statements").select(
        *STATEMENT_MEASURES
    )
    observed_df = statements_df.observe(observation, count("*").alias("rows_read"))
    profile_df = checkpoint(profile_columns(observed_df, STATEMENT_MEASURES))
    logger.info("Profiled the statement history: %s", observation.get)
    return profile_df


def statement_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duration and failure metrics per normalized SQL text, ignoring literal values."""
    normalized_df = read_distinct_statements(
        spark,
        data_dir,
        normalize_sql("sql_text").alias("shape"),
        (col("status") == "failed").alias("failed"),
        "app_id",
        "duration_ms",
    )
    # Materialize so that the regex normalization runs over the SQL text only once.
    statements_df = materialize(normalized_df.drop("statement_id")).filter(
        col("shape").isNotNull()
    )
    totals_df = statements_df.groupBy("shape").agg(
        count("*").alias("n_statements"),
        count_distinct("app_id").alias("n_apps"),
        count_if("failed").alias("n_failed"),
        F.sum("duration_ms").alias("total_ms"),
    )
    histogram_df = build_histogram(statements_df, ["shape"], "duration_ms")
    p95_df = nearest_rank_quantiles(
        histogram_df, ["shape"], "duration_ms", {"p95_ms": 0.95}
    )
    return totals_df.join(p95_df.drop("count"), "shape", "left")
