"""Queries written in Spark SQL."""

import datetime
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, when
from pyspark.sql.types import NullType

from relaylens.operators.joins import lookup_join
from relaylens.plans.lineage import transfer_ownership, materialize
from relaylens.sources.tables import read_distinct_statements, read_table
from relaylens.sources.views import query_directory

PREVIEW_ROWS = 20

# Convert amounts to integer cents and percentages and sum them as decimals, so the total does not
# depend on row order. round() is slow (it converts via string), so two-decimal values skip it.
REVENUE_BY_REGION_AND_YEAR_SQL = """
    WITH lines AS (
        SELECT l_orderkey, l_extendedprice AS price, l_discount AS discount,
               rint(100 * if(rint(100 * price) / 100 = price, price, round(price, 2))) AS cents,
               rint(100 * if(rint(100 * discount) / 100 = discount, discount, round(discount, 2)))
                   AS percent_off,
               cents * (100 - percent_off) AS net
        FROM lineitem
        WHERE l_returnflag <> 'R'
    ),
    placed_orders AS (
        SELECT o_orderkey, r_name, CAST(year(o_orderdate) AS BIGINT) AS order_year
        FROM orders
        JOIN customer ON o_custkey = c_custkey
        JOIN nation ON c_nationkey = n_nationkey
        JOIN region ON n_regionkey = r_regionkey
    )
    SELECT r_name, order_year, count(*) AS n_lines,
           double(sum(CAST(bigint(if(abs(net) < double('inf'), net, NULL)) AS DECIMAL(19))))
               / 10000 AS revenue
    FROM lines JOIN placed_orders ON l_orderkey = o_orderkey
    GROUP BY r_name, order_year
"""

APPLICATION_TOTALS_SQL = """
    WITH statements AS (
        SELECT DISTINCT statement_id, app_id, duration_ms
        FROM sql_statements
        WHERE duration_ms IS NOT NULL
    ),
    totals AS (SELECT app_id, sum(duration_ms) AS total_ms FROM statements GROUP BY app_id)
    SELECT app_id, cluster_id, total_ms FROM totals JOIN spark_apps USING (app_id)
"""

CLUSTER_MEANS_SQL = """
    SELECT cluster_id, sum(total_ms) / count(*) AS cluster_mean_ms
    FROM IDENTIFIER(:totals)
    GROUP BY cluster_id
"""

STATEMENT_SEARCH_SQL = """
    SELECT DISTINCT statement_id, submitted_at, duration_ms, sql_text
    FROM sql_statements
    WHERE status = :status
      AND duration_ms >= :least_ms
      AND submitted_at >= CAST(:since AS TIMESTAMP_NTZ)
      AND contains(sql_text, :fragment)
"""


def run_sql(
    spark: SparkSession,
    sql_text: str,
    data_dir: str,
    params: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run SQL against the tables in ``data_dir``, show a preview, and return the full result.

    The statement runs once and is materialized, so the preview matches the result even for
    ``SELECT random()``. A failed statement leaves no views or files behind. After a successful
    one, call ``relaylens.plans.lineage.release(result)`` to delete the materialized table.
    """
    return materialize_and_show(
        query_directory(spark, sql_text, data_dir, params), sql_text
    )


def materialize_and_show(result_df: DataFrame, sql_text: str) -> DataFrame:
    """Materialize the result of ``sql_text`` until it is released, and show its first rows."""
    if not result_df.columns:
        return result_df
    # Parquet rejects duplicate column names and NullType columns, and does not preserve file order.
    column_types = {
        f"column_{i}": field.dataType for i, field in enumerate(result_df.schema)
    }
    indexed_df = result_df.toDF(*column_types).withColumn(
        "place", monotonically_increasing_id()
    )
    null_cols = {
        name: lit(None) for name, dtype in column_types.items() if dtype == NullType()
    }
    stored_df = materialize(indexed_df.drop(*null_cols))
    df = (
        stored_df.orderBy("place")
        if re.search(r"\border\b", sql_text, re.IGNORECASE)
        else stored_df
    )
    restored_df = (
        df.withColumns(null_cols).select(*column_types).toDF(*result_df.columns)
    )
    restored_df.show(PREVIEW_ROWS)
    return transfer_ownership(stored_df, restored_df)


def revenue_by_region_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the discounted revenue of non-returned line items by region and year."""
    return run_sql(spark, REVENUE_BY_REGION_AND_YEAR_SQL, data_dir)


def applications_above_cluster_mean(
    spark: SparkSession, data_dir: str, totals_view: str = "application_totals"
) -> DataFrame:
    """Find applications whose total statement duration exceeds their cluster's mean.

    The totals for all applications remain available as the temporary view ``totals_view``.
    """
    query_directory(spark, APPLICATION_TOTALS_SQL, data_dir).createOrReplaceTempView(
        totals_view
    )
    means_df = spark.sql(CLUSTER_MEANS_SQL, args={"totals": totals_view})
    return (
        lookup_join(
            spark.table(totals_view), means_df, ["cluster_id"], ["app_id"], "inner"
        )
        .filter(col("total_ms") > col("cluster_mean_ms"))
        .select("app_id", "cluster_id", "total_ms", "cluster_mean_ms")
    )


def statement_search(
    spark: SparkSession,
    data_dir: str,
    status: str = "ok",
    min_duration_ms: int = 500,
    since: str | datetime.datetime = "2025-03-01",
    fragment: str = "d'",
) -> DataFrame:
    """Search the statement history. Parameters are bound, so quotes and wildcards are literal."""
    params = {
        "status": status,
        "least_ms": min_duration_ms,
        "since": str(since),
        "fragment": fragment,
    }
    return query_directory(spark, STATEMENT_SEARCH_SQL, data_dir, params)


def slow_statements_in_dropped_sessions(
    spark: SparkSession, data_dir: str, min_executors: int = 8
) -> DataFrame:
    """Find statements slower than their application's mean, in sessions with a dropped connection.

    Only applications with at least ``min_executors`` executors are included. The correlated
    subquery runs after aggregation, on one row per application. Statement-level conditions use
    lookup joins, because Spark would rewrite subqueries there as joins prone to key skew.
    """
    statements_df = read_distinct_statements(
        spark, data_dir, "app_id", "request_id", "duration_ms"
    ).filter(
        # Apply all null checks here so that both branches reuse one scan and one shuffle.
        "app_id IS NOT NULL AND request_id IS NOT NULL AND duration_ms IS NOT NULL"
    )
    large_app_subquery = read_table(spark, data_dir, "spark_apps").filter(
        (col("app_id") == col("mean.app_id").outer())
        & (col("executors") >= min_executors)
    )
    means_df = (
        statements_df.groupBy("app_id")
        .agg((F.sum("duration_ms") / count("*")).alias("app_mean_ms"))
        .alias("mean")
        # As a filter, the subquery would be pushed below the aggregate, onto the skewed statements.
        .withColumn(
            "app_mean_ms", when(large_app_subquery.exists(), col("app_mean_ms"))
        )
    )
    dropped_sessions_df = (
        read_table(spark, data_dir, "relay_connections")
        .filter(col("outcome") == "dropped")
        .select("request_id")
        .distinct()
    )
    matched_df = lookup_join(
        statements_df, dropped_sessions_df, ["request_id"], ["statement_id"], "inner"
    )
    return (
        lookup_join(matched_df, means_df, ["app_id"], ["statement_id"], "inner")
        .filter(col("duration_ms") > col("app_mean_ms"))
        .select("statement_id", "app_id", "duration_ms", "app_mean_ms")
    )
