"""Ordering queries: global sorts, pagination and top-N."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from relaylens.functions.numbers import descending
from relaylens.functions.text import format_preview_cell
from relaylens.operators.ranking import filter_top_n_candidates, top_n_per_group, page
from relaylens.operators.windows import RowNumber, apply_windows
from relaylens.sources.tables import (
    read_chunks_for_aggregation,
    read_distinct_statements,
    read_table,
)


def statement_preview(
    spark: SparkSession, data_dir: str, size: int = 20, width: int = 20
) -> DataFrame:
    """Preview the first ``size`` rows of the statement history, truncating long values."""
    statements = read_table(spark, data_dir, "sql_statements")
    candidates = filter_top_n_candidates(
        statements, "submitted_at", "statement_id", size
    ).select(
        "statement_id",
        "submitted_at",
        format_preview_cell("sql_text", width).alias("sql_cell"),
        format_preview_cell("args", width).alias("args_cell"),
    )
    first_page = page(candidates.distinct(), ["submitted_at", "statement_id"], size)
    return first_page.select("statement_id", "row_no", "sql_cell", "args_cell")


def statements_in_full_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all statements by status (nulls last), then by descending duration (nulls first)."""
    statements = read_distinct_statements(spark, data_dir, "status", "duration_ms")
    order_by = [
        col("status").isNull(),
        "status",
        descending("duration_ms"),
        "statement_id",
    ]
    numbered = apply_windows(statements, [], order_by, {"row_no": RowNumber()})
    return numbered.select("statement_id", "row_no", "status", "duration_ms")


def statement_page(
    spark: SparkSession, data_dir: str, offset: int = 100, size: int = 50
) -> DataFrame:
    """Fetch one page of the statement history, newest first."""
    statements = read_table(spark, data_dir, "sql_statements").select(
        "statement_id", "app_id", "submitted_at"
    )
    candidates = filter_top_n_candidates(
        statements, "submitted_at", "statement_id", offset + size, descending=True
    )
    page_df = page(
        candidates.distinct(),
        [desc("submitted_at"), desc("statement_id")],
        size,
        offset,
    )
    return page_df.select("statement_id", "row_no", "app_id", "submitted_at")


def busiest_connections(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` connections by bytes transferred."""
    traffic = (
        read_chunks_for_aggregation(spark, data_dir, "n_bytes")
        .groupBy("conn_id")
        .agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_chunks"))
    )
    top_connections = page(traffic, [desc("n_bytes"), "conn_id"], count, place="place")
    return top_connections.select("conn_id", "place", "n_bytes", "n_chunks")


def slowest_statements_per_application(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the ``count`` slowest statements for each application."""
    statements = read_distinct_statements(
        spark, data_dir, "app_id", "duration_ms"
    ).filter(col("duration_ms").isNotNull())
    ranked = top_n_per_group(
        statements, ["app_id"], [desc("duration_ms"), "statement_id"], count
    )
    return ranked.select("app_id", "place", "statement_id", "duration_ms")
