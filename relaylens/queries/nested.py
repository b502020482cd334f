"""Queries over nested data: arrays, maps and JSON strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_size,
    col,
    exists,
    explode_outer,
    lit,
    map_filter,
    map_from_entries,
    posexplode_outer,
    size,
    sort_array,
    struct,
    to_json,
    try_element_at,
    try_subtract,
    when,
)

from relaylens.functions import json_text
from relaylens.functions.arrays import drop_first, deduplicate_by_key, zip_with_next
from relaylens.sources.tables import read_distinct_statements, read_table

WATCHED_TABLES = ("core.brell_log", "mart.brell_log")


def tables_read_summary(
    spark: SparkSession, data_dir: str, watched: Sequence[str] = WATCHED_TABLES
) -> DataFrame:
    """Summarize each statement's ``tables_read`` array and count the ``watched`` tables in it."""
    tables = col("tables_read")
    n_watched = array_size(array_intersect(tables, lit(list(watched))))
    return read_table(spark, data_dir, "sql_statements").select(
        "statement_id",
        array_size(tables).cast("long").alias("n_entries"),
        try_element_at(tables, lit(1)).alias("first_table"),
        try_element_at(tables, lit(-1)).alias("last_table"),
        array_join(drop_first(tables), ",").alias("other_tables"),
        array_join(sort_array(array_distinct(tables)), ",").alias("distinct_tables"),
        n_watched.cast("long").alias("n_watched"),
    )


def stage_time_summary(
    spark: SparkSession, data_dir: str, slow_ms: int = 1_000
) -> DataFrame:
    """Compute each statement's total stage time, slow stage count and max stage-to-stage delta."""
    stages = col("stage_ms")
    total_ms = aggregate(
        array_compact(stages), lit(0.0), lambda acc, stage: acc + stage
    )
    slow_stages = F.filter(stages, lambda stage: stage > slow_ms)
    deltas = zip_with_next(
        stages, lambda stage, next_stage: try_subtract(next_stage, stage)
    )
    return read_table(spark, data_dir, "sql_statements").select(
        "statement_id",
        (total_ms / 1_000).alias("total_seconds"),
        array_size(slow_stages).cast("long").alias("n_slow"),
        exists(stages, lambda stage: stage.isNull()).alias("any_missing"),
        array_max(deltas).alias("max_rise_ms"),
    )


def effective_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's options to the last value per key, dropping keys left set to null."""
    named_options = F.filter("configs", lambda option: option["conf_name"].isNotNull())
    latest_options = map_from_entries(deduplicate_by_key(named_options, "conf_name"))
    non_null_options = map_filter(latest_options, lambda _, value: value.isNotNull())
    # A plain explode would add a non-empty filter that evaluates each map two more times.
    return (
        read_table(spark, data_dir, "session_requests")
        .withColumn("in_force", non_null_options)
        .withColumn("n_settings", size("in_force").cast("long"))
        .select("*", explode_outer("in_force").alias("conf_name", "conf_value"))
        .filter(col("conf_name").isNotNull())
        .select("request_id", "conf_name", "conf_value", "n_settings")
    )


def statement_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed fields from each statement's JSON arguments; type mismatches become null."""
    filter_object = json_text.as_object(
        json_text.get_member("args", "filter"), ["zone", "steps"]
    )
    parsed = (
        read_table(spark, data_dir, "sql_statements")
        .withColumn("args", json_text.fit_to_parser_limits("args"))
        .withColumn("args", json_text.parse_object("args", ["batch", "filter"]))
        .withColumn("filter", filter_object)
    )
    extracted = parsed.select(
        "statement_id",
        col("args").isNotNull().alias("is_object"),
        json_text.as_integer(json_text.get_member("args", "batch")).alias("batch"),
        json_text.as_string(json_text.get_member("filter", "zone")).alias("zone"),
        json_text.array_length(json_text.get_member("filter", "steps")).alias(
            "n_steps"
        ),
    )
    summary = to_json(struct("batch", "n_steps"), {"ignoreNullFields": "true"})
    return extracted.withColumn("summary", when(col("is_object"), summary))


def table_accesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode statements into one row per table access, or one row with nulls if there are none."""
    accesses = read_distinct_statements(
        spark, data_dir, "app_id", "tables_read"
    ).select(
        "statement_id",
        "app_id",
        posexplode_outer("tables_read").alias("entry_no", "table_name"),
    )
    return accesses.select(
        "statement_id", col("entry_no").cast("long"), "app_id", "table_name"
    )
