"""Single-pass, bounded-memory approximations over the chunk table. Rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from relaylens.functions.clock import to_calendar_date, micros_between
from relaylens.operators.summaries import (
    distinct_sketch,
    estimate_distinct_count,
    find_frequent_values,
    merge_sketches,
    build_salted_sketches,
    with_rolling_distinct_count,
)
from relaylens.sources.tables import read_chunks

_DELAY_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
# KLL sketch size (Karnin et al., 2016) that gives a normalized rank error of about 0.02%.
_QUANTILE_SKETCH_SIZE = 16_384


def estimated_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily active connections and rolling 7-day active applications."""
    sketches_df = build_salted_sketches(
        read_chunks(spark, data_dir).select("read_at", "conn_id", "app_id"),
        [to_calendar_date("read_at").alias("read_day")],
        count("*").alias("n_rows"),
        distinct_sketch("conn_id").alias("connections"),
        # Theta sketches ignore empty strings, so prefix every ID with a character.
        distinct_sketch(concat(lit(":"), "app_id")).alias("apps"),
    )
    daily_df = sketches_df.groupBy("read_day").agg(
        F.sum("n_rows").alias("n_rows"),
        estimate_distinct_count(merge_sketches("connections")).alias(
            "approx_connections"
        ),
        merge_sketches("apps").alias("apps"),
    )
    return with_rolling_distinct_count(
        daily_df, "read_day", "apps", 7, "approx_apps_7d"
    )


def estimated_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of chunk delivery latency to the collector."""
    delay_us = micros_between("read_at", "shipped_at")
    sketches_df = build_salted_sketches(
        read_chunks(spark, data_dir).select("read_at", "shipped_at"),
        [to_calendar_date("read_at").alias("read_day")],
        count("*").alias("n_rows"),
        kll_sketch_agg_bigint(delay_us, _QUANTILE_SKETCH_SIZE).alias("delays"),
    )
    merged_sketch = kll_merge_agg_bigint("delays", _QUANTILE_SKETCH_SIZE)
    return sketches_df.groupBy("read_day").agg(
        F.sum("n_rows").alias("n_rows"),
        *(
            kll_sketch_get_quantile_bigint(merged_sketch, lit(probability)).alias(name)
            for name, probability in _DELAY_QUANTILES.items()
        ),
    )


def dominant_applications(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the applications that account for more than ``share`` of the chunks."""
    return find_frequent_values(read_chunks(spark, data_dir), "app_id", share)
