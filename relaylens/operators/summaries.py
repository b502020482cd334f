"""Aggregations beyond a single ``groupBy``: sketches, profiles, totals and multiset comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    count,
    count_if,
    date_add,
    explode,
    inline,
    lit,
    sequence,
    spark_partition_id,
    stddev_samp,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from relaylens.functions.columns import ColumnOrName
from relaylens.functions.numbers import finite_or_null

# 2^14 hashes (128 KiB): exact up to that many distinct values, then a standard error of 0.8%.
_SKETCH_BITS = 14
# A frequent-items sketch with m counters has a maximum error of 3.5 / m of the row count.
_COUNTERS_PER_ERROR = 3.5
# With a million input partitions, each aggregation stage merges about a thousand sketches per task.
_NUM_SALT_BUCKETS = 1_024


def build_salted_sketches(
    df: DataFrame, keys: Sequence[ColumnOrName], *sketches: Column
) -> DataFrame:
    """Build partial ``sketches`` per group and salt bucket, to be merged in a second aggregation.

    Each input partition produces one sketch per group, far too many to merge in a single task.
    Salting by partition ID spreads the first merge over a fixed number of buckets.
    """
    salted_df = df.withColumn("_lane", spark_partition_id() % _NUM_SALT_BUCKETS)
    return salted_df.groupBy(*keys, "_lane").agg(*sketches).drop("_lane")


def distinct_sketch(col: ColumnOrName) -> Column:
    """Aggregate the distinct non-null values into a mergeable theta sketch.

    The sketch retains the smallest hashes, so row order and duplicates do not affect its estimate.
    """
    return theta_sketch_agg(col, _SKETCH_BITS)


def merge_sketches(sketch: ColumnOrName) -> Column:
    """Aggregate theta sketches into their union."""
    return theta_union_agg(sketch, _SKETCH_BITS)


def estimate_distinct_count(sketch: ColumnOrName) -> Column:
    return theta_sketch_estimate(sketch)


def with_rolling_distinct_count(
    daily_df: DataFrame,
    date_col: str,
    sketch_col: str,
    window_days: int,
    output_col: str,
) -> DataFrame:
    """Replace each day's sketch with the distinct count over the ``window_days`` ending that day."""
    other_cols = [column for column in daily_df.columns if column != sketch_col]
    exploded_df = daily_df.withColumn(
        "_lead", explode(sequence(lit(0), lit(window_days - 1)))
    )
    merged_df = exploded_df.groupBy(date_add(date_col, "_lead")).agg(
        F.max(when(F.col("_lead") == 0, struct(*other_cols))).alias("_own"),
        estimate_distinct_count(merge_sketches(sketch_col)).alias(output_col),
    )
    return merged_df.filter(F.col("_own").isNotNull()).select("_own.*", output_col)


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return non-null values with a frequency above ``min_share``, and their ``approx_rows``.

    Runs in a single pass with bounded memory. The count error is at most a quarter of
    ``min_share``, and the threshold is lowered by that amount, so no value above ``min_share`` is
    missed and none below half of it is reported.
    """
    max_error = min_share / 4
    num_counters = int(2 * _COUNTERS_PER_ERROR / max_error)
    max_items = int(2 / min_share) + 1
    sketch = call_function("approx_top_k_accumulate", F.col(column), lit(num_counters))
    merged_sketch = call_function(
        "approx_top_k_combine", F.col("sketch"), lit(num_counters)
    )
    top_k = call_function("approx_top_k_estimate", F.col("sketch"), lit(max_items))
    non_null_df = df.filter(F.col(column).isNotNull()).select(column)
    return (
        build_salted_sketches(
            non_null_df, [], sketch.alias("sketch"), count("*").alias("n_rows")
        )
        # Group by a constant: a global aggregate would merge zero sketches on empty partitions,
        # which Spark does not support.
        .groupBy(lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("n_rows").alias("n_rows"))
        .select("n_rows", inline(top_k))
        .filter(F.col("count") >= (min_share - max_error) * F.col("n_rows"))
        .select(F.col("item").alias(column), F.col("count").alias("approx_rows"))
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute one row of statistics per numeric column in a single pass.

    Null and non-finite values count as missing.
    """

    def build_stats(name: str) -> Column:
        value = finite_or_null(F.col(name).cast("double"))
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("n_values"),
            count_if(value.isNull()).alias("n_missing"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("stddev_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    return df.agg(array(*map(build_stats, columns)).alias("profile")).select(
        inline("profile")
    )


def with_total_if_empty(
    subtotals_df: DataFrame, source_df: DataFrame, **total_values: int | str
) -> DataFrame:
    """Add a grand total row if ``source_df`` is empty.

    Standard SQL returns this row for an empty input, but Spark's grouping sets omit it.
    """
    zero_count_df = source_df.limit(1).groupBy().count().filter(F.col("count") == 0)
    grand_total_df = zero_count_df.select(
        *(lit(value).alias(name) for name, value in total_values.items())
    )
    return subtotals_df.unionByName(grand_total_df, allowMissingColumns=True)


def count_rows_per_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count on each side, ``n_left`` and ``n_right``.

    Any set or multiset operation can be derived from these counts with one pre-aggregated shuffle,
    whereas ``intersectAll`` and ``exceptAll`` replicate all copies of a hot row in a single task.
    """
    union_df = left.withColumn("_left", lit(True)).union(
        right.withColumn("_left", lit(False))
    )
    return union_df.groupBy(*left.columns).agg(
        count_if("_left").alias("n_left"), count_if(~F.col("_left")).alias("n_right")
    )
