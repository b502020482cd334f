"""Exact quantiles for groups of any size.

Spark's ``percentile`` keeps all distinct values of a group in one task's memory. This module builds
a histogram first, then uses cumulative counts to find the value at each required rank.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from relaylens.functions.numbers import quotient, quotient_up
from relaylens.operators.windows import GroupSum, RunningSum, apply_windows


def build_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count`` of each non-null value in each group."""
    return df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()


def interpolated_quantiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's ``count`` and named quantiles from ``build_histogram`` output.

    Quantile p is the value at zero-based position p * (count - 1), linearly interpolated between
    adjacent values.
    """

    def quantile(p: Fraction) -> Column:
        scaled_position = (col("_size") - 1) * p.numerator
        lower = _value_at_rank(
            value_col, quotient(scaled_position, p.denominator) + 1
        ).cast("double")
        upper = _value_at_rank(
            value_col, quotient_up(scaled_position, p.denominator) + 1
        ).cast("double")
        weight = F.max(scaled_position % p.denominator) / p.denominator
        return lower * (1 - weight) + upper * weight

    quantile_exprs = [
        quantile(Fraction(str(p))).alias(name) for name, p in probabilities.items()
    ]
    return _aggregate_quantiles(histogram_df, keys, value_col, quantile_exprs)


def nearest_rank_quantiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's ``count`` and named quantiles from ``build_histogram`` output.

    Quantile p is the smallest value with at least a fraction p of the group at or below it.
    """

    def quantile(p: Fraction) -> Column:
        return _value_at_rank(
            value_col, quotient_up(col("_size") * p.numerator, p.denominator)
        )

    quantile_exprs = [
        quantile(Fraction(str(p))).alias(name) for name, p in probabilities.items()
    ]
    return _aggregate_quantiles(histogram_df, keys, value_col, quantile_exprs)


def _aggregate_quantiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantile_exprs: Sequence[Column],
) -> DataFrame:
    window_exprs = {"_reached": RunningSum("count"), "_size": GroupSum("count")}
    cumulative_df = apply_windows(histogram_df, keys, [value_col], window_exprs)
    return cumulative_df.groupBy(*keys).agg(
        F.sum("count").alias("count"), *quantile_exprs
    )


def _value_at_rank(value_col: str, rank: Column) -> Column:
    """Return an aggregate expression for the group's value at a one-based ascending ``rank``."""
    return F.min(when(col("_reached") >= rank, col(value_col)))
