"""Skew-tolerant window functions for groups that may be too large for one task.

``Window.partitionBy(key)`` sorts each group in a single task, which AQE cannot split.
``apply_windows`` splits hot groups into consecutive slices and evaluates the window within each
slice. Each slice is also aggregated into one summary row, and a second, small window over those
rows computes the carry value that each slice needs from the others. Results match a native window.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    first,
    flatten,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    nth_value,
    struct,
    when,
)

from relaylens.functions.arrays import take_last
from relaylens.functions.columns import ColumnOrName, as_column
from relaylens.functions.numbers import coalesce_zero
from relaylens.operators.skew import Slices

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing
_SLICE = "_slice"


class WindowFunction(ABC):
    """A window function that can be evaluated per slice and combined across slices."""

    def __init__(self, value: ColumnOrName):
        self.value = as_column(value)

    @abstractmethod
    def within(self, row_window: WindowSpec) -> Column:
        """Return a row's partial result, computed within its own slice."""

    def contribution(self, row_window: WindowSpec) -> Column:
        """Return a row's input to the slice summary."""
        return self.value

    @abstractmethod
    def summary(self, contribution: Column, sort_key: Column) -> Column:
        """Return the aggregate expression that summarizes a slice."""

    @abstractmethod
    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Return a slice's carry value, computed from the slice summaries of its group."""

    def result(self, partial_result: Column, carry: Column) -> Column:
        """Return a row's final value. ``carry`` is null for groups that are not split."""
        return coalesce(partial_result, carry)


class RunningSum(WindowFunction):
    """The cumulative sum up to and including the current row; nulls count as 0."""

    def within(self, row_window):
        return F.sum(self.value).over(row_window.rowsBetween(_START, 0))

    def summary(self, contribution, sort_key):
        return F.sum(contribution)

    def carry(self, summary, summary_window):
        return F.sum(summary).over(summary_window.rowsBetween(_START, -1))

    def result(self, partial_result, carry):
        return coalesce_zero(partial_result) + coalesce_zero(carry)


class RowNumber(RunningSum):
    """The 1-based row number within the group, as a 64-bit integer."""

    def __init__(self):
        super().__init__(lit(1))


class GroupSum(WindowFunction):
    """The sum over the whole group."""

    def within(self, row_window):
        return F.sum(self.value).over(row_window.rowsBetween(_START, _END))

    def summary(self, contribution, sort_key):
        return F.sum(contribution)

    def carry(self, summary, summary_window):
        return F.sum(summary).over(summary_window.rowsBetween(_START, _END))

    def result(self, partial_result, carry):
        return coalesce(carry, partial_result)


class PrecedingMax(WindowFunction):
    """The maximum over all preceding rows, excluding the current row."""

    def within(self, row_window):
        return F.max(self.value).over(row_window.rowsBetween(_START, -1))

    def summary(self, contribution, sort_key):
        return F.max(contribution)

    def carry(self, summary, summary_window):
        return F.max(summary).over(summary_window.rowsBetween(_START, -1))

    def result(self, partial_result, carry):
        return greatest(partial_result, carry)


class ForwardFill(WindowFunction):
    """The last non-null value at or before the current row."""

    def within(self, row_window):
        return last(self.value, ignorenulls=True).over(
            row_window.rowsBetween(_START, 0)
        )

    def summary(self, contribution, sort_key):
        return max_by(contribution, when(contribution.isNotNull(), sort_key))

    def carry(self, summary, summary_window):
        return last(summary, ignorenulls=True).over(
            summary_window.rowsBetween(_START, -1)
        )


class BackwardFill(WindowFunction):
    """The first non-null value at or after the current row."""

    def within(self, row_window):
        return coalesce(self.value, _lead_ignore_nulls(self.value).over(row_window))

    def summary(self, contribution, sort_key):
        return min_by(contribution, when(contribution.isNotNull(), sort_key))

    def carry(self, summary, summary_window):
        return _lead_ignore_nulls(summary).over(summary_window)


class _OffsetFunction(WindowFunction):
    """Wraps the value in a struct to distinguish a null value from a missing row."""

    def __init__(self, value: ColumnOrName):
        super().__init__(struct(as_column(value).alias("value")))

    def result(self, partial_result, carry):
        return coalesce(partial_result, carry)["value"]


class Lag(_OffsetFunction):
    """The value from the previous row, like ``lag``."""

    def within(self, row_window):
        return lag(self.value).over(row_window)

    def summary(self, contribution, sort_key):
        return max_by(contribution, sort_key)

    def carry(self, summary, summary_window):
        return lag(summary).over(summary_window)


class Lead(_OffsetFunction):
    """The value from the next row, like ``lead``."""

    def within(self, row_window):
        return lead(self.value).over(row_window)

    def summary(self, contribution, sort_key):
        return min_by(contribution, sort_key)

    def carry(self, summary, summary_window):
        return lead(summary).over(summary_window)


class NthNonNull(WindowFunction):
    """The group's ``n``-th non-null value, repeated on every row of the group."""

    def __init__(self, value: ColumnOrName, n: int):
        super().__init__(value)
        self.n = n

    def within(self, row_window):
        return self._first_n(self.value, row_window)[self.n - 1]

    def contribution(self, row_window):
        return self._first_n(self.value, row_window)

    def summary(self, contribution, sort_key):
        non_null_values = array_compact(first(contribution))
        return when(F.size(non_null_values) > 0, non_null_values)

    def carry(self, summary, summary_window):
        return get(
            flatten(array_compact(self._first_n(summary, summary_window))), self.n - 1
        )

    def result(self, partial_result, carry):
        return coalesce(carry, partial_result)

    def _first_n(self, value: Column, window: WindowSpec) -> Column:
        """Return an array of the first ``n`` non-null values, padded with nulls."""
        full_frame = window.rowsBetween(_START, _END)
        return array(
            *(nth_value(value, i + 1, True).over(full_frame) for i in range(self.n))
        )


class MovingAverage(WindowFunction):
    """The mean of a non-nullable column over the current and up to ``size - 1`` preceding rows."""

    def __init__(self, value: ColumnOrName, size: int):
        super().__init__(as_column(value).cast("double"))
        self.size = size

    def within(self, row_window):
        frame = row_window.rowsBetween(1 - self.size, 0)
        return struct(
            F.sum(self.value).over(frame).alias("sum"),
            count(self.value).over(frame).cast("int").alias("count"),
        )

    def contribution(self, row_window):
        return collect_list(self.value).over(row_window.rowsBetween(1 - self.size, 0))

    def summary(self, contribution, sort_key):
        return max_by(contribution, sort_key)

    def carry(self, summary, summary_window):
        return flatten(
            collect_list(summary).over(summary_window.rowsBetween(-self.size, -1))
        )

    def result(self, partial_result, carry):
        carried_values = take_last(carry, self.size - partial_result["count"])
        total = aggregate(carried_values, partial_result["sum"], lambda acc, x: acc + x)
        spans_slices = (partial_result["count"] < self.size) & carry.isNotNull()
        combined_avg = total / (partial_result["count"] + F.size(carried_values))
        return when(spans_slices, combined_avg).otherwise(
            partial_result["sum"] / partial_result["count"]
        )


def apply_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    *passes: Mapping[str, WindowFunction],
) -> DataFrame:
    """Add a column for each named window function, partitioned by ``keys`` and sorted by ``order``.

    ``order`` is ascending with nulls first and must have no ties within a group. Null keys form
    their own groups; with no keys, the whole table is one group. Later passes can reference the
    columns of earlier passes and reuse their shuffle. ``df`` is evaluated more than once, so it
    must be deterministic.
    """
    return apply_sliced_windows(df, Slices.sampled_from(df, keys, order), *passes)


def apply_sliced_windows(
    df: DataFrame, slices: Slices, *passes: Mapping[str, WindowFunction]
) -> DataFrame:
    """Like ``apply_windows``, with slice boundaries already sampled from ``df`` or similar data."""
    sliced_df = df.withColumn(_SLICE, slices.number())
    for window_funcs in passes:
        sliced_df = _add_window_columns(sliced_df, slices, window_funcs)
    return sliced_df.drop(_SLICE)


def _add_window_columns(
    df: DataFrame, slices: Slices, window_funcs: Mapping[str, WindowFunction]
) -> DataFrame:
    row_window = Window.partitionBy(*slices.keys, _SLICE).orderBy(*slices.order)
    partial_df = df.withColumns(
        {
            f"_within_{name}": func.within(row_window)
            for name, func in window_funcs.items()
        }
    )
    if slices.hot_groups:
        # Safe to broadcast: one row per slice of a hot group, so at most twice ``MAX_PIECES`` rows.
        carry_df = broadcast(
            _compute_carry_values(df, slices, row_window, window_funcs)
        )
        keyed_df = partial_df.withColumn("_piece", struct(*slices.keys, _SLICE))
        with_carry_df = keyed_df.join(carry_df, "_piece", "left")
    else:
        with_carry_df = partial_df.withColumns(
            {f"_carry_{name}": lit(None) for name in window_funcs}
        )
    result_cols = (
        func.result(col(f"_within_{name}"), col(f"_carry_{name}")).alias(name)
        for name, func in window_funcs.items()
    )
    return with_carry_df.select(*df.columns, *result_cols)


def _compute_carry_values(
    df: DataFrame,
    slices: Slices,
    row_window: WindowSpec,
    window_funcs: Mapping[str, WindowFunction],
) -> DataFrame:
    slice_keys = [*slices.keys, _SLICE]
    summary_window = Window.partitionBy(*slices.keys).orderBy(_SLICE)
    carry_funcs = [(f"_carry_{name}", func) for name, func in window_funcs.items()]
    contributions_df = df.filter(slices.is_hot()).select(
        *slice_keys,
        struct(*slices.order).alias("_position"),
        *(func.contribution(row_window).alias(name) for name, func in carry_funcs),
    )
    summaries_df = contributions_df.groupBy(*slice_keys).agg(
        *(
            func.summary(col(name), col("_position")).alias(name)
            for name, func in carry_funcs
        )
    )
    return summaries_df.select(
        struct(*slice_keys).alias("_piece"),
        *(
            func.carry(col(name), summary_window).alias(name)
            for name, func in carry_funcs
        ),
    )


def _lead_ignore_nulls(value: Column) -> Column:
    """Build ``lead(value) IGNORE NULLS``: linear, whereas ``first`` over later rows is quadratic."""
    return call_function("lead", value, lit(1), lit(None), lit(True))
