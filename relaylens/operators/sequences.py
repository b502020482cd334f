"""Operations on ordered data: trailing sums, ordered concatenation and range expansion."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from relaylens.functions.clock import MICROS_PER_SECOND, epoch_micros
from relaylens.functions.numbers import coalesce_zero
from relaylens.operators.skew import Slices
from relaylens.operators.windows import RunningSum, apply_sliced_windows

_NUMBERS_PER_BLOCK = 4_096


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    identity: Sequence[str],
    window_seconds: int,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add per-group integer sums over the ``window_seconds`` leading up to each row's time.

    Both bounds are inclusive. Spark recomputes a sliding range frame for every row, which is
    quadratic for dense windows. Here the cost is independent of the number of rows in a window.
    """
    add_step, read_step, remove_step = 1, 0, -1
    ts = col("_at")
    step = col("_step")
    window_micros = window_seconds * MICROS_PER_SECOND
    timestamped_df = df.withColumn("_at", epoch_micros(time_col))

    def to_events(groups_df: DataFrame, step_expr: Column) -> DataFrame:
        event_time = when(step == remove_step, ts + window_micros).otherwise(ts)
        return groups_df.withColumn("_step", step_expr).withColumn("_at", event_time)

    sample_events_df = to_events(timestamped_df, pmod(F.hash(*identity), 3) - 1)
    slices = Slices.sampled_from(sample_events_df, keys, [ts, -step, *identity])

    def subtract_prefix_sums(groups_df: DataFrame) -> DataFrame:
        """Subtract the cumulative sum before the window from the one at the current time."""
        time_window = Window.partitionBy(*keys).orderBy(ts)

        def prefix_sum(value: Column, frame_end: int) -> Column:
            frame = time_window.rangeBetween(Window.unboundedPreceding, frame_end)
            return coalesce_zero(F.sum(value).over(frame))

        return groups_df.withColumns(
            {
                name: prefix_sum(value, 0) - prefix_sum(value, -window_micros - 1)
                for name, value in sums.items()
            }
        )

    def sweep_events(groups_df: DataFrame) -> DataFrame:
        """Compute a running sum over add, read and remove events, which can be sliced anywhere."""
        events_df = to_events(
            groups_df, explode(lit([add_step, read_step, remove_step]))
        )
        running_sums = {name: RunningSum(step * value) for name, value in sums.items()}
        return (
            apply_sliced_windows(events_df, slices, running_sums)
            .filter(step == read_step)
            .drop("_step")
        )

    return slices.by_size(timestamped_df, subtract_prefix_sums, sweep_events).drop(
        "_at"
    )


def concat_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    text_col: str,
    separator: str,
) -> DataFrame:
    """Concatenate each group's non-null ``text_col`` values in ``order``.

    A group with no such values gets an empty string. Hot groups are sorted and concatenated per
    slice in parallel, so a single task only has to combine the partial results.
    """

    def concat_sorted(sort_cols: Sequence[str]) -> Column:
        item = when(col(text_col).isNotNull(), struct(*sort_cols, text_col))
        return array_join(sort_array(collect_list(item))[text_col], separator)

    slice_number = Slices.sampled_from(df, keys, order).number()
    partials_df = df.groupBy(*keys, slice_number.alias("_slice")).agg(
        when(count(text_col) > 0, concat_sorted(order)).alias(text_col)
    )
    return partials_df.groupBy(*keys).agg(concat_sorted(["_slice"]).alias(text_col))


def explode_range(
    df: DataFrame, start_col: str, end_col: str, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from ``start_col`` to ``end_col``, inclusive.

    Exploding in blocks keeps the intermediate arrays small for long ranges.
    """
    block_starts = sequence(start_col, end_col, lit(_NUMBERS_PER_BLOCK))
    block_values = sequence(
        "_start", least(col("_start") + (_NUMBERS_PER_BLOCK - 1), end_col)
    )
    blocks_df = df.filter(col(start_col) <= col(end_col)).withColumn(
        "_start", explode(block_starts)
    )
    return blocks_df.withColumn(output_col, explode(block_values)).drop("_start")
