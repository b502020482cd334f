"""Column expressions for arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from relaylens.functions.columns import evaluate_once


def drop_first(items: Column) -> Column:
    return F.slice(items, 2, array_size(items))


def take_last(items: Column, count: Column | int) -> Column:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    return F.slice(items, greatest(array_size(items) - count + 1, lit(1)), count)


def zip_with_next(items: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func(item, next_item)`` to each element; the last one is paired with null."""
    return evaluate_once(items, lambda arr: zip_with(arr, drop_first(arr), func))


def deduplicate_by_key(records: Column, key: str) -> Column:
    """Deduplicate an array of structs on the field ``key``, keeping the last occurrence.

    The result is ordered by key. Uses a single sort, so the cost is O(n log n) rather than O(n^2).
    """
    indexed_records = transform(
        records,
        lambda record, position: struct(
            record[key].alias("key"), position.alias("position"), record.alias("record")
        ),
    )
    last_per_key = zip_with_next(
        sort_array(indexed_records),
        lambda current, next_item: when(
            next_item.isNull() | ~next_item["key"].eqNullSafe(current["key"]),
            current["record"],
        ),
    )
    return array_compact(last_per_key)
