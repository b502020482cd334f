"""Fill null fields from a defaults table and flag records that fail validation."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct

from relaylens.functions.columns import case_when
from relaylens.operators.joins import lookup_join

OK = "ok"

# Takes a "matched a defaults row" flag; returns (failure condition, label) pairs in check order.
ValidationRules = Callable[[Column], list[tuple[Column, Column | str]]]


def fill_and_validate(
    records_df: DataFrame,
    defaults_df: DataFrame,
    keys: Sequence[str],
    identity: Sequence[str],
    rules: ValidationRules,
) -> DataFrame:
    """Fill each record's null fields from ``defaults_df`` and add a ``status`` column.

    ``defaults_df`` has one row per key; its non-key columns are the fields to fill. Existing
    non-null values take precedence. The status is the label of the first rule the filled record
    violates, or ``OK`` if it passes them all, so an invalid record never fails the job.
    """
    fill_cols = [name for name in defaults_df.columns if name not in keys]
    lookup_df = defaults_df.select(*keys, struct(*fill_cols).alias("_defaults"))
    filled_df = lookup_join(records_df, lookup_df, keys, identity).withColumns(
        {name: coalesce(name, col("_defaults")[name]) for name in fill_cols}
    )
    status = case_when(rules(col("_defaults").isNotNull()), otherwise=OK)
    return filled_df.select(*records_df.columns, status.alias("status"))
