"""Register tables as temporary views while a SQL query is being analyzed."""

import re
import threading
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from relaylens.sources.tables import read_table, list_tables

# Temporary view names are session-scoped, so serialize access to them across threads.
_TEMP_VIEW_LOCK = threading.RLock()
# Opening a table is I/O-bound: it lists files and reads a Parquet footer.
_MAX_CONCURRENT_READS = 8


@contextmanager
def temporary_views(
    spark: SparkSession, views: Mapping[str, DataFrame]
) -> Iterator[None]:
    """Register temporary views inside a ``with`` block and restore any shadowed views on exit."""
    with _TEMP_VIEW_LOCK, ExitStack() as cleanup:
        for name, df in views.items():
            quoted_name = "`" + name.replace("`", "``") + "`"
            if (
                spark.catalog.tableExists(quoted_name)
                and spark.catalog.getTable(quoted_name).isTemporary
            ):
                cleanup.callback(
                    spark.table(quoted_name).createOrReplaceTempView, quoted_name
                )
            df.createOrReplaceTempView(quoted_name)
            cleanup.callback(spark.catalog.dropTempView, name)
        yield


def load_referenced_tables(
    spark: SparkSession, sql_text: str, data_dir: str, params: Mapping[str, object]
) -> dict[str, DataFrame]:
    """Load only the tables named in the SQL or its parameters, as file listing can be slow."""
    search_text = " ".join(
        [sql_text, *(value for value in params.values() if isinstance(value, str))]
    )
    with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(spark)(read_table), spark, data_dir, name
            )
            for name in list_tables(spark, data_dir)
            if re.search(rf"(?<!\w){re.escape(name)}(?!\w)", search_text, re.IGNORECASE)
        }
    return {name: future.result() for name, future in futures.items()}


def query_directory(
    spark: SparkSession,
    sql_text: str,
    data_dir: str,
    params: Mapping[str, object] | None = None,
) -> DataFrame:
    """Return the lazy result of SQL over the tables in ``data_dir``, binding ``:name`` markers."""
    params = dict(params or {})
    with temporary_views(
        spark, load_referenced_tables(spark, sql_text, data_dir, params)
    ):
        return spark.sql(sql_text, args=params or None)
