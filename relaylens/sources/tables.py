"""Table I/O for data directories, which hold one ``<name>.parquet`` file or directory per table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, length, pmod, struct, when

from relaylens.sources.folders import Directory
from relaylens.sources.schemas import CHUNK_KEY, SCHEMAS, STREAM_KEY

# Write options for multi-megabyte values. By default, Parquet checks its buffer sizes only every
# 100 to 10,000 rows.
LARGE_VALUE_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "4",
    "parquet.page.size.row.check.max": "16",
}

_TABLE_SUFFIX = ".parquet"
_CHUNKS_PER_PACK = 8


def list_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the names of the tables in ``data_dir``."""
    entries = Directory(spark, data_dir).names()
    return [
        entry.removesuffix(_TABLE_SUFFIX)
        for entry in entries
        if entry.endswith(_TABLE_SUFFIX)
    ]


def get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}{_TABLE_SUFFIX}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it is a session table."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(get_table_path(data_dir, name))


def write_table(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Overwrite ``path`` with ``rows`` as Parquet and return a DataFrame of the written files."""
    rows.write.mode("overwrite").options(**options or {}).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw chunk table, including duplicates, and add the chunk length as ``n_bytes``."""
    chunks_df = read_table(spark, data_dir, "relay_chunks")
    return chunks_df.withColumn("n_bytes", length("chunk").cast("long"))


def read_distinct_chunks(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Read deduplicated chunks, selecting the chunk key and the given columns.

    Rows with the same key are exact duplicates, so ``distinct`` on a narrow projection suffices.
    It deduplicates map-side before the shuffle and prunes the payload unless it is requested.
    """
    return read_chunks(spark, data_dir).select(*CHUNK_KEY, *columns).distinct()


def read_chunks_for_aggregation(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the same rows as ``read_distinct_chunks``, shuffling less when an aggregation follows.

    Consecutive chunks of a stream are packed into one row for the shuffle and stay adjacent when
    unpacked, so the next aggregation combines them map-side. Filters on ``seq``, sizes and
    timestamps are not pushed down through the packing, so jobs that sample rows should avoid it.
    """
    chunks_df = read_chunks(spark, data_dir).select(*CHUNK_KEY, *columns)
    # Group by string columns, since aggregating them would force a sort-based aggregate.
    group_cols = [
        name
        for name, dtype in chunks_df.dtypes
        if name in STREAM_KEY or dtype == "string"
    ]
    value_cols = chunks_df.drop(*group_cols).columns
    slot = pmod("seq", _CHUNKS_PER_PACK)

    def aggregate_slot(index: int) -> Column:
        return struct(
            *(F.max(when(slot == index, col(name))).alias(name) for name in value_cols)
        )

    pack = array(*map(aggregate_slot, range(_CHUNKS_PER_PACK))).alias("pack")
    packed_df = chunks_df.groupBy(*group_cols, col("seq") - slot).agg(pack)
    return (
        packed_df.select("*", inline("pack"))
        .filter("seq IS NOT NULL")
        .select(chunks_df.columns)
    )


def read_distinct_statements(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Read deduplicated statements, selecting ``statement_id`` and the given columns."""
    statements_df = read_table(spark, data_dir, "sql_statements")
    return statements_df.select("statement_id", *columns).distinct()
