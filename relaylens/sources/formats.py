"""CSV, JSON, ORC and text readers and writers, configured for lossless round trips.

All writers overwrite existing data at the target path.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    regexp_count,
    when,
)
from pyspark.sql.types import StructType

from relaylens.functions.sectioned import LINE_END_PATTERN

# Cap the record count of non-splittable files so that a single task can read a whole file.
RECORDS_PER_FILE = 250_000

# By default, text formats truncate timestamps to milliseconds.
_MICROSECOND_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CSV_OPTIONS = _MICROSECOND_FORMAT_OPTIONS | {
    "header": "true",
    "escape": '"',
    # Defaults to NUL, which would make the parser drop NUL characters next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def write_csv(df: DataFrame, path: str) -> None:
    """Write standard CSV with headers. Nulls are empty fields and empty strings are quoted."""
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", RECORDS_PER_FILE)
    writer.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by ``write_csv``, failing on malformed records."""
    # The parser fills unquoted empty fields with this marker. The default also matches empty strings.
    null_marker = uuid.uuid4().hex
    reader = spark.read.options(**_CSV_OPTIONS)
    return reader.csv(
        path, schema, multiLine=True, nullValue=null_marker, mode="FAILFAST"
    )


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines, with structs as nested objects."""
    df.write.mode("overwrite").options(**_MICROSECOND_FORMAT_OPTIONS).json(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON written by ``write_json``, failing on malformed records."""
    return spark.read.options(**_MICROSECOND_FORMAT_OPTIONS).json(
        path, schema, mode="FAILFAST"
    )


def write_orc(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").orc(path)


def read_orc(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).orc(path)


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write each non-null value of a string column, followed by LF."""
    line = col(column)
    # Readers strip a leading BOM, so prepend another if a file's first record starts with one.
    partition_row_index = monotonically_increasing_id() % (1 << 33)
    needs_bom = (partition_row_index % RECORDS_PER_FILE == 0) & line.startswith(
        _BYTE_ORDER_MARK
    )
    escaped_line = when(needs_bom, concat(lit(_BYTE_ORDER_MARK), line)).otherwise(line)
    writer = df.filter(line.isNotNull()).select(escaped_line).write.mode("overwrite")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``text_line`` row per line, treating CRLF, LF and CR as line endings."""
    return spark.read.text(path).toDF("text_line")


def count_lines_by_reader(spark: SparkSession, path: str) -> dict[str, int]:
    """Count the lines under ``path`` with each of the text, wholetext and binaryFile readers."""

    def count_line_endings(text: Column) -> Column:
        return regexp_count(text, lit(LINE_END_PATTERN))

    content = col("content").cast("string")
    lines_df = spark.read.text(path).select(lit("lines"), lit(1))
    wholetext_df = spark.read.text(path, wholetext=True).select(
        lit("text"), count_line_endings(col("value"))
    )
    binary_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select(lit("bytes"), count_line_endings(content))
    )
    counts_df = lines_df.union(wholetext_df).union(binary_df).toDF("reading", "n_lines")
    totals = counts_df.groupBy("reading").sum("n_lines").collect()
    return {"lines": 0, "text": 0, "bytes": 0} | dict(totals)
