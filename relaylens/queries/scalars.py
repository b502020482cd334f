"""Shuffle-free queries that derive columns from string, numeric, timestamp and binary values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_join,
    array_size,
    col,
    datediff,
    length,
    levenshtein,
    lit,
    log,
    lower,
    lpad,
    make_dt_interval,
    md5,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    sqrt,
    substring_index,
    trim,
    trunc,
    upper,
    weekday,
    when,
)

from relaylens.functions import urls
from relaylens.functions.clock import to_calendar_date, format_local_time
from relaylens.functions.numbers import power_of_two_floor, quotient_up
from relaylens.functions.text import base64_unwrapped, utf8_length
from relaylens.operators.chunks import READ_SIZE
from relaylens.sources.tables import read_table

_NUMBER_PATTERN = r"[0-9]+"
_FIRST_LITERAL_PATTERN = r"'([^']*)'"


def application_name_forms(
    spark: SparkSession, data_dir: str, target_slug: str = "norl-notebook"
) -> DataFrame:
    """Normalize and format application names, and compute the edit distance to ``target_slug``."""
    trimmed = trim("app_name")
    slug = regexp_replace(lower(trimmed), " +", "-")
    return read_table(spark, data_dir, "spark_apps").select(
        "app_id",
        trimmed.alias("trimmed"),
        length(trimmed).cast("long").alias("n_chars"),
        upper(trimmed).alias("upper_name"),
        slug.alias("slug"),
        substring_index(trimmed, " ", 1).alias("first_word"),
        lpad(trimmed, 16, ".").alias("label"),
        levenshtein(slug, lit(target_slug)).cast("long").alias("distance"),
    )


def statement_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first quoted literal and all numbers from SQL text, and mask the numbers."""
    text = col("sql_text")
    first_literal = when(
        text.rlike(_FIRST_LITERAL_PATTERN),
        regexp_extract(text, _FIRST_LITERAL_PATTERN, 1),
    )
    numbers = regexp_extract_all(text, lit(_NUMBER_PATTERN), 0)
    return read_table(spark, data_dir, "sql_statements").select(
        "statement_id",
        first_literal.alias("first_literal"),
        array_size(numbers).cast("long").alias("n_numbers"),
        array_join(numbers, ",").alias("numbers"),
        regexp_replace(text, _NUMBER_PATTERN, "#").alias("masked"),
    )


def gateway_address_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the gateway URLs passed on the command line and decode their account ID."""
    url = col("url")
    launches = read_table(spark, data_dir, "relay_launches")
    return launches.withColumn("url", when(urls.is_valid_url(url), url)).select(
        "launch_id",
        url.isNotNull().alias("is_valid"),
        *(part.alias(name) for name, part in urls.parse_url_parts(url).items()),
        urls.get_query_parameter(url, "accountId").alias("account_id"),
    )


def request_calendar_fields(
    spark: SparkSession,
    data_dir: str,
    zone: str = "America/New_York",
    lifetime_hours: int = 36,
) -> DataFrame:
    """Derive calendar fields, expiry times and the local time in ``zone`` for session requests."""
    request_date = to_calendar_date("requested_at")
    lifetime = make_dt_interval(hours=lit(lifetime_hours))
    return read_table(spark, data_dir, "session_requests").select(
        "request_id",
        request_date.alias("request_day"),
        (weekday(request_date) + 1).cast("long").alias("weekday"),
        trunc(request_date, "week").alias("week_start"),
        add_months(request_date, 1).alias("month_later"),
        (col("requested_at") + lifetime).alias("expires_at"),
        format_local_time("requested_at", zone).alias("local_time"),
        datediff(to_calendar_date("stopped_at"), request_date)
        .cast("long")
        .alias("days_open"),
    )


def statement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive read counts, throughput, logarithms and bucketed durations from statement measures."""
    input_bytes = col("input_bytes")
    duration = col("duration_ms")
    # Cast to decimal to avoid overflow at the limits of the 64-bit range.
    rounded_ms = F.round(F.abs(duration.cast("decimal(20,0)")), -2).try_cast("long")
    return read_table(spark, data_dir, "sql_statements").select(
        "statement_id",
        quotient_up(input_bytes, READ_SIZE).alias("n_reads"),
        pmod(input_bytes, READ_SIZE).alias("tail_bytes"),
        when(input_bytes >= 0, sqrt(input_bytes)).alias("root_bytes"),
        rounded_ms.alias("rounded_ms"),
        when(duration > 0, input_bytes / duration).alias("bytes_per_ms"),
        log(duration).alias("log_ms"),
        power_of_two_floor(duration).alias("bucket_ms"),
    )


def payload_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payload's digests, Base64 encoding and, if valid UTF-8, character count."""
    return read_table(spark, data_dir, "payloads").select(
        "payload_id",
        md5("payload").alias("md5_hex"),
        sha2("payload", 256).alias("sha256_hex"),
        base64_unwrapped("payload").alias("base64_text"),
        utf8_length("payload").alias("n_chars"),
    )
