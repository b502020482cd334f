"""Queries that filter, clean, sample and reshape rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, posexplode, when

from relaylens.functions import casts
from relaylens.functions.clock import micros_between
from relaylens.functions.columns import case_when
from relaylens.functions.numbers import finite_or_null, deterministic_uniform
from relaylens.functions.urls import is_websocket_url
from relaylens.jobs import settings
from relaylens.sources.tables import read_distinct_statements, read_table

SAMPLE_FRACTION = 0.1
OUTCOME_FRACTIONS = {"closed": 0.05, "dropped": 0.5, "refused": 1.0}
FIRST_SPLIT_FRACTION = 0.8

STATEMENT_MEASURES = ["duration_ms", "input_bytes", "result_rows", "cpu_seconds"]

_CONVERSIONS = {
    "long": casts.to_long,
    "amount": casts.to_amount,
    "boolean": casts.to_boolean,
    "date": casts.to_date,
}


def connection_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List connections with their flattened peer fields and how long they were open."""
    return read_table(spark, data_dir, "relay_connections").select(
        "conn_id",
        col("request_id").alias("session_id"),
        col("peer.host").alias("peer_host"),
        col("peer.port").cast("long").alias("peer_port"),
        micros_between("opened_at", "closed_at").alias("open_us"),
        col("closed_at").isNull().alias("still_open"),
    )


def unsuccessful_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records of unsuccessful statements that insert rows or reference the core log tables."""
    status = col("status")
    sql_text = col("sql_text")
    return (
        read_table(spark, data_dir, "sql_statements")
        .filter(status.isin("failed", "cancelled") | status.isNull())
        .filter(col("duration_ms").between(100, 60_000))
        .filter(col("kind") != "describe")
        .filter(sql_text.like("insert%") | sql_text.rlike(r"core\.[a-z]+_log"))
        .select("statement_id", "kind", "status", "duration_ms")
    )


def validated_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply CLI defaults to relay launches, validate their URL and classify network exposure."""
    address = coalesce("listen_address", lit(settings.ALL_INTERFACES))
    exposure_cases = [
        (settings.is_socket_path(address), "socket"),
        (settings.is_all_interfaces(address), "all_interfaces"),
    ]
    status_cases = [
        (col("url").isNull(), "missing_url"),
        (is_websocket_url("url"), "ok"),
    ]
    return read_table(spark, data_dir, "relay_launches").select(
        "launch_id",
        coalesce("port", lit(str(settings.DEFAULT_PORT))).alias("port_text"),
        address.alias("address"),
        nullif("token", lit("")).isNotNull().alias("has_token"),
        case_when(exposure_cases, otherwise="one_address").alias("exposure"),
        case_when(status_cases, otherwise="bad_scheme").alias("status"),
    )


def typed_option_values(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast each request option value to an integer, an amount, a boolean and a date.

    An invalid cast returns null, or fails the job if ``strict`` is set. Spark prunes unused columns
    without evaluating their casts, so strict callers should select only the type they expect.
    """
    value = col("option.conf_value")
    typed_cols = {name: convert(value) for name, convert in _CONVERSIONS.items()}
    if strict:
        typed_cols = {
            name: casts.require_valid_cast(value, converted, name)
            for name, converted in typed_cols.items()
        }
    options = read_table(spark, data_dir, "session_requests").select(
        "request_id", posexplode("configs").alias("entry_no", "option")
    )
    return options.select(
        "request_id",
        col("entry_no").cast("long"),
        *(converted.alias(f"as_{name}") for name, converted in typed_cols.items()),
    )


def cleaned_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace sentinel values with null, drop sparse statement records and fill remaining nulls."""
    return (
        read_table(spark, data_dir, "sql_statements")
        .select("statement_id", "kind", "status", *STATEMENT_MEASURES)
        .withColumn("result_rows", nullif("result_rows", lit(-1)))
        .replace("", None, "kind")
        .dropna(thresh=3, subset=STATEMENT_MEASURES)
        .fillna(0, STATEMENT_MEASURES)
        .fillna("unknown", ["kind", "status"])
    )


def distinct_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per ping, keeping the minimum finite RTT when records conflict."""
    return (
        read_table(spark, data_dir, "relay_pings")
        .distinct()
        .groupBy("conn_id", "sent_at")
        .agg(
            count("*").alias("n_versions"),
            F.min(finite_or_null("rtt_ms")).alias("rtt_ms"),
        )
    )


def request_draws(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Assign each session request a reproducible uniform random number."""
    requests = read_table(spark, data_dir, "session_requests")
    return requests.select(
        "request_id", deterministic_uniform("request_id", seed).alias("draw")
    )


def connection_samples(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Flag connections for a uniform sample, a sample stratified by outcome and a random split."""
    sample_rand, strata_rand, split_rand = (
        deterministic_uniform("conn_id", seed, salt)
        for salt in ("sample", "strata", "split")
    )
    stratum_fraction = coalesce(
        *(
            when(col("outcome") == outcome, fraction)
            for outcome, fraction in OUTCOME_FRACTIONS.items()
        ),
        lit(0.0),
    )
    return read_table(spark, data_dir, "relay_connections").select(
        "conn_id",
        "outcome",
        (sample_rand < SAMPLE_FRACTION).alias("in_sample"),
        (strata_rand < stratum_fraction).alias("in_strata"),
        when(split_rand < FIRST_SPLIT_FRACTION, "a").otherwise("b").alias("split"),
    )


def statement_measures_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each statement's integer measures to long format, keeping nulls."""
    measures = ["duration_ms", "input_bytes", "result_rows"]
    statements = read_distinct_statements(spark, data_dir, *measures)
    return statements.unpivot("statement_id", measures, "measure", "amount")
