"""Maintenance jobs: a data quality gate for incoming rows and a purge of expired sessions."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, sequence, struct

from relaylens.functions.clock import timestamp_literal, to_calendar_date
from relaylens.functions.columns import case_when
from relaylens.operators.defaults import OK
from relaylens.operators.joins import lookup_join
from relaylens.operators.summaries import count_rows_per_side
from relaylens.plans.lineage import materialize, scratch_scope
from relaylens.sources.folders import Directory, resolve_output_dir
from relaylens.sources.tables import read_table, get_table_path, write_table

_COPIES_PER_TASK = 100_000


@dataclass(frozen=True)
class _ForeignKey:
    """A table's foreign key, event time column, and column identifying a row within its parent."""

    parent_key: str
    time: str | None
    identity: str


_FOREIGN_KEYS = {
    "relay_connections": _ForeignKey("request_id", "opened_at", "conn_id"),
    "sql_statements": _ForeignKey("request_id", "submitted_at", "statement_id"),
    "relay_chunks": _ForeignKey("conn_id", "read_at", "seq"),
    "relay_pings": _ForeignKey("conn_id", "sent_at", "sent_at"),
    "payloads": _ForeignKey("conn_id", None, "payload_id"),
    "session_requests": _ForeignKey("request_id", "requested_at", "request_id"),
}


def activity_quality_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate activity against its parent records, write valid rows and quarantine the rest.

    Connections and statements reference a request; chunks and pings reference a connection. Every
    row is written in full to ``checked/<table>/verdict=<verdict>``. The 'ok' partition holds the
    valid rows. The others are the quarantine: 'copy' for all but one of each set of exact
    duplicates, otherwise the first that applies of 'orphan', 'bad_parent', 'too_early', 'too_late'
    and 'wrong_app'. Returns the written row counts by table, day and verdict.
    """
    checked_dir = f"{resolve_output_dir(spark, out_dir)}/checked"
    validated_tables = {}

    def validate_and_write(
        table: str, parents: DataFrame, start_col: str, end_col: str
    ) -> None:
        fk = _FOREIGN_KEYS[table]
        path = f"{checked_dir}/{table}"
        parent = struct(
            col(start_col).alias("start"),
            col(end_col).alias("end"),
            "app_id",
            "verdict",
        )
        parents = parents.select(fk.parent_key, parent.alias("parent"))
        validated_df = _with_validation_status(
            read_table(spark, data_dir, table), parents, fk
        )
        writer = validated_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("verdict").parquet(path)
        validated_tables[table] = spark.read.schema(validated_df.schema).parquet(path)

    requests = read_table(spark, data_dir, "session_requests").withColumn(
        "verdict", lit(OK)
    )
    for table in ("relay_connections", "sql_statements"):
        validate_and_write(table, requests, "requested_at", "stopped_at")
    for table in ("relay_chunks", "relay_pings"):
        validate_and_write(
            table, validated_tables["relay_connections"], "opened_at", "closed_at"
        )

    verdict_dfs = (
        df.select(lit(table), to_calendar_date(_FOREIGN_KEYS[table].time), "verdict")
        for table, df in validated_tables.items()
    )
    verdicts = reduce(DataFrame.union, verdict_dfs).toDF(
        "table_name", "activity_day", "verdict"
    )
    return verdicts.groupBy(verdicts.columns).agg(count("*").alias("n_rows"))


def session_retention_purge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = "2025-03-11 12:30",
) -> DataFrame:
    """Write the history without expired sessions, and report retained and removed row counts.

    A session is a request with its connections and statements, and the chunks, pings and payloads
    of those connections. It has expired if all its timestamps are before ``cutoff``; shipping
    timestamps are ignored. Rows without a session are retained and counted under a null day.
    Retained rows are written to the data directory ``retained``, and the counts are written last,
    as ``purge_report``. The input is never modified, so an interrupted run is safe to retry.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    if Directory(spark, f"{output_dir}/retained").is_same_as(data_dir):
        raise ValueError(
            "A purge cannot replace its own input; choose another output folder"
        )
    tables = {name: read_table(spark, data_dir, name) for name in _FOREIGN_KEYS}
    with scratch_scope():
        sessions = materialize(_get_session_expiry(tables, cutoff))
        connections = tables["relay_connections"].select("conn_id", "request_id")
        conn_sessions = materialize(
            lookup_join(connections, sessions, ["request_id"], ["conn_id"], "inner")
        )
        sessions_by_key = {"request_id": sessions, "conn_id": conn_sessions}
        counts = []
        for name, fk in _FOREIGN_KEYS.items():
            df, key = tables[name], fk.parent_key
            expired_keys = sessions_by_key[key].filter("expired").select(key)
            retained_df = lookup_join(
                df, expired_keys, [key], [fk.identity], "left_anti"
            ).select(df.columns)
            retained_df = write_table(
                retained_df, get_table_path(f"{output_dir}/retained", name)
            )
            counts.append(
                _reconcile_row_counts(
                    df, retained_df, sessions_by_key[key], key
                ).select(lit(name), "*")
            )
        counts_df = reduce(DataFrame.union, counts)
        report = counts_df.toDF("table_name", "session_day", "n_kept", "n_removed")
        return write_table(report, f"{output_dir}/purge_report")


def _with_validation_status(
    df: DataFrame, parents: DataFrame, fk: _ForeignKey
) -> DataFrame:
    """Add a ``verdict`` column with each row's validation result.

    To avoid skew, duplicates are counted before the shuffle, and heavily duplicated rows are
    expanded again across several tasks.
    """
    # Grouping normalizes -0.0 to 0.0, so double columns are taken from a row of the group.
    original_doubles = {
        name: F.max(name) for name, dtype in df.dtypes if dtype == "double"
    }
    row = struct(
        *(original_doubles.get(name, col(name)).alias(name) for name in df.columns)
    )
    deduplicated_df = df.groupBy(df.columns).agg(
        row.alias("row"), (count("*") - 1).alias("n_copies")
    )

    event_time = col(fk.time)
    failure_rules = [
        (col("parent").isNull(), "orphan"),
        (col("parent.verdict") != OK, "bad_parent"),
        (event_time < col("parent.start"), "too_early"),
        (event_time > col("parent.end"), "too_late"),
    ]
    if "app_id" in df.columns:
        failure_rules.append((col("app_id") != col("parent.app_id"), "wrong_app"))
    joined_df = lookup_join(deduplicated_df, parents, [fk.parent_key], [fk.identity])

    n_remaining = explode(sequence("n_copies", lit(1), lit(-_COPIES_PER_TASK)))
    duplicates_df = (
        deduplicated_df.filter("n_copies > 0")
        .select("row", n_remaining.alias("n_left"))
        .repartition(col("row")[fk.parent_key], col("row")[fk.identity], "n_left")
        .select(
            "row", explode(sequence(lit(1), least("n_left", lit(_COPIES_PER_TASK))))
        )
    )
    validated_df = joined_df.select(
        "row.*", case_when(failure_rules, OK).alias("verdict")
    )
    return validated_df.union(duplicates_df.select("row.*", lit("copy")))


def _get_session_expiry(tables: dict[str, DataFrame], cutoff: str) -> DataFrame:
    """Return each request's ``session_day`` and ``expired`` flag, using the keys of recent rows."""

    def is_recent(time_col: str) -> Column:
        return col(time_col) >= timestamp_literal(cutoff)

    def get_recent_parent_keys(table: str) -> DataFrame:
        return (
            tables[table]
            .filter(is_recent(_FOREIGN_KEYS[table].time))
            .select(_FOREIGN_KEYS[table].parent_key)
        )

    def mark_active(keys: DataFrame) -> DataFrame:
        return keys.distinct().withColumn("active", lit(True))

    active_conn_ids = mark_active(
        get_recent_parent_keys("relay_chunks").union(
            get_recent_parent_keys("relay_pings")
        )
    )
    active_connections = (
        tables["relay_connections"]
        .join(active_conn_ids, "conn_id", "left")
        .filter(col("active") | is_recent("opened_at") | is_recent("closed_at"))
    )
    active_request_ids = mark_active(
        active_connections.select("request_id").union(
            get_recent_parent_keys("sql_statements")
        )
    )
    is_active = col("active") | is_recent("requested_at") | is_recent("stopped_at")
    return (
        tables["session_requests"]
        .join(active_request_ids, "request_id", "left")
        .select(
            "request_id",
            to_calendar_date("requested_at").alias("session_day"),
            (~is_active.eqNullSafe(True)).alias("expired"),
        )
    )


def _reconcile_row_counts(
    source_df: DataFrame, retained_df: DataFrame, sessions: DataFrame, key: str
) -> DataFrame:
    """Count retained and removed rows per session day by comparing the source with the output."""
    return (
        count_rows_per_side(source_df.select(key), retained_df.select(key))
        .join(sessions, key, "left")
        .groupBy("session_day")
        .agg(F.sum("n_right"), F.sum(col("n_left") - col("n_right")))
    )
