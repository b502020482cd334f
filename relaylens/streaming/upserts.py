"""Streaming upserts that keep tables up to date regardless of row arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, length, lit

from relaylens.functions.clock import (
    SECONDS_PER_HOUR,
    to_calendar_date,
    time_bucket_index,
)
from relaylens.jobs.credentials import parse_profiles
from relaylens.operators.ranking import latest_per_key
from relaylens.plans.lineage import cached
from relaylens.sources.schemas import CHUNK_KEY
from relaylens.streaming.feeds import StreamReplayer, schedule_by_time, schedule_by_hash
from relaylens.streaming.runs import LARGE_STATE_CONF, StreamRun
from relaylens.streaming.tables import SeenKeyStore, LayeredTable, UpsertTable


def keep_latest_statements(statements: DataFrame, run: StreamRun) -> DataFrame:
    """Maintain a table of each session's latest statement."""
    reports = statements.select(
        "request_id", "statement_id", "submitted_at", "status", "duration_ms"
    )
    keys = ["request_id"]
    order = ["submitted_at", "statement_id"]
    table = LayeredTable.of_latest(reports, run.path("sessions"), keys, order)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(latest_per_key(batch_df, keys, order), batch_id)

    run.for_each_batch(reports, upsert_batch)
    return table.read()


def keep_current_profiles(files: DataFrame, run: StreamRun) -> DataFrame:
    """Maintain a table of the profiles in each home's latest credentials file.

    Each home is stored as one row even if it has no profiles left. That row acts as a tombstone, so
    a late-arriving older file cannot restore deleted profiles.
    """
    keys, order = ["home_id"], ["saved_at", "file_id"]

    def parse_files(versions: DataFrame) -> DataFrame:
        return versions.select(*keys, *order, parse_profiles("text").alias("profiles"))

    homes = LayeredTable.of_latest(parse_files(files), run.path("homes"), keys, order)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        homes.add(parse_files(latest_per_key(batch_df, keys, order)), batch_id)

    run.for_each_batch(files, upsert_batch)
    profiles = homes.read().select("home_id", "file_id", inline("profiles"))
    return profiles.select("home_id", "profile", "file_id", "token", "account_id")


def keep_daily_traffic(chunks: DataFrame, run: StreamRun) -> DataFrame:
    """Maintain traffic totals per day, application and direction, counting each chunk once.

    Each batch reads and rewrites only the ``read_day`` partitions that its chunks belong to.
    """
    spark = chunks.sparkSession
    chunk_metrics = chunks.select(
        *CHUNK_KEY,
        to_calendar_date("read_at").alias("read_day"),
        "app_id",
        lit(1).alias("n_chunks"),
        length("chunk").alias("n_bytes"),
        col("read_at").alias("last_read_at"),
    )

    def aggregate_traffic(df: DataFrame) -> DataFrame:
        return df.groupBy("read_day", "app_id", "direction").agg(
            F.sum("n_chunks").alias("n_chunks"),
            F.sum("n_bytes").alias("n_bytes"),
            F.max("last_read_at").alias("last_read_at"),
        )

    totals = UpsertTable(
        spark,
        run.path("totals"),
        aggregate_traffic(chunk_metrics).schema,
        col("read_day"),
    )
    seen_keys = SeenKeyStore(spark, run.path("counted_chunks"), CHUNK_KEY, "read_day")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            days = totals.partitions_of(batch_df)
            with cached(
                seen_keys.unseen(batch_df.distinct(), days, batch_id)
            ) as new_chunks:
                seen_keys.record(new_chunks, batch_id)
                combined = totals.read(days).unionByName(
                    new_chunks, allowMissingColumns=True
                )
                totals.replace(days, aggregate_traffic(combined), batch_id)

    run.for_each_batch(chunk_metrics, upsert_batch)
    return totals.read()


def keep_application_records(
    statements: DataFrame, run: StreamRun, idle_hours: int = 72
) -> DataFrame:
    """Maintain a record per application, flagged as idle after ``idle_hours`` of inactivity.

    Counts are pre-aggregated in streaming state, and each batch writes only the changed records.
    The flag is computed at read time from the latest timestamp across all records, so applications
    with no new rows are flagged too. An event-time timeout could do the same, but it would drop
    late rows that must be counted.
    """
    records = statements.groupBy("app_id").agg(
        count("*").alias("n_reports"),
        count_if(col("status") == "failed").alias("n_failed"),
        F.max("submitted_at").alias("last_submitted_at"),
    )
    table = LayeredTable.of_latest(
        records, run.path("applications"), ["app_id"], ["n_reports"]
    )
    run.preferring(LARGE_STATE_CONF).for_each_batch(records, table.add, "update")

    snapshot = table.read()
    last_active_second = time_bucket_index("last_submitted_at", 1)
    max_event_second = snapshot.agg(F.max(last_active_second)).scalar()
    return snapshot.withColumn(
        "idle", max_event_second - last_active_second > idle_hours * SECONDS_PER_HOUR
    )


def latest_statement_per_session(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally upsert each session's latest statement into a table."""
    replayer = StreamReplayer(spark, data_dir, out_dir, "latest_statement_per_session")
    return replayer.in_any_order(
        keep_latest_statements, "sql_statements", schedule_by_hash("statement_id")
    )


def current_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each home's current profiles from a stream of credentials file versions."""
    replayer = StreamReplayer(spark, data_dir, out_dir, "current_profiles")
    return replayer.in_any_order(
        keep_current_profiles, "profile_files", schedule_by_hash("file_id")
    )


def daily_traffic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge chunks into a daily traffic table, handling late and duplicate deliveries."""
    replayer = StreamReplayer(spark, data_dir, out_dir, "daily_traffic")
    return replayer.in_any_order(
        keep_daily_traffic, "relay_chunks", schedule_by_time("shipped_at")
    )


def application_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain running totals per application from the statement stream, and flag idle ones."""
    replayer = StreamReplayer(
        spark, data_dir, out_dir, "application_records", state_partitions
    )
    return replayer.in_any_order(
        keep_application_records, "sql_statements", schedule_by_hash("statement_id")
    )
