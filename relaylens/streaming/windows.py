"""Streaming aggregations over event-time windows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    when,
    window,
)

from relaylens.functions.clock import (
    SECONDS_PER_HOUR,
    timestamp_literal,
    timestamp_to_ntz,
    time_bucket_index,
    interval_seconds,
    ntz_to_timestamp,
)
from relaylens.functions.numbers import finite_or_null
from relaylens.sources.schemas import CHUNK_KEY
from relaylens.streaming.copies import drop_nearby_duplicates
from relaylens.streaming.feeds import StreamReplayer, schedule_by_hash
from relaylens.streaming.runs import LARGE_STATE_CONF, NO_DATA_BATCHES_CONF, StreamRun
from relaylens.streaming.tables import LayeredTable

_SESSION_WINDOW_SCHEMA = "app_id STRING, spell_start TIMESTAMP_NTZ, spell_end TIMESTAMP_NTZ, n_statements BIGINT"


def keep_hourly_traffic(chunks: DataFrame, run: StreamRun) -> DataFrame:
    """Maintain row and byte counts per hour and direction. Late rows are never dropped."""
    totals_df = chunks.groupBy(window("read_at", "1 hour"), "direction").agg(
        *_traffic_aggregates()
    )
    return _upsert_window_totals(totals_df, run, ["direction"], "n_rows")


def keep_ping_health(pings: DataFrame, run: StreamRun) -> DataFrame:
    """Maintain ping metrics over two-hour windows that slide every hour."""
    totals_df = pings.groupBy(window("sent_at", "2 hours", "1 hour")).agg(
        count("*").alias("n_reports"),
        count_if(finite_or_null("rtt_ms").isNull()).alias("n_unanswered"),
        avg(finite_or_null("rtt_ms")).alias("mean_rtt_ms"),
    )
    return _upsert_window_totals(totals_df, run, [], "n_reports")


def keep_busy_spells(
    statements: DataFrame, run: StreamRun, gap_seconds: int = 1_800
) -> DataFrame:
    """Maintain per-application session windows of statements at most ``gap_seconds`` apart.

    Any late row may merge two sessions, so no session is ever final. Each micro-batch writes only
    the sessions of its own new statements; overlapping or adjacent sessions are merged on read and
    during compaction. Statements in the same ``gap_seconds`` time bucket always share a session,
    so they are pre-aggregated by bucket before the shuffle to limit skew from hot applications.
    """
    events_df = statements.select("statement_id", "app_id", "submitted_at")
    deduplicated_df = drop_nearby_duplicates(events_df, "statement_id").dropDuplicates(
        ["statement_id"]
    )
    table = LayeredTable(
        statements.sparkSession,
        run.path("spells"),
        _SESSION_WINDOW_SCHEMA,
        _merge_session_windows,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        buckets_df = batch_df.groupBy(
            "app_id", time_bucket_index("submitted_at", gap_seconds)
        ).agg(
            F.min("submitted_at").alias("spell_start"),
            (F.max("submitted_at") + interval_seconds(gap_seconds)).alias("spell_end"),
            count("*").alias("n_statements"),
        )
        table.add(_merge_session_windows(buckets_df), batch_id)

    run.preferring(LARGE_STATE_CONF).for_each_batch(deduplicated_df, write_batch)
    return table.read()


def publish_final_hours(
    chunks: DataFrame, run: StreamRun, patience: str = "1 hour"
) -> DataFrame:
    """Append each hour's traffic once the watermark passes it, dropping rows that arrive later.

    ``patience`` is the watermark delay.
    """
    hourly_df = (
        chunks.withColumn("read", ntz_to_timestamp("read_at"))
        .withWatermark("read", patience)
        .groupBy(window("read", "1 hour"))
        .agg(*_traffic_aggregates())
        .select(
            timestamp_to_ntz("window.start").alias("window_start"), "n_rows", "n_bytes"
        )
    )
    return run.preferring(NO_DATA_BATCHES_CONF).append(hourly_df, "hours")


def hourly_traffic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Aggregate the chunk stream into hourly totals of delivered traffic per direction."""
    replayer = StreamReplayer(
        spark, data_dir, out_dir, "hourly_traffic", state_partitions
    )
    return replayer.in_any_order(
        keep_hourly_traffic, "relay_chunks", schedule_by_hash(*CHUNK_KEY)
    )


def ping_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Aggregate the ping stream over two-hour windows that slide every hour."""
    replayer = StreamReplayer(spark, data_dir, out_dir, "ping_health", state_partitions)
    return replayer.in_any_order(
        keep_ping_health, "relay_pings", schedule_by_hash("conn_id", "sent_at")
    )


def busy_spells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Sessionize each application's statement stream with a 30-minute inactivity gap."""
    replayer = StreamReplayer(spark, data_dir, out_dir, "busy_spells", state_partitions)
    return replayer.in_any_order(
        keep_busy_spells, "sql_statements", schedule_by_hash("statement_id")
    )


def final_hourly_traffic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_delivery_until: str = "2025-03-11 12:30",
    state_partitions: int | None = None,
) -> DataFrame:
    """Publish each hour of traffic once it is final, dropping chunks behind the watermark.

    The replay delivers chunks shipped before ``first_delivery_until``, then the other chunks that
    were shipped within an hour of being read, then the late arrivals.
    """
    shipped_at = col("shipped_at")
    delivery_index = (
        when(shipped_at < timestamp_literal(first_delivery_until), 0)
        .when(shipped_at <= col("read_at") + interval_seconds(SECONDS_PER_HOUR), 1)
        .otherwise(2)
    )
    replayer = StreamReplayer(
        spark, data_dir, out_dir, "final_hourly_traffic", state_partitions
    )
    return replayer.on_schedule(
        publish_final_hours, relay_chunks=lambda df: delivery_index
    )


def _traffic_aggregates() -> list[Column]:
    return [count("*").alias("n_rows"), F.sum(length("chunk")).alias("n_bytes")]


def _upsert_window_totals(
    totals_df: DataFrame, run: StreamRun, keys: list[str], count_col: str
) -> DataFrame:
    """Upsert the windows updated by each micro-batch. State grows with time, not with row count.

    A window's ``count_col`` only increases, so it serves as the version column.
    """
    non_window_cols = totals_df.drop("window").columns
    flattened_df = totals_df.select(
        col("window.start").alias("window_start"), *non_window_cols
    )
    table = LayeredTable.of_latest(
        flattened_df, run.path("totals"), ["window_start", *keys], [count_col]
    )
    run.for_each_batch(flattened_df, table.add, "update")
    return table.read()


def _merge_session_windows(spells: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent session windows.

    The number of sessions per application is bounded by elapsed time, not by traffic volume.
    """
    app_window = Window.partitionBy("app_id").orderBy("spell_start")
    prev_max_end = F.max("spell_end").over(
        app_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn(
            "opens", coalesce(prev_max_end < col("spell_start"), lit(True))
        )
        .withColumn("number", count_if("opens").over(app_window))
        .groupBy("app_id", "number")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("n_statements").alias("n_statements"),
        )
        .drop("number")
    )
