"""Append-only streaming jobs: ingestion, deduplication, enrichment, joins and log parsing."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, length, lit, sequence

from relaylens.functions import log_lines
from relaylens.functions.clock import (
    micros_between,
    time_bucket_index,
    interval_seconds,
    ntz_to_timestamp,
)
from relaylens.jobs.usage import with_cluster_details
from relaylens.plans.lineage import cached
from relaylens.sources.schemas import CHUNK_KEY
from relaylens.sources.tables import read_table
from relaylens.streaming.copies import drop_nearby_duplicates
from relaylens.streaming.feeds import (
    MAX_OUT_OF_ORDER_MINUTES,
    StreamReplayer,
    schedule_by_time,
    schedule_by_hash,
)
from relaylens.streaming.runs import LARGE_STATE_CONF, StreamRun
from relaylens.streaming.tables import AppendOnlyTable

_WATERMARK_DELAY = f"{MAX_OUT_OF_ORDER_MINUTES} minutes"
_REPORT_COLUMNS = ["statement_id", "request_id", "submitted_at", "shipped_at", "status"]
_OWNER_COLUMNS = ["cluster_id", "account_id", "cloud_region"]

_STATELESS_AQE_CONF = {"spark.sql.adaptive.streaming.stateless.enabled": "true"}
# When no output depends on the watermark, state eviction can wait for the next non-empty batch.
_RECENT_STATE_CONF = LARGE_STATE_CONF | {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}
_JOIN_STATE_CONF = _RECENT_STATE_CONF | {
    "spark.sql.streaming.multipleWatermarkPolicy": "min"
}
# A connection whose join window spans two time buckets is stored twice; this makes it one in four.
_WAITS_PER_PERIOD = 4


def store_chunks(chunks: DataFrame, run: StreamRun) -> DataFrame:
    """Append all rows from incoming chunk files to a table exactly once."""
    return run.append(chunks, "chunks")


def drop_redeliveries(statements: DataFrame, run: StreamRun) -> DataFrame:
    """Deduplicate and append statements, keeping only recently shipped ids in state.

    Duplicates share the same ``shipped_at``, so an id can be evicted once the watermark passes it.
    Watermarking on ``submitted_at`` would not work: a statement may be shipped days later.
    """
    reports = statements.select(_REPORT_COLUMNS)
    timestamped = drop_nearby_duplicates(reports, "statement_id").withColumn(
        "shipped", ntz_to_timestamp("shipped_at")
    )
    deduped = timestamped.withWatermark(
        "shipped", _WATERMARK_DELAY
    ).dropDuplicatesWithinWatermark(["statement_id"])
    return run.preferring(_RECENT_STATE_CONF).append(
        deduped.drop("shipped"), "statements"
    )


def add_owners(statements: DataFrame, run: StreamRun, inventory_dir: str) -> DataFrame:
    """Append statements enriched with their cluster, account and region from ``inventory_dir``.

    Since Spark 4.1, stateless queries support adaptive query execution: each batch broadcasts the
    inventory if it is small, and otherwise splits the partitions skewed by hot applications.
    """
    apps, clusters = (
        read_table(statements.sparkSession, inventory_dir, name)
        for name in ("spark_apps", "compute_clusters")
    )
    owners = with_cluster_details(apps, clusters).select("app_id", *_OWNER_COLUMNS)
    enriched = statements.join(owners, "app_id", "left")
    return run.preferring(_STATELESS_AQE_CONF).append(enriched, "statements")


def pair_with_early_statements(
    connections: DataFrame,
    statements: DataFrame,
    run: StreamRun,
    within_seconds: int = 60,
) -> DataFrame:
    """Join connections to their session's statements submitted soon after opening, and append them.

    State eviction follows the slower stream's watermark, so either stream may run ahead. The time
    bucket in the join key spreads a hot session across tasks and limits the candidates per row.
    """
    deadline = col("opened_at") + interval_seconds(within_seconds)
    bucket_seconds = _WAITS_PER_PERIOD * max(within_seconds, 1)
    buckets = sequence(
        *(time_bucket_index(ts, bucket_seconds) for ts in ("opened_at", deadline))
    )
    connection_events = connections.select(
        "conn_id",
        "request_id",
        "opened_at",
        ntz_to_timestamp("opened_at").alias("opened"),
        explode(buckets).alias("period"),
    ).withWatermark("opened", _WATERMARK_DELAY)
    submissions = statements.select(
        "statement_id", col("request_id").alias("sent_by"), "submitted_at"
    )
    statement_events = (
        drop_nearby_duplicates(submissions, "statement_id")
        .withColumn("submitted", ntz_to_timestamp("submitted_at"))
        .withWatermark("submitted", _WATERMARK_DELAY)
        .dropDuplicates(["statement_id", "submitted"])
    )
    pairs = connection_events.join(
        statement_events,
        (col("request_id") == col("sent_by"))
        & (col("period") == time_bucket_index("submitted_at", bucket_seconds))
        & col("submitted").between(
            col("opened"), col("opened") + interval_seconds(within_seconds)
        ),
    ).select(
        "conn_id",
        "statement_id",
        "request_id",
        micros_between("opened_at", "submitted_at").alias("delay_us"),
    )
    return run.preferring(_JOIN_STATE_CONF).append(pairs, "pairs")


def sort_log_lines(logs: DataFrame, run: StreamRun) -> DataFrame:
    """Append parsed lines to the ``events`` table and malformed lines, unchanged, to ``quarantine``.

    Returns the union of both tables, with ``event`` set to 'malformed' for quarantined lines.
    """
    spark = logs.sparkSession
    parsed = logs.withColumn("line", log_lines.parse_log_line("log_line")).select(
        *logs.columns, "line.*"
    )
    events = AppendOnlyTable(spark, run.path("events"), parsed.drop("log_line").schema)
    quarantine = AppendOnlyTable(spark, run.path("quarantine"), logs.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            events.append(batch_df.filter(col("event").isNotNull()), batch_id)
            quarantine.append(batch_df.filter(col("event").isNull()), batch_id)

    run.for_each_batch(parsed, write_batch)
    malformed = quarantine.read().drop("log_line").withColumn("event", lit("malformed"))
    return events.read().unionByName(malformed, allowMissingColumns=True)


def ingested_chunks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest incoming chunk files into a table exactly once, across restarts."""
    replayer = StreamReplayer(spark, data_dir, out_dir, "ingested_chunks")
    ingested = replayer.on_schedule(
        store_chunks, relay_chunks=schedule_by_hash(*CHUNK_KEY)
    )
    n_bytes = length("chunk").cast("long")
    return ingested.select(*CHUNK_KEY, "app_id", "read_at", n_bytes.alias("n_bytes"))


def deduplicated_statements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Deduplicate the statement stream, keeping only recent ids in state."""
    replayer = StreamReplayer(
        spark, data_dir, out_dir, "deduplicated_statements", state_partitions
    )
    return replayer.on_schedule(
        drop_redeliveries, sql_statements=schedule_by_time("shipped_at")
    )


def enriched_statements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich the stream of statements with their cluster, account and region."""
    replayer = StreamReplayer(spark, data_dir, out_dir, "enriched_statements")
    enrich = partial(add_owners, inventory_dir=data_dir)
    enriched = replayer.in_any_order(
        enrich, "sql_statements", schedule_by_hash("statement_id")
    )
    return enriched.select("statement_id", "app_id", *_OWNER_COLUMNS)


def first_minute_statements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Match connections to the statements of their first minute with a stream-stream join."""
    replayer = StreamReplayer(
        spark, data_dir, out_dir, "first_minute_statements", state_partitions
    )
    return replayer.on_schedule(
        pair_with_early_statements,
        relay_connections=schedule_by_time("opened_at"),
        sql_statements=schedule_by_time("submitted_at"),
    )


def relay_log_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse a stream of raw relay log lines into typed events, quarantining malformed lines."""
    replayer = StreamReplayer(spark, data_dir, out_dir, "relay_log_events")
    events = replayer.in_any_order(
        sort_log_lines, "relay_logs", schedule_by_hash("line_id")
    )
    return events.drop("home_id")
