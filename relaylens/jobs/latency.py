"""Response latency metrics, inferred from relayed chunks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct, when

from relaylens.functions.clock import to_calendar_date, micros_between
from relaylens.functions.numbers import sum_if
from relaylens.operators.joins import lookup_join
from relaylens.operators.windows import (
    GroupSum,
    ForwardFill,
    Lag,
    RunningSum,
    apply_windows,
)
from relaylens.plans.lineage import materialize, release
from relaylens.sources.tables import read_distinct_chunks, read_table

_APP_DAY_KEYS = ["app_id", "exchange_day"]
_TOTAL_COLUMNS = ["n_exchanges", "n_unanswered", "bytes_up", "bytes_down"]


def build_exchanges(chunks: DataFrame) -> DataFrame:
    """Pair each request (a run of up chunks) with its response (the next run of down chunks).

    An exchange is keyed by ``conn_id`` and ``asked_at``, the time of its first chunk. ``wait_us``
    is the gap between the two runs, or null if there is no response. Up chunks sort first on
    timestamp ties. Down chunks before a connection's first up chunk have no request and are
    dropped.
    """
    is_down = col("direction") == "down"
    prev_is_up = col("before.direction").eqNullSafe("up")
    timeline = apply_windows(
        chunks,
        ["conn_id"],
        ["read_at", is_down, "seq"],
        {"before": Lag(struct("direction", "read_at"))},
        {"asked_at": ForwardFill(when(~is_down & ~prev_is_up, col("read_at")))},
    )
    wait_us = when(is_down & prev_is_up, micros_between("before.read_at", "read_at"))
    return (
        timeline.filter("asked_at IS NOT NULL")
        .groupBy("conn_id", "asked_at")
        .agg(
            sum_if(~is_down, "n_bytes").alias("bytes_up"),
            sum_if(is_down, "n_bytes").alias("bytes_down"),
            F.max(wait_us).alias("wait_us"),
        )
    )


def relay_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exchange counts, byte totals and latency percentiles per application and day.

    Percentiles are exact (nearest-rank): the smallest latency that at least the given percentage
    of latencies do not exceed. Exchanges on unknown connections have a null ``app_id``.
    """
    chunks = materialize(
        read_distinct_chunks(spark, data_dir, "read_at", "n_bytes").filter(
            col("direction").isin("up", "down") & (col("n_bytes") > 0)
        )
    )
    exchanges = materialize(build_exchanges(chunks))
    connection_apps = read_table(spark, data_dir, "relay_connections").select(
        "conn_id", "app_id"
    )
    latency_histogram = materialize(
        lookup_join(exchanges, connection_apps, ["conn_id"], ["asked_at"])
        .groupBy(
            "app_id", to_calendar_date("asked_at").alias("exchange_day"), "wait_us"
        )
        .agg(
            count("*").alias("n_exchanges"),
            count_if(isnull("wait_us")).alias("n_unanswered"),
            F.sum("bytes_up").alias("bytes_up"),
            F.sum("bytes_down").alias("bytes_down"),
        )
    )
    release(chunks, exchanges)

    def compute_percentile(percent: int) -> Column:
        meets_rank = 100 * col("n_so_far") >= percent * col("n_waits")
        return F.min(when(meets_rank, col("wait_us"))).alias(f"p{percent}_us")

    n_answered = col("n_exchanges") - col("n_unanswered")
    window_exprs = {"n_so_far": RunningSum(n_answered), "n_waits": GroupSum(n_answered)}
    return (
        apply_windows(latency_histogram, _APP_DAY_KEYS, ["wait_us"], window_exprs)
        .groupBy(_APP_DAY_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
            compute_percentile(50),
            compute_percentile(95),
        )
    )
