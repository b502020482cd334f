"""Chargeback of application executor time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from relaylens.functions.clock import (
    MICROS_PER_SECOND,
    timestamp_literal,
    micros_between,
)
from relaylens.jobs import settings
from relaylens.operators.joins import lookup_join
from relaylens.operators.windows import Lead, RunningSum, apply_windows
from relaylens.plans.lineage import materialize, release
from relaylens.sources.tables import read_table

# In microseconds. A charge is a small difference of large totals, so doubles would lose precision.
_SHARED_TIME_TYPE = "decimal(26, 8)"


def executor_chargeback(
    spark: SparkSession, data_dir: str, billing_end: str = "2025-03-31"
) -> DataFrame:
    """Allocate each application's executor time to the homes that were connected to it.

    Time up to ``billing_end`` is split equally among the homes with an open connection, or assigned
    to a null ``home_id`` when there are none. ``held_us`` is a home's time before splitting.

    A single sweep-line pass per application computes the cumulative charge for a home that is
    always connected. Each home is charged the increase in that total over its own connected
    intervals, which avoids joining time segments to homes.
    """
    run_us = micros_between(
        "started_at", least("ended_at", timestamp_literal(billing_end))
    )
    app_runs = (
        read_table(spark, data_dir, "spark_apps")
        .select("app_id", "executors", "started_at", run_us.alias("run_us"))
        .filter("executors > 0 AND run_us > 0")
    )
    offset_us = col("at")
    home_delta = col("turn")
    n_homes = col("n_homes")
    segment_us = coalesce(col("next_at") - offset_us, lit(0))
    share_us = (
        when(n_homes > 0, segment_us.cast(_SHARED_TIME_TYPE) / n_homes)
        .otherwise(0)
        .cast(_SHARED_TIME_TYPE)
    )
    running_totals = apply_windows(
        _build_boundary_events(
            _get_connection_intervals(spark, data_dir, app_runs), app_runs
        ),
        ["app_id"],
        ["at", "home_id"],
        {"n_homes": RunningSum(home_delta), "next_at": Lead(offset_us)},
        {"owed": RunningSum(share_us)},
    )

    def build_charge(home_id: Column, held_us: Column, allocated_us: Column) -> Column:
        return struct(
            home_id.alias("home_id"), held_us.alias("held"), allocated_us.alias("split")
        )

    idle_us = when(n_homes == 0, segment_us)
    charges = array(
        build_charge(
            col("home_id"),
            -home_delta * offset_us,
            home_delta * (share_us - col("owed")),
        ),
        build_charge(lit(None), idle_us, idle_us),
    )
    executor_seconds = (
        F.sum("split").cast("double") * col("executors") / MICROS_PER_SECOND
    )
    return (
        running_totals.select("app_id", "executors", inline(charges))
        .groupBy("app_id", "executors", "home_id")
        .agg(F.sum("held").alias("held_us"), executor_seconds.alias("executor_seconds"))
        .filter("held_us > 0")
        .drop("executors")
    )


def _get_connection_intervals(
    spark: SparkSession, data_dir: str, app_runs: DataFrame
) -> DataFrame:
    """Return each connection's ``start`` and ``stop`` offsets in its app's run, in microseconds."""
    requests = read_table(spark, data_dir, "session_requests")
    served_connections = read_table(spark, data_dir, "relay_connections").filter(
        settings.was_served()
    )
    sessions = requests.select("request_id", "home_id", "stopped_at")
    session_connections = lookup_join(
        served_connections, sessions, ["request_id"], ["conn_id"], "inner"
    )
    start_us = greatest(micros_between("started_at", "opened_at"), lit(0))
    stop_us = least(
        micros_between("started_at", coalesce("closed_at", "stopped_at")), "run_us"
    )
    return (
        lookup_join(session_connections, app_runs, ["app_id"], ["conn_id"], "inner")
        .select(
            "app_id",
            "executors",
            "home_id",
            start_us.alias("start"),
            stop_us.alias("stop"),
        )
        .filter("start < stop")
    )


def _build_boundary_events(intervals: DataFrame, app_runs: DataFrame) -> DataFrame:
    """Merge each home's overlapping intervals and return the boundary events.

    ``turn`` is 1 at the start of a merged interval, -1 at its end, and 0 at both ends of a run.
    """
    home_keys = ["app_id", "executors", "home_id"]
    endpoints = explode(create_map("start", lit(1), "stop", lit(-1))).alias(
        "at", "change"
    )
    connection_deltas = materialize(
        intervals.select(*home_keys, endpoints)
        .groupBy(*home_keys, "at")
        .agg(F.sum("change").alias("change"))
    )
    n_open = col("n_open")
    home_delta = (n_open > 0).cast("int") - (n_open > col("change")).cast("int")
    open_counts = apply_windows(
        connection_deltas, home_keys, ["at"], {"n_open": RunningSum("change")}
    )
    run_bounds = explode(array(lit(0), "run_us")).alias("at")
    boundary_events = materialize(
        open_counts.select(*home_keys, "at", home_delta.alias("turn"))
        .filter("turn != 0")
        .unionByName(
            app_runs.select("app_id", "executors", run_bounds, lit(0).alias("turn")),
            True,
        )
    )
    release(connection_deltas)
    return boundary_events
