"""Outage alerts for connections whose keep-alive pings go unanswered.

A minute is dead if the connection was pinged during it and no ping was answered. An outage is a
sequence of dead minutes. It ends when a ping is answered again or when the pings stop. No event
signals that pings have stopped, so this job keeps per-connection state with event-time timeouts.

Alerts cannot be delayed indefinitely, so a report counts only if it reached the collector within an
hour. This cutoff depends only on the report, not on micro-batch boundaries. Late reports are stored
unchanged.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, timestamp_seconds
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from relaylens.functions.clock import (
    time_bucket_index,
    time_bucket_start,
    interval_seconds,
)
from relaylens.functions.numbers import finite_or_null
from relaylens.operators.batches import portable
from relaylens.plans.lineage import cached
from relaylens.plans.sizing import PYTHON_TASK_BYTES
from relaylens.streaming.copies import drop_nearby_duplicates
from relaylens.streaming.feeds import (
    MAX_OUT_OF_ORDER_MINUTES,
    StreamReplayer,
    schedule_by_time,
)
from relaylens.streaming.runs import LARGE_STATE_CONF, NO_DATA_BATCHES_CONF, StreamRun
from relaylens.streaming.tables import AppendOnlyTable

OUTAGE_TIMEOUT_MINUTES = 60

_MINUTE_SECONDS, _MINUTE_MS = 60, 60_000
_RUN_SCHEMA = "first BIGINT, last BIGINT, n_dead_minutes BIGINT, recovered BOOLEAN"
_RUN_COLUMNS = ["first", "last", "n_dead_minutes", "recovered"]
# Minutes that are not yet final or belong to an open outage, and the provisional outages in them.
_STATE_SCHEMA = f"minutes ARRAY<BIGINT>, answered ARRAY<BOOLEAN>, unsettled ARRAY<STRUCT<{_RUN_SCHEMA}>>"


def report_outages(
    reports: DataFrame, run: StreamRun, give_up_minutes: int = 5
) -> DataFrame:
    """Append each outage once the connection recovers or has no pings for ``give_up_minutes``.

    The feed must be out of order on ``shipped_at`` by less than ``MAX_OUT_OF_ORDER_MINUTES``.
    Reports shipped more than ``OUTAGE_TIMEOUT_MINUTES`` after their ping go to the ``late_reports``
    table. The result contains the stored outages plus provisional ones that further reports could
    still change, with ``settled`` set to false.

    Reports are reduced to minute granularity before the shuffle, so neither a connection's row
    count nor its state grows with its number of pings.
    """
    spark = reports.sparkSession
    is_late = col("shipped_at") > col("sent_at") + interval_seconds(
        OUTAGE_TIMEOUT_MINUTES * _MINUTE_SECONDS
    )
    shipped_by = (
        time_bucket_index("shipped_at", _MINUTE_SECONDS) + 1
    ) * _MINUTE_SECONDS
    ping_minutes = reports.where(~is_late).select(
        "conn_id",
        time_bucket_index("sent_at", _MINUTE_SECONDS).alias("minute"),
        finite_or_null("rtt_ms").isNotNull().alias("answered"),
        timestamp_seconds(shipped_by).alias("shipped_by"),
    )
    update_state = partial(_update_connection_state, give_up_minutes=give_up_minutes)
    outage_stream = _to_outage_intervals(
        drop_nearby_duplicates(
            ping_minutes, "conn_id", "minute", "answered", "shipped_by"
        )
        .withWatermark("shipped_by", f"{MAX_OUT_OF_ORDER_MINUTES + 1} minutes")
        .groupBy("conn_id")
        .applyInPandasWithState(
            update_state,
            f"conn_id BIGINT, {_RUN_SCHEMA}",
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    outages = AppendOnlyTable(spark, run.path("outages"), outage_stream.schema)
    late_reports = AppendOnlyTable(spark, run.path("late_reports"), reports.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # State is only committed when the batch is consumed, so force evaluation even if both
            # tables already contain it.
            batch_df.count()
            outages.append(batch_df.where("outage_start IS NOT NULL"), batch_id)
            late_reports.append(batch_df.where("outage_start IS NULL"), batch_id)

    run = run.preferring(LARGE_STATE_CONF | NO_DATA_BATCHES_CONF)
    run.for_each_batch(
        outage_stream.unionByName(reports.where(is_late), allowMissingColumns=True),
        write_batch,
    )
    settled = outages.read().withColumn("settled", lit(True))
    if (state := run.state(spark)) is None:
        return settled
    unsettled = state.select("key.conn_id", inline("value.groupState.unsettled"))
    return settled.union(
        _to_outage_intervals(unsettled).withColumn("settled", lit(False))
    )


def keepalive_outages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Emit an alert for each sequence of minutes in which a connection's pings went unanswered."""
    job_name = "keepalive_outages"
    replayer = StreamReplayer(
        spark, data_dir, out_dir, job_name, state_partitions, PYTHON_TASK_BYTES
    )
    return replayer.on_schedule(
        report_outages, ping_reports=schedule_by_time("shipped_at")
    )


def _to_outage_intervals(minute_ranges: DataFrame) -> DataFrame:
    return minute_ranges.select(
        "conn_id",
        time_bucket_start("first", _MINUTE_SECONDS).alias("outage_start"),
        time_bucket_start(col("last") + 1, _MINUTE_SECONDS).alias("outage_end"),
        "n_dead_minutes",
        "recovered",
    )


@portable
def _update_connection_state(
    key: tuple[int],
    batches: Iterator[pd.DataFrame],
    state: GroupState,
    give_up_minutes: int,
) -> Iterator[pd.DataFrame]:
    """Merge new minutes into the state, emit finalized outages, and set a timeout for the rest."""
    observations = [state.get[:2]] if state.exists else []
    if not state.hasTimedOut:
        observations += [
            (pdf["minute"].to_numpy(), pdf["answered"].to_numpy()) for pdf in batches
        ]
    reported_minutes, answered = map(np.concatenate, zip(*observations))
    minutes, minute_indices = np.unique(reported_minutes, return_inverse=True)
    is_dead = np.bincount(minute_indices, answered) == 0

    # Whether an outage continues past a dead minute is decided at the next minute with a ping, or
    # after ``give_up_minutes`` without one.
    deadlines = minutes + give_up_minutes
    pinged_again = np.append(minutes[1:] <= deadlines[:-1], False)
    decided_at = np.where(pinged_again, np.append(minutes[1:], 0), deadlines)
    outage_continues = is_dead & pinged_again & np.append(is_dead[1:], False)
    start_indices = np.flatnonzero(is_dead & ~np.append(False, outage_continues[:-1]))
    end_indices = np.flatnonzero(is_dead & ~outage_continues)
    outage_cols = [
        minutes[start_indices],
        minutes[end_indices],
        end_indices - start_indices + 1,
        pinged_again[end_indices],
    ]

    last_final_minute = (
        state.getCurrentWatermarkMs() // _MINUTE_MS - OUTAGE_TIMEOUT_MINUTES - 1
    )
    n_settled = np.count_nonzero(decided_at[end_indices] <= last_final_minute)
    retain_from = min(
        [np.count_nonzero(minutes <= last_final_minute), *start_indices[n_settled:][:1]]
    )
    if retain_from < len(minutes):
        unsettled = list(zip(*(column[n_settled:].tolist() for column in outage_cols)))
        state.update(
            (
                minutes[retain_from:].tolist(),
                (~is_dead[retain_from:]).tolist(),
                unsettled,
            )
        )
        next_decision_minute = (
            decided_at[end_indices[n_settled]] if unsettled else minutes[-1]
        )
        state.setTimeoutTimestamp(
            (int(next_decision_minute) + OUTAGE_TIMEOUT_MINUTES + 1) * _MINUTE_MS - 1
        )
    else:
        state.remove()
    if n_settled:
        yield pd.DataFrame({"conn_id": key[0], **dict(zip(_RUN_COLUMNS, outage_cols))})[
            :n_settled
        ]
