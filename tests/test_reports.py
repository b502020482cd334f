"""Example-based tests for billing, response times, lineage, the quality gate and retention."""

import math
from pathlib import Path

import pytest

from relaylens.jobs import billing, data_flows, latency, upkeep
from relaylens.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.tables import at

DAY = at().date()


def request(request_id, second=0, **fields):
    return {
        "request_id": request_id,
        "home_id": request_id,
        "requested_at": at(seconds=second),
    } | fields


def connection(conn_id, request_id, opened, closed=None, **fields):
    times = {
        "opened_at": at(seconds=opened),
        "closed_at": closed and at(seconds=closed),
    }
    return {
        "conn_id": conn_id,
        "request_id": request_id,
        "app_id": "a",
        **times,
    } | fields


def chunk(conn_id, direction, seq, second, data=b"x", **fields):
    key = {"conn_id": conn_id, "direction": direction, "seq": seq}
    return key | {"read_at": at(seconds=second), "chunk": data} | fields


def test_chargeback_splits_executor_time_across_connected_homes(spark, data_folder):
    data_dir = data_folder(
        spark_apps=[
            {
                "app_id": "a",
                "executors": 2,
                "started_at": at(),
                "ended_at": at(seconds=100),
            },
            {
                "app_id": "running",
                "executors": 1,
                "started_at": at(days=30, seconds=-7),
            },
            {"app_id": "empty", "executors": 0, "started_at": at()},
        ],
        session_requests=[
            request(1),
            request(2, stopped_at=at(seconds=60)),
            request(3),
        ],
        relay_connections=[
            connection(1, 1, -5, 30),
            connection(2, 1, 20, 40),
            connection(3, 2, 30),
            connection(4, 3, 90),
            connection(5, 3, 70, 65),
            connection(6, 3, 0, outcome="refused"),
            connection(7, 99, 0),
        ],
    )
    assert_same_rows(
        billing.executor_chargeback(spark, data_dir).collect(),
        [
            ("a", 1, 40_000_000, 70.0),
            ("a", 2, 30_000_000, 50.0),
            ("a", 3, 10_000_000, 20.0),
            ("a", None, 30_000_000, 60.0),
            ("running", None, 7_000_000, 7.0),
        ],
    )


def test_response_time_spans_last_up_chunk_to_first_down_chunk(spark, data_folder):
    events = [
        ("down", 0),
        ("up", 1),
        ("up", 2),
        ("down", 5),
        ("down", 6),
        ("down", 7),
        ("up", 7),
    ]
    chunks = [
        chunk(1, direction, seq, sec)
        for seq, (direction, sec) in enumerate([*events, ("up", 8)])
    ]
    chunks += [chunks[1], chunk(1, "down", 20, 9, b""), chunk(2, "up", 0, 0, b"abc")]
    data_dir = data_folder(relay_chunks=chunks, relay_connections=[connection(1, 1, 0)])
    assert_same_rows(
        latency.relay_response_times(spark, data_dir).collect(),
        [("a", DAY, 3, 1, 4, 3, 0, 3_000_000), (None, DAY, 1, 1, 3, 0, None, None)],
    )


def test_lineage_propagates_only_forward_in_time(spark, data_folder):
    def make_statement(second, tables_read, text, status="ok"):
        fields = {"tables_read": tables_read, "sql_text": text, "status": status}
        return {
            "statement_id": hash(text),
            "submitted_at": at(seconds=second),
            **fields,
        }

    statements = [
        make_statement(
            1, ["A", None], "select ';insert into x'; INSERT\ninto B values"
        ),
        make_statement(1, ["b"], "insert into same_instant"),
        make_statement(0, ["b"], "insert into c"),
        make_statement(2, ["b"], "create table c(n int)"),
        make_statement(9, ["a"], "insert into c; insert into a"),
        make_statement(3, ["c"], "insert into never", "failed"),
    ]
    assert_same_rows(
        data_flows.table_lineage_impact(
            spark, data_folder(sql_statements=statements)
        ).collect(),
        [
            ("a", "b", at(seconds=1), 1),
            ("a", "c", at(seconds=2), 1),
            ("b", "c", at(), 1),
            ("b", "same_instant", at(seconds=1), 1),
        ],
    )


def test_quality_gate_partitions_by_first_failed_check(
    spark, data_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(upkeep, "_COPIES_PER_TASK", 2)
    cases = {
        "ok": chunk(1, "up", 0, 9, app_id="a"),
        "orphan": chunk(7, "up", 1, 0),
        "bad_parent": chunk(2, "up", 2, -9),
        "too_early": chunk(1, "up", 3, -1, app_id="b"),
        "too_late": chunk(1, "up", 4, 10),
        "wrong_app": chunk(1, "up", 5, 0, app_id="A"),
    }
    data_dir = data_folder(
        session_requests=[request(1)],
        relay_connections=[connection(1, 1, 0, 9), connection(2, 1, -1)],
        relay_chunks=[*cases.values(), *[cases["orphan"]] * 5],
        relay_pings=[
            {"conn_id": 1, "sent_at": at(), "rtt_ms": ms}
            for ms in [math.nan] * 2 + [-0.0]
        ],
    )
    for _ in range(2):
        counts_df = upkeep.activity_quality_gate(spark, data_dir, str(tmp_path))
    assert_same_rows(
        counts_df.filter("table_name = 'relay_pings'").collect(),
        [("relay_pings", DAY, "ok", 2), ("relay_pings", DAY, "copy", 1)],
    )
    checked_df = spark.read.parquet(f"{tmp_path}/checked/relay_chunks").select(
        "seq", "verdict"
    )
    assert_same_rows(checked_df.collect(), [*enumerate(cases), *[(1, "copy")] * 5])
    valid_df = spark.read.parquet(f"{tmp_path}/checked/relay_pings/verdict=ok")
    assert valid_df.dtypes == read_table(spark, data_dir, "relay_pings").dtypes
    assert sorted(str(row.rtt_ms) for row in valid_df.collect()) == ["-0.0", "nan"]


def test_purge_retains_entire_session_with_one_row_at_cutoff(
    spark, data_folder, tmp_path
):
    data_dir = data_folder(
        session_requests=[request(1), request(2)],
        relay_connections=[
            connection(1, 1, 0),
            connection(2, 2, 0),
            connection(3, 99, 0),
        ],
        relay_chunks=[chunk(1, "up", 0, 59, shipped_at=at(days=9))] * 2,
        relay_pings=[{"conn_id": 2, "sent_at": at(minutes=1)}],
        payloads=[
            {"payload_id": n, "conn_id": key} for n, key in enumerate([1, 2, 3, None])
        ],
    )

    def run_purge(input_dir, output_name):
        return upkeep.session_retention_purge(
            spark, input_dir, f"{tmp_path}/{output_name}", "2025-03-01 00:01"
        )

    assert_same_rows(
        run_purge(data_dir, "first").collect(),
        [
            ("session_requests", DAY, 1, 1),
            ("relay_connections", DAY, 1, 1),
            ("relay_connections", None, 1, 0),
            ("relay_chunks", DAY, 0, 2),
            ("relay_pings", DAY, 1, 0),
            ("payloads", DAY, 1, 1),
            ("payloads", None, 2, 0),
        ],
    )
    retained_dir = Path(tmp_path, "first", "retained")
    assert run_purge(str(retained_dir), "second").filter("n_removed > 0").isEmpty()
    with pytest.raises(ValueError, match="its own input"):
        run_purge(retained_dir.as_uri(), "first")
