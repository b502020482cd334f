"""Example-based tests for the session diagnostic jobs. All tokens are fake."""

from relaylens.jobs import audits, diagnoses
from tests.compare import assert_same_rows
from tests.tables import at


def request(request_id, hour, **overrides):
    defaults = {
        "home_id": 1,
        "app_id": "a",
        "cluster_id": "c",
        "token": "t",
        "account_id": "own",
    }
    return (
        defaults
        | {"request_id": request_id, "requested_at": at(hours=hour)}
        | overrides
    )


def version(file_id, hour, text):
    return {"file_id": file_id, "home_id": 1, "saved_at": at(hours=hour), "text": text}


def test_reports_malformed_lines_with_line_numbers(spark, data_folder):
    text = "editor = x\r\n[a]\r\ntoken = t==\r [b]\n[c] \nk = v\n[d]"
    data_dir = data_folder(profile_files=[version(1, 0, text)])
    assert [
        row[2:] for row in diagnoses.credential_file_faults(spark, data_dir).collect()
    ] == [
        (1, "entry_before_section", True),
        (3, "several_equals_signs", True),
        (4, "hidden_header", False),
        (5, "misread_header", False),
        (7, "misread_header", False),
    ]


def test_explicit_token_status_is_unknown_then_current_then_retired(spark, data_folder):
    data_dir = data_folder(
        profile_files=[version(1, 1, "[p]\ntoken=t"), version(2, 3, "[p]\ntoken=u")],
        session_requests=[request(hour, hour) for hour in (0, 1, 3)],
    )
    statuses = diagnoses.typed_token_standing(spark, data_dir).drop("origin", "home_id")
    assert_same_rows(
        statuses.collect(),
        [(0, "unknown", None), (1, "current", None), (3, "retired", at(hours=3))],
    )


def test_target_audit_reports_first_mismatch(spark, data_folder):
    cases = {
        "unknown_app": request(0, 2, app_id="b"),
        "wrong_cluster": request(1, 2, cluster_id="d", account_id="other"),
        "wrong_account": request(2, 0, account_id="other"),
        "not_started": request(3, 0),
        "already_ended": request(4, 3),
        "ok": request(5, 1),
    }
    app = {
        "app_id": "a",
        "cluster_id": "c",
        "started_at": at(hours=1),
        "ended_at": at(hours=3),
    }
    data_dir = data_folder(
        compute_clusters=[{"cluster_id": "c", "account_id": "own"}],
        spark_apps=[app],
        session_requests=list(cases.values()),
    )
    results = sorted(diagnoses.gateway_target_audit(spark, data_dir).collect())
    assert [row.verdict for row in results] == list(cases)


def test_port_stays_bound_until_session_stops(spark, data_folder):
    requests = [
        request(1, 0, port=15002, stopped_at=at(hours=3)),
        request(2, 1, use_java=True, app_id="b"),
        request(3, 1, port=15002, home_id=2),
        request(4, 2),
        request(5, 3, port=15002),
    ]
    conflicts = diagnoses.listener_conflicts(
        spark, data_folder(session_requests=requests)
    )
    assert conflicts.collect() == [
        ("session", 2, 1, "15002", "session", 1, 7_200_000_000, False)
    ]


def test_reused_peer_address_yields_separate_connections(spark, data_folder):
    events = ["connected to u on a:1", "closed", "exception: refused", "closed"]
    lines = [
        f"2025-03-01T00:00:0{n}.000 DEBUG ('h', 5) {event}"
        for n, event in enumerate(events)
    ]
    logs = [
        {"line_id": n, "home_id": 1, "log_line": line}
        for n, line in enumerate(lines * 2)
    ]
    spans = audits.logged_connection_spans(spark, data_folder(relay_logs=logs))
    assert_same_rows(
        spans.select("open_us", "n_exceptions").collect(), [(1_000_000, 0), (None, 1)]
    )


def test_missing_close_event_does_not_merge_connections(spark, data_folder):
    events = [
        "connected to u on a:1",
        "exception: reset",
        "connected to u on a:1",
        "closed",
    ]
    lines = [
        f"2025-03-0{n}T00:00:00.000 DEBUG ('h', 5) {e}" for n, e in enumerate(events, 1)
    ]
    logs = [
        {"line_id": n, "home_id": 1, "log_line": line} for n, line in enumerate(lines)
    ]
    spans = audits.logged_connection_spans(spark, data_folder(relay_logs=logs))
    assert_same_rows(
        spans.select("connected_at", "closed_at", "n_exceptions").collect(),
        [(at(), None, 1), (at(days=2), at(days=3), 0)],
    )


def test_port_conflicts_only_on_same_or_wildcard_bind_address(spark, data_folder):
    addresses = ["127.0.0.1", "10.0.0.5", "127.0.0.1", "", "192.0.2.1"]
    requests = [
        request(n, n, port=80, bind_address=address, stopped_at=at(hours=10 + n))
        for n, address in enumerate(addresses)
    ]
    conflicts = diagnoses.listener_conflicts(
        spark, data_folder(session_requests=requests)
    )
    assert_same_rows(
        conflicts.select("start_id", "holder_id").collect(), [(2, 0), (3, 2), (4, 3)]
    )


def test_listener_without_stop_time_stays_bound_only_if_it_served_connections(
    spark, data_folder
):
    def make_launch(launch_id, hour, port, url="wss://h"):
        options = {"url": url, "port": port}
        return {
            "launch_id": launch_id,
            "home_id": 1,
            "launched_at": at(hours=hour),
            **options,
        }

    data_dir = data_folder(
        session_requests=[
            request(n, n, port=port) for n, port in enumerate([1, 2, 2, 3, 4])
        ],
        relay_connections=[{"request_id": 0}, {"request_id": 1, "outcome": "refused"}],
        relay_launches=[
            make_launch(7, 900, "1"),
            make_launch(8, 0, "3"),
            make_launch(9, 0, "4", url=None),
        ],
        launch_stops=[
            {"launch_id": launch_id, "stopped_at": at(hours=5)} for launch_id in (8, 9)
        ],
    )
    conflicts = diagnoses.listener_conflicts(spark, data_dir).drop(
        "home_id", "endpoint", "same_app"
    )
    assert_same_rows(
        conflicts.collect(),
        [("launch", 7, "session", 0, None), ("session", 3, "launch", 8, 7_200_000_000)],
    )
