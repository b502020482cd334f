"""Edge-case inputs (nulls, ties and boundary values) and hand-computed results for each query.

Tables are written as a header and one tuple per row. A number in a timestamp column is an offset in
seconds from the start of Saturday, 2025-03-01. The tokens are dummy test values.
"""

import datetime
import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from math import inf, nan

from relaylens.jobs import audits, credentials, payloads, sessions, usage
from relaylens.queries import (
    aggregates,
    joins,
    nested,
    ordering,
    rows,
    scalars,
    sets,
    sql_text,
    user_rules,
    windows,
)
from tests.tables import at

HOUR, DAY, SECOND_US = 3_600, 86_400, 1_000_000
FIRST_DAY = at().date()


@dataclass(frozen=True)
class Example:
    job: Callable
    expected: list[tuple]
    tables: dict[str, list[dict]]


def example(job, *expected, **tables):
    return Example(job, list(expected), tables)


def second(offset):
    return at(seconds=offset)


def table(header, *values, **common):
    def convert_value(name, value):
        return second(value) if name.endswith("_at") and value is not None else value

    records = (common | dict(zip(header.split(), row, strict=True)) for row in values)
    return [
        {name: convert_value(name, value) for name, value in row.items()}
        for row in records
    ]


def chunks(header, *values, **common):
    """Build chunk rows, each included twice and numbered in order unless the header has ``seq``."""
    defaults = {"conn_id": 1, "direction": "up", "read_at": 0, "size": 1}
    numbered_rows = enumerate(table(header, *values, **defaults | common))
    return [
        {"seq": seq, "chunk": bytes(row["size"])} | row for seq, row in numbered_rows
    ] * 2


def statements(header, *values, copies=2, **common):
    """Build statement rows with sequential IDs starting at 0, each included ``copies`` times."""
    defaults = {"request_id": 1, "app_id": "a", "submitted_at": 0}
    return (
        make_numbered_rows("statement_id", header, *values, **defaults | common)
        * copies
    )


def make_numbered_rows(key, header, *values, **common):
    return [
        {key: row_id} | row
        for row_id, row in enumerate(table(header, *values, **common))
    ]


def make_requests(header, *values, **common):
    return make_numbered_rows(
        "request_id", header, *values, **{"home_id": 1, "requested_at": 0} | common
    )


def connections(header, *values, **common):
    defaults = {"request_id": 0, "app_id": "a", "opened_at": 0}
    return make_numbered_rows("conn_id", header, *values, **defaults | common)


def md5(data):
    return hashlib.md5(data).hexdigest()


SESSION_EXAMPLES = [
    example(
        credentials.credential_entries,
        *[(0, None, "k", ""), (0, "a", "k", "3=4"), (0, "b]", "", "x")],
        profile_files=make_numbered_rows(
            "file_id",
            "text",
            ["k=\r[a]\nold=1\n[b]] \r\n = x\n[a\nk=2\nk\x1c= 3=4"],
            [None],
        ),
    ),
    example(
        payloads.reassembled_payloads,
        *[
            (1, "up", 2, 2, md5(b"ac"), True, False),
            (1, "down", 0, 0, md5(b""), True, True),
        ],
        relay_chunks=chunks(
            "seq chunk", (200, b"c"), (0, b"a"), (201, b""), (999, b"z")
        )
        + chunks("size", [0], direction="down"),
    ),
    example(
        payloads.chunk_gap_ranges,
        *[(1, "up", 0, 1, 2), (1, "up", 4, 4, 1)],
        relay_chunks=chunks("seq size", (2, 1), (3, 1), (5, 0), (9, 1)),
    ),
    example(
        audits.relay_close_audit,
        *[(0, None, None, 0, 0, 0, 0), (1, "up", second(5), 2, 3, 1, 7)],
        relay_connections=connections("outcome", [None], [None]),
        relay_chunks=chunks(
            "direction read_at size",
            *[("up", 0, 2), ("down", 5, 3), ("down", 5, 0)],
            *[("up", 5, 0), ("up", 6, 7), ("up", 7, 0)],
        ),
    ),
    example(
        audits.keepalive_audit,
        *[
            (0, 2, 1, 3 * SECOND_US, False),
            (1, 0, 0, 3_000_001, True),
            (2, 0, 0, None, False),
        ],
        session_requests=make_requests("ping_interval", [2.0], [nan]),
        relay_connections=connections(
            "request_id closed_at outcome",
            *[
                (0, 7, None),
                (0, 3.000001, None),
                (0, None, None),
                (0, 9, "refused"),
                (1, 9, None),
            ],
        ),
        relay_pings=table("sent_at rtt_ms", (3, None), (3, 1.0), (5, nan), conn_id=0),
    ),
    example(
        audits.exposed_relay_audit,
        (0, 1, 2, 1, second(1), 4),
        session_requests=make_requests(
            "port bind_address", (80, ""), (-1, None), (80, "127.0.0.1")
        ),
        relay_connections=connections(
            "request_id opened_at peer",
            *[
                (key, time, {"host": "h"})
                for key, time in [(0, 2), (0, 1), (1, 0), (2, 0)]
            ],
            *[(0, 0, {"host": host}) for host in ("::1", "127.0.0.9", None)],
        ),
        relay_chunks=chunks("direction size", ("down", 4), ("up", 9)),
    ),
    example(
        credentials.shared_token_groups,
        *[(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)],
        profile_files=make_numbered_rows(
            "file_id",
            "home_id text",
            *[(3, "token=x"), (2, "[p]\ntoken=x"), (2, "token=y"), (1, "token=y")],
            *[(4, "token="), (5, "token=x\ntoken=")],
        ),
    ),
    example(
        sessions.retry_chain_roots,
        *[(0, 0, 0, 0), (1, 0, 1, SECOND_US), (2, 0, 2, -SECOND_US)],
        *[(3, None, None, None), (4, None, None, None)],
        session_requests=make_requests(
            "retry_of requested_at", (77, 1), (0, 2), (1, 0), (3, 0), (3, 0)
        ),
    ),
    example(
        sessions.session_funnel,
        (FIRST_DAY, 5, 4, 3, 2, 1),
        session_requests=make_requests("stopped_at", [9], [9], [9], [None], [9]),
        relay_connections=connections(
            "request_id outcome",
            (0, "refused"),
            *((key, None) for key in range(1, 5)),
            opened_at=5,
        ),
        sql_statements=statements(
            "request_id submitted_at status",
            *[
                (0, 6, "ok"),
                (1, 4, "ok"),
                (2, 4, "ok"),
                (2, 5, "OK"),
                (3, 5, "ok"),
                (4, DAY, "ok"),
            ],
        ),
    ),
    example(
        usage.peak_open_connections,
        ("a", 4, 2, second(6)),
        relay_connections=connections(
            "opened_at closed_at", (0, 5), (5, None), (5, 5), (6, 7), (7, 8)
        ),
    ),
    example(
        usage.account_usage_report,
        *[("own", FIRST_DAY, 2, 1, 2, 5, 0), (None, FIRST_DAY, 0, 0, 0, 0, 7)],
        compute_clusters=table("cluster_id account_id", ("c", "own")),
        spark_apps=table("app_id cluster_id", ("a", "c"), ("b", "retired")),
        relay_connections=connections("outcome", ["dropped"], [None]),
        sql_statements=statements("duration_ms", [5], [-9]),
        relay_chunks=chunks("app_id size", ("b", 3), (None, 4)),
    ),
]

JOIN_EXAMPLES = [
    example(
        joins.connections_with_requests,
        (0, 0, 1, None, -SECOND_US),
        session_requests=make_requests("requested_at", [1], [1]),
        relay_connections=connections("request_id", [0], [7]),
    ),
    example(
        joins.requests_against_applications,
        *[(0, "a", "both", "x", "c"), (1, "A", "request_only", "x", None)],
        *[(2, None, "request_only", "x", None), (None, "b", "app_only", None, "c")],
        session_requests=make_requests("app_id", ["a"], ["A"], [None], cluster_id="x"),
        spark_apps=table("app_id", ["a"], ["b"], cluster_id="c"),
    ),
    example(
        joins.applications_with_full_reads,
        ("a", "c"),
        spark_apps=table("app_id", ["a"], ["b"], cluster_id="c"),
        relay_chunks=chunks(
            "app_id size", ("a", 65_536), ("b", 65_535), (None, 65_536)
        ),
    ),
    example(
        joins.silent_connections,
        (0, 0, second(0), None),
        relay_connections=connections("outcome", [None], [None]),
        relay_chunks=chunks("conn_id size", (1, 0), (9, 1)),
    ),
    example(
        joins.application_region_fit,
        *[("a", "n", 8, True), ("a", "N", None, None)],
        *[("b", "n", 8, False), ("b", "N", None, None)],
        spark_apps=table("app_id executors", ("a", 8), ("b", 9)),
        compute_clusters=table(
            "cloud_region max_executors", ("n", 8), ("n", 2), ("N", None), (None, 9)
        ),
    ),
    example(
        joins.launches_matching_requests,
        *[(0, 2, second(1)), (1, 1, second(0)), (2, 0, None)],
        relay_launches=make_numbered_rows(
            "launch_id", "home_id token", (1, None), (1, ""), (2, None)
        ),
        session_requests=make_requests(
            "token requested_at", (None, 2), (None, 1), ("", 0)
        ),
    ),
    example(
        joins.traffic_by_size_band,
        *[("end", "up", 1, 0), ("small", "up", 2, 128), ("medium", "up", 2, 4_223)],
        *[
            ("large", "up", 2, 69_631),
            ("full", "up", 1, 65_536),
            ("oversize", "up", 1, 65_537),
        ],
        relay_chunks=chunks(
            "size", *zip([0, 1, 127, 128, 4_095, 4_096, 65_535, 65_536, 65_537])
        ),
    ),
    example(
        joins.statements_before_drops,
        *[(0, 0, 60 * SECOND_US, True), (0, 1, 0, False)],
        relay_connections=connections(
            "closed_at outcome", (90, "dropped"), (90, None), (None, "dropped")
        ),
        sql_statements=statements(
            "request_id submitted_at", (0, 30), (1, 90), (0, 29.999999), (0, 90.000001)
        ),
    ),
    example(
        joins.latest_connection_per_statement,
        *[(0, None, None, None), (1, 1, 0, None), (2, 1, SECOND_US, None)],
        relay_connections=connections(
            "opened_at outcome", (5, "closed"), (5, None), (7, "closed")
        ),
        sql_statements=statements("submitted_at", [4], [5], [6]),
    ),
]

AGGREGATE_EXAMPLES = [
    example(
        aggregates.hourly_outcome_calendar,
        *[
            (second(hour * HOUR), outcome, int((hour, outcome) == (0, "closed")))
            for hour in range(3)
            for outcome in ("closed", "dropped", "refused")
        ],
        relay_connections=connections(
            "opened_at outcome", (HOUR - 1, "closed"), (2 * HOUR, None)
        ),
    ),
    example(
        aggregates.traffic_by_application,
        (None, "up", 10, 1, 45, 4.5, 9, second(0)),
        relay_chunks=chunks(
            "app_id size", *((None, n) for n in range(10)), *[("a", 1)] * 9
        ),
    ),
    example(
        aggregates.daily_active_counts,
        *[(FIRST_DAY, 2, 1, 2, 3), (second(DAY).date(), 0, 1, 1, 0)],
        relay_chunks=chunks(
            "app_id direction read_at size",
            *[("a", "up", 0, 3), ("A", "down", 9, 3), (None, "up", DAY, 0)],
        ),
    ),
    example(
        aggregates.application_rollup,
        *[(0, "own", "c", 2, 3), (0, None, "gone", 1, None), (1, "own", None, 2, 3)],
        *[(1, None, None, 1, None), (2, None, None, 3, 3)],
        compute_clusters=table("cluster_id account_id", ("c", "own")),
        spark_apps=table(
            "app_id cluster_id executors",
            ("a", "c", 3),
            ("b", "c", None),
            ("d", "gone", None),
        ),
    ),
    example(
        aggregates.statement_cube,
        *[(0, "", None, 1, -2), (0, None, None, 1, None), (1, "", None, 1, -2)],
        *[(1, None, None, 1, None), (2, None, None, 2, -2), (3, None, None, 2, -2)],
        sql_statements=statements("kind duration_ms", ("", -2), (None, None)),
    ),
    example(
        aggregates.request_breakdowns,
        *[("scheme", "ws", None, None, 1, 1), ("scheme", None, None, None, 1, 1)],
        *[("endpoint", None, None, 80, 2, 1), ("all", None, None, None, 2, 1)],
        session_requests=make_requests("scheme", ["ws"], [None], port=80),
    ),
    example(
        aggregates.statuses_by_application,
        ("a", 1, 0, 1, 2),
        sql_statements=statements("status", ["ok"], ["OK"], [None], ["cancelled"]),
    ),
    example(
        aggregates.duration_statistics,
        (None, 3, 1.0, 1.0, 2.0, 1.0, 0.5, 0.0, -1.5),
        ("one", 1, *[None] * 7),
        ("flat", 2, 0.0, 0.0, 0.0, None, 0.0, None, None),
        sql_statements=statements(
            "kind input_bytes duration_ms",
            *[
                (None, 2, 1),
                (None, 4, 2),
                (None, 6, 3),
                ("one", 1, 1),
                ("one", None, 5),
            ],
            *[("flat", 1, 7), ("flat", 2, 7)],
        ),
    ),
    example(
        aggregates.chunk_size_quantiles,
        *[(None, 3, 10.0, 10.0, 60.0, 108.0), ("a", 1, 7.0, 7.0, 7.0, 7.0)],
        relay_chunks=chunks(
            "app_id size", (None, 10), (None, 10), (None, 110), (None, 0), ("a", 7)
        ),
    ),
    example(
        aggregates.session_kinds_and_statuses,
        *[(1, "b,,a,b", "Z,a"), (2, "", "")],
        sql_statements=statements(
            "request_id submitted_at kind status",
            *[(1, 1, "", "a"), (1, 1, "a", "Z"), (1, 0, "b", "a"), (1, 2, "b", None)],
            (2, 0, None, None),
        ),
    ),
    example(
        aggregates.application_extremes,
        *[("a", None, "failed", 0, 5), ("b", "ok", "ok", None, None)],
        sql_statements=statements(
            "app_id status duration_ms",
            ("a", None, 5),
            ("a", "failed", 5),
            ("b", "ok", None),
        ),
    ),
    example(
        aggregates.statement_shapes,
        *[("in (?)", 2, 2, 1, 12, 9), ("", 1, 1, 0, None, None)],
        sql_statements=statements(
            "sql_text app_id status duration_ms",
            *[("IN\n (1.5, 'x')", "a", "failed", 3), (" in (007)", "b", None, 9)],
            *[("\t", "a", None, None), (None, "a", None, 1)],
        ),
    ),
]

_TWO_PERIOD_REQUESTS = make_requests(
    "cluster_id requested_at",
    *[(None, 0)] * 3 + [(None, 9 * DAY)] * 2,
    *[("c", 9 * DAY - 1e-6), ("C", 9 * DAY)],
)

WINDOW_AND_SET_EXAMPLES = [
    example(
        windows.statement_ranks,
        *[(1, "a", 1, 1, 1, 1, 0.0, 2 / 3), (2, "a", 2, 2, 1, 1, 0.0, 2 / 3)],
        *[(0, "a", 3, 3, 3, 2, 1.0, 1.0), (4, "b", 1, 1, 1, 1, 0.0, 1.0)],
        sql_statements=statements(
            "app_id duration_ms", ("a", 1), ("a", 5), ("a", 5), ("a", None), ("b", 0)
        ),
    ),
    example(
        windows.statement_neighbours,
        *[(0, 1, None, 1, None, 0, 1, "ok"), (1, 1, 0, None, 0, 0, 1, "ok")],
        (2, 2, None, None, None, 2, None, None),
        sql_statements=statements("request_id status", (1, "ok"), (1, None), (2, None)),
    ),
    example(
        windows.running_traffic,
        *[(1, "up", seq, None, 30, 30 / (seq + 1)) for seq in range(10)],
        (1, "up", 10, None, 35, 0.5),
        relay_chunks=chunks("size", [30], *[[0]] * 9, [5]),
    ),
    example(
        windows.trailing_hour_traffic,
        *[(1, "up", 0, None, 1, 1), (1, "up", 1, None, 3, 7), (1, "up", 2, None, 3, 7)],
        (1, "up", 3, None, 3, 14),
        relay_chunks=chunks(
            "read_at size", (0, 1), (HOUR, 2), (HOUR, 4), (HOUR + 1e-6, 8)
        ),
    ),
    example(
        ordering.statements_in_full_order,
        *[
            (4, 1, "Z", 1),
            (3, 2, "a", None),
            (1, 3, "a", 5),
            (2, 4, "a", 5),
            (0, 5, None, 9),
        ],
        sql_statements=statements(
            "status duration_ms", (None, 9), ("a", 5), ("a", 5), ("a", None), ("Z", 1)
        ),
    ),
    example(
        sets.tokens_given_by_homes,
        *[(1, None, 3), (1, "", 1)],
        session_requests=make_requests("token", [None], [None]),
        relay_launches=table("token", [None], [""], home_id=1),
    ),
    example(
        sets.all_relay_starts,
        ("session", 0, 1, second(0), "", "a", None),
        ("launch", 0, 2, second(1), None, None, "u"),
        session_requests=make_requests("bind_address app_id", ("", "a")),
        relay_launches=table("launch_id home_id launched_at url", (0, 2, 1, "u")),
    ),
    example(
        sets.clusters_used_in_both_periods,
        (1, None, 2),
        session_requests=_TWO_PERIOD_REQUESTS,
    ),
    example(
        sets.clusters_used_less,
        *[(1, None, 1, False), (1, "c", 1, True)],
        session_requests=_TWO_PERIOD_REQUESTS,
    ),
]

FUNCTION_EXAMPLES = [
    example(
        scalars.statement_literals,
        *[
            (0, "", 2, "01,2", "a# '' # ٣"),
            (1, None, 0, "", "it's"),
            (2, None, None, None, None),
        ],
        sql_statements=statements(
            "sql_text", ["a01 '' 2 ٣"], ["it's"], [None], copies=1
        ),
    ),
    example(
        scalars.request_calendar_fields,
        (
            0,
            datetime.date(2025, 3, 9),
            7,
            datetime.date(2025, 3, 3),
            datetime.date(2025, 4, 9),
        )
        + (at(days=9, hours=19), "2025-03-09 03:00:00", -8),
        (
            1,
            datetime.date(2025, 3, 31),
            1,
            datetime.date(2025, 3, 31),
            datetime.date(2025, 4, 30),
        )
        + (at(days=31, hours=12), "2025-03-30 20:00:00", None),
        session_requests=make_requests(
            "requested_at stopped_at", (8 * DAY + 7 * HOUR, 0), (30 * DAY, None)
        ),
    ),
    example(
        scalars.payload_digests,
        (0, md5(b""), hashlib.sha256(b"").hexdigest(), "", 0),
        (1, md5(b"\xff"), hashlib.sha256(b"\xff").hexdigest(), "/w==", None),
        (2, None, None, None, None),
        payloads=make_numbered_rows("payload_id", "payload", [b""], [b"\xff"], [None]),
    ),
    example(
        nested.tables_read_summary,
        *[(0, 4, None, "B", "B,core.brell_log,B", "B,core.brell_log", 1)],
        *[(1, 0, None, None, "", "", 0), (2, *[None] * 6)],
        sql_statements=statements(
            "tables_read", [[None, "B", "core.brell_log", "B"]], [[]], [None], copies=1
        ),
    ),
    example(
        nested.stage_time_summary,
        *[
            (0, 7.001, 2, True, -1),
            (1, 0.0, 0, False, None),
            (2, None, None, None, None),
        ],
        sql_statements=statements(
            "stage_ms", [[1_001, 1_000, None, 5_000]], [[]], [None], copies=1
        ),
    ),
    example(
        nested.table_accesses,
        *[(0, 0, "a", "t"), (0, 1, "a", None), (0, 2, "a", "t"), (1, None, "a", None)],
        sql_statements=statements("tables_read", [["t", None, "t"]], [[]]),
    ),
    example(
        user_rules.chunk_wire_sizes,
        *[(1, "up", 0, 0), (1, "up", 1, 131), (1, "UP", 2, 130), (1, "down", 3, 65_546)]
        * 2,
        relay_chunks=chunks(
            "direction size", ("up", 0), ("up", 125), ("UP", 126), ("down", 65_536)
        ),
    ),
    example(
        user_rules.connection_silences,
        *[
            (1, 2, 2, 10 * SECOND_US, 6 * SECOND_US),
            (2, 0, 1, None, None),
            (3, 1, 1, None, None),
        ],
        relay_chunks=chunks("conn_id read_at", (1, 0), (1, 10), (3, 0)),
        relay_pings=table("conn_id sent_at", (1, 4), (1, 10), (2, 0), (2, 0), (3, 0)),
    ),
    example(
        user_rules.payload_entropy,
        *[(0, 3, 1, 0.0), (1, 4, 3, 1.5)],
        payloads=make_numbered_rows(
            "payload_id", "payload", [b"aaa"], [b"a\0\xffa"], [b""], [None]
        ),
    ),
]
