"""Small random edge-case tables that satisfy only the guaranteed constraints of the real ones.

Keys are skewed, timestamps tie and span a daylight-saving change, foreign keys dangle and form
cycles, and rows are duplicated. All tokens, accounts, hosts and malformed texts are synthetic.
"""

import datetime
import random

from tests.tables import at

NAN, INF = float("nan"), float("inf")
MICROSECOND = datetime.timedelta(microseconds=1)

APPS = ["hot"] * 5 + ["a", "A", "a ", "", "b", "ü", "unlisted"]
CLUSTERS = ["c1", "c1", "c2", "c3", "C1", "retired"]
OUTCOMES = [None, "closed", "dropped", "dropped", "refused", "Closed"]
PROFILES = ["default", "default", "prod", "Prod", "", "a]", " x"]
TOKENS = ["t1", "t1", "T1", "", " t1", "123456789", "12345678", "🙂" * 9, "x=="]
FILE_LINES = [
    *(f"[{name}]" for name in PROFILES),
    *[
        "[default",
        "[prod] \u2003",
        " [indented]",
        "[a=b]",
        "\ufeff[default]",
        "[",
        "[]]",
    ],
    *[
        "token = t1",
        "token=t1",
        "token=",
        "Token = t9",
        "\x1ctoken\xa0=\x85t2\u3000",
        "token=x==",
    ],
    *[
        "account = a1",
        "account=a2\u2028z",
        "=",
        "# note = 1",
        "note",
        "",
        "k\ufeff = \u200bv",
    ],
]
SQL_FRAGMENTS = [
    *[
        "select",
        "SELECT",
        "insert",
        " ",
        "  ",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "'",
        "''",
        "d'",
        '"',
        ";",
    ],
    *[
        "\\",
        ",",
        ".",
        "?",
        "12",
        "007",
        "٣",
        "É",
        "🙂",
        "core.ab_log",
        "core._log",
        "%",
        "\u2028",
    ],
]
OPTION_VALUES = [
    *[
        "7",
        "+7",
        "-0",
        " 12\t",
        "\x0012",
        "1.",
        ".5",
        ".",
        "1e3",
        "1E-2",
        "-3.005",
        "0.125",
        "٣",
    ],
    *[
        "9223372036854775807",
        "9223372036854775808",
        "9999999999.994",
        "9999999999.995",
        "1,200",
    ],
    *[
        "NaN",
        "1d",
        "TRUE",
        "No",
        "y",
        "on",
        "2025-3-4",
        "2025-02-30",
        "2025",
        "2025-03-04 x",
        "",
    ],
    *["12\xa0", "7\x7f", None],
]
URLS = [
    *[
        "wss://h",
        "WS://H.example:8443/a%20b?accountId=a+b%2B&accountId=2#f?x#y",
        "wss://h?",
        "h/x",
    ],
    *[
        "wss://h#",
        "wss://h:123456",
        "wss://h/%zz",
        "wss://h/?x=1&accountId=",
        "wss://h\n",
    ],
    *[
        "wss://h?AccountId=1&xaccountId=2#accountId=3",
        "wſs://h",
        "https://h/ü",
        " ws://h",
        "",
        None,
    ],
]
LOG_FRAGMENTS = [
    [
        *["2025-03-09T02:30:00.250"] * 6,
        *[
            "2025-02-30T01:00:00.000",
            "2025-03-01T24:00:00.000",
            "2025-03-01T01:00:60.000",
            "2025",
        ],
    ],
    ["DEBUG", "DEBUG", "ERROR", "ERROR", "debug"],
    ["", "", "('::1', 5)", "()", "(a) b)", "(a\nb)"],
    [
        *[
            "closed",
            "closed\n",
            "closed\r",
            "closed ",
            "exception:",
            "exception: a\u2028$1\\",
        ],
        *["exception: a\nb", "connected to u on ::1:80", "connected to u on :-1"],
        *["connected to  on a:1", "connected to u on a:1234567890"],
    ],
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        tables = {
            "compute_clusters": [
                self.cluster(cluster_id)
                for cluster_id in ("c1", "c2", "c3", "C1", "idle")
            ],
            "spark_apps": [
                self.app(app_id) for app_id in [*APPS[4:-1], *map(str, range(40))]
            ],
            "profile_files": [self.file(i) for i in range(120)],
            "session_requests": [self.request(i) for i in range(200)],
            "relay_launches": [self.launch(i) for i in range(90)],
            "relay_connections": [self.connection(i) for i in range(200)],
            "relay_chunks": self.with_copies(self.chunks()),
            "relay_pings": self.with_copies([self.ping() for _ in range(500)]),
            "relay_logs": [self.log(i) for i in range(200)],
            "payloads": self.payloads(),
            "sql_statements": self.with_copies([self.statement(i) for i in range(400)]),
            **self.sales(),
        }
        for customer, balance in zip(
            tables["customer"], [9.0, 1.005, NAN, 7.0, None, -3.0]
        ):
            customer["c_acctbal"] = balance
        tables["customer"] += [self.customer(i) for i in range(10, 40)]
        tables["orders"] += [self.old_order(i) for i in range(20, 60)]
        tables["sql_statements"] += self.with_copies(
            [self.write(i) for i in range(400, 460)]
        )
        return tables | {
            "launch_stops": [
                {"launch_id": i, "stopped_at": self.time()} for i in range(9, 99)
            ],
            "ping_reports": [
                self.report(*indexed_ping)
                for indexed_ping in enumerate(tables["relay_pings"])
            ],
        }

    def pick(self, *values):
        return self.choice(values)

    def skewed(self, count: int) -> int:
        """Return a random ID below ``count``, with 0 as a hot key in over a third of draws."""
        return 0 if self.random() < 0.4 else self.randrange(count)

    def time(self) -> datetime.datetime:
        base_time = at(
            days=self.pick(-29, 2, 8, 8, 8, 9, 10.5, 16, 19),
            hours=self.pick(0, 1, 2, 2, 7),
        )
        minutes = datetime.timedelta(minutes=self.pick(0, 0, 1, 30))
        return base_time + minutes + self.pick(0, 0, 1, -1) * MICROSECOND

    def later(self, timestamp: datetime.datetime) -> datetime.datetime:
        return timestamp + datetime.timedelta(
            seconds=self.pick(0, 1, 60, 3_600, 3_601, 200_000, -60)
        )

    def some(self, values: list, max_count: int) -> list:
        return self.choices(values, k=self.randint(0, max_count))

    def maybe(self, value):
        return None if self.random() < 0.15 else value

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 10) + [rows[0]] * 30
        return self.sample(rows, len(rows))

    def cluster(self, cluster_id: str) -> dict:
        return {
            "cluster_id": cluster_id,
            "account_id": self.pick("a1", "a2"),
            "cloud_region": self.pick("north", "North", "", None),
            "max_executors": self.pick(None, 8, 16),
        }

    def app(self, app_id: str) -> dict:
        return {
            "app_id": app_id,
            "cluster_id": self.choice(CLUSTERS),
            "app_name": self.maybe("".join(self.some(SQL_FRAGMENTS, 4))),
            "spark_version": self.pick("3.5", "4.1", None),
            "executors": (
                8 if app_id == "hot" else self.pick(None, -1, 0, 8, 8, 16, 2**31 - 1)
            ),
            "started_at": self.time(),
            "ended_at": self.maybe(self.time()),
        }

    def file(self, file_id: int) -> dict:
        lines = [
            *self.some(FILE_LINES, 9),
            *self.some([f"token = own{file_id // 2}"], 1),
        ]
        text = "".join(line + self.pick("\n", "\n", "\r\n", "\r") for line in lines)
        default_profile = "[default]\ntoken = t1\naccount = a1"
        return {
            "file_id": file_id,
            "home_id": self.skewed(60),
            "saved_at": self.time(),
            "text": self.maybe(
                self.pick(text, text.rstrip("\r\n"), text + default_profile)
            ),
        }

    def request(self, request_id: int) -> dict:
        options = [
            self.maybe(
                {"conf_name": self.pick("a", "A", "b", "", None), "conf_value": value}
            )
            for value in self.some(OPTION_VALUES, 5)
        ]
        request = {
            "request_id": request_id,
            "home_id": self.skewed(8),
            "file_id": self.maybe(self.skewed(130)),
            "retry_of": self.pick(
                None, request_id - 1, request_id - 1, request_id + 1, self.skewed(220)
            ),
            "requested_at": self.time(),
            "stopped_at": self.maybe(self.time()),
            "app_id": self.maybe(self.choice(APPS)),
            "cluster_id": self.maybe(self.choice(CLUSTERS)),
            "token": self.pick(None, self.choice(TOKENS)),
            "account_id": self.pick(None, "", "a %s&"),
            "profile": self.maybe(self.choice(PROFILES)),
            "scheme": self.pick(None, "ws", "WSS", ""),
            "host": self.pick(None, "h", "H"),
            "port": self.pick(None, -1, 0, 15002, 15002, 70000),
            "bind_address": self.pick(
                None, None, "", "0.0.0.0", "127.0.0.1", "/run/s", " /s"
            ),
            "ping_interval": self.pick(None, -1.0, 0.0, 40.0, 2_400.0, 1e6, NAN, INF),
            "use_java": self.pick(None, False, False, True),
            "configs": self.maybe(options),
        }
        hot_key_overrides = {
            "retry_of": None,
            "ping_interval": 40.0,
            "use_java": None,
            "port": 1,
            "bind_address": "",
        }
        return request | hot_key_overrides if request_id == 0 else request

    def launch(self, launch_id: int) -> dict:
        return {
            "launch_id": launch_id,
            "home_id": self.skewed(10),
            "launched_at": self.time(),
            "url": URLS[launch_id % len(URLS)],
            "token": self.pick(None, self.choice(TOKENS)),
            "port": self.pick(None, "", "80", "http"),
            "listen_address": self.pick(None, "", "0.0.0.0", "/s", " /s", "::"),
        }

    def connection(self, conn_id: int) -> dict:
        opened_at = self.time()
        host = self.pick(None, "", "::1", "127.0.0.1", "127", "192.0.2.1")
        return {
            "conn_id": conn_id,
            "request_id": self.skewed(30) if conn_id else 0,
            "app_id": self.choice(APPS),
            "peer": self.maybe({"host": host, "port": self.pick(None, 5)}),
            "opened_at": opened_at,
            "closed_at": self.maybe(self.later(opened_at)),
            "outcome": self.choice(OUTCOMES) if conn_id else None,
        }

    def chunks(self) -> list[dict]:
        streams = {(0, "up"): range(300), (0, "down"): [*range(40), *range(42, 90)]}
        for conn_id in [*range(1, 30), 999]:
            for direction in self.sample(["up", "down", "UP"], 2):
                candidate_seqs = [
                    *range(self.pick(0, 0, 0, -2, 1), 8),
                    *self.some([5_000, 10**15], 1),
                ]
                streams[conn_id, direction] = [
                    seq for seq in candidate_seqs if self.random() < 0.9
                ]
        return [
            self.chunk(*stream_key, seq)
            for stream_key, seqs in streams.items()
            for seq in seqs
        ]

    def chunk(self, conn_id: int, direction: str, seq: int) -> dict:
        read_at = self.time()
        boundary_size = self.pick(
            125, 126, 127, 128, 4_095, 4_096, 65_535, 65_536, 65_537
        )
        size = boundary_size if self.random() < 0.05 else self.randint(1, 30)
        is_eof = seq in (70, 280) if conn_id == 0 else self.random() < 0.12
        return {
            "conn_id": conn_id,
            "direction": direction,
            "seq": seq,
            "app_id": self.maybe(self.choice(APPS)),
            "read_at": read_at,
            "shipped_at": self.later(read_at),
            "chunk": b"" if is_eof else self.randbytes(size),
        }

    def ping(self) -> dict:
        rtt_ms = self.pick(
            None, NAN, INF, -INF, 0.0, 5.0, *(self.uniform(-5, 90) for _ in range(9))
        )
        return {"conn_id": self.skewed(60), "sent_at": self.time(), "rtt_ms": rtt_ms}

    def report(self, report_id: int, ping: dict) -> dict:
        return ping | {
            "report_id": report_id,
            "shipped_at": self.later(ping["sent_at"]),
        }

    def log(self, line_id: int) -> dict:
        line = " ".join(map(self.choice, LOG_FRAGMENTS))
        malformed_lines = [None, "", "\n", "\ufeff" + line]
        return {
            "line_id": line_id,
            "home_id": self.skewed(5),
            "log_line": (
                "\ufeffx" if line_id < 3 else self.choice([line] * 20 + malformed_lines)
            ),
        }

    def payloads(self) -> list[dict]:
        sizes = (1, 57, 58, 65_535, 65_536, 65_537, 131_072)
        texts = [None, b"", b"a" * 9, b"a" * 9, "é🙂".encode() * 30_000]
        contents = [*texts, b"\xed\xa0\x80", b"\xc0\x80", *map(self.randbytes, sizes)]
        return [
            {"payload_id": payload_id, "payload": data}
            for payload_id, data in enumerate(contents)
        ]

    def statement(self, index: int) -> dict:
        submitted_at = self.time()
        table_names = ["core.brell_log", "mart.brell_log", "B", "a", "", "é", None]
        return {
            "statement_id": index - 5,
            "request_id": self.skewed(40),
            "app_id": self.choice(APPS) if index else "alone",
            "submitted_at": submitted_at,
            "shipped_at": self.later(submitted_at),
            "kind": self.pick(
                "select", "select", "insert", "describe", "SELECT", "", None
            ),
            "status": self.pick(
                "ok", "ok", "ok", "failed", "cancelled", "OK", "", None
            ),
            "sql_text": self.maybe("".join(self.some(SQL_FRAGMENTS, 14))),
            "args": self.pick(
                None,
                "",
                "{}",
                "[1]",
                '{"batch": 7, "filter": {"zone": "🙂", "steps": [1]}}',
            ),
            "tables_read": self.maybe(self.some(table_names, 4)),
            "duration_ms": self.pick(
                None, -150, 0, 100, 500, 500, 500, 60_000, self.randrange(70_000)
            ),
            "input_bytes": self.pick(
                None, -65_537, 0, 65_536, 65_537, self.randrange(10**12)
            ),
            "result_rows": self.pick(None, -1, 0, 2**53 + 1),
            "cpu_seconds": self.pick(None, NAN, INF, -INF, 0.1, 1e-300, 7.0),
            "stage_ms": self.maybe(self.some([None, -5, 0, 1_000, 1_001], 4)),
        }

    def write(self, index: int) -> dict:
        sql_prefixes = [
            "insert into",
            "CREATE\t table",
            "insert\x0binto",
            "select 1; Insert\ninto",
            "';",
        ]
        target_tables = ["a", "B", "c.d", "e_1(", "fé", "g'x;'"]
        commands = [
            f"{self.choice(sql_prefixes)} {self.choice(target_tables)}"
            for _ in range(2)
        ]
        tables_read = self.some(["A", "b", "c.d", "e_1", "f", "g", "É", None], 2)
        return self.statement(index) | {
            "sql_text": ";".join(commands),
            "tables_read": tables_read,
        }

    def customer(self, customer_key: int) -> dict:
        balance = [None, INF, -5.0, 0.004, 1.005, 800.0, 900.0][customer_key % 7]
        return {
            "c_custkey": customer_key,
            "c_nationkey": self.pick(None, 0, 1),
            "c_acctbal": balance,
        }

    def old_order(self, order_key: int) -> dict:
        order_date = self.maybe(
            at(days=self.pick(0, 0, 100, 200, 584, 585), hours=self.pick(0, 23))
        )
        customer_key = self.maybe(self.randrange(10, 42))
        return {
            "o_orderkey": order_key,
            "o_custkey": customer_key,
            "o_orderdate": order_date,
        }

    def sales(self) -> dict[str, list[dict]]:
        lineitem_values = {
            "l_orderkey": range(22),
            "l_extendedprice": [None, NAN, INF, 1.005, -2.675, 0.125, 1234.5],
            "l_discount": [None, NAN, 0.0, 0.045, 0.1, 12.5],
            "l_returnflag": [None, "R", "r", "A", "N"],
        }
        return {
            "region": [
                {"r_regionkey": key, "r_name": f"region {key}"} for key in range(2)
            ],
            "nation": [
                {"n_nationkey": key, "n_regionkey": key % 3} for key in range(5)
            ],
            "customer": [
                {"c_custkey": key, "c_nationkey": self.maybe(key)} for key in range(6)
            ],
            "orders": [
                {
                    "o_orderkey": key,
                    "o_custkey": self.skewed(7),
                    "o_orderdate": self.maybe(at(days=key * 50)),
                }
                for key in range(20)
            ],
            "lineitem": [
                {name: self.choice(lineitem_values[name]) for name in lineitem_values}
                for _ in range(200)
            ],
        }
