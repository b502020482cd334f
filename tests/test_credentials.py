"""Tests for credentials files and session requests. All tokens and accounts are fake."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from relaylens.functions.sectioned import WHITE_SPACE
from relaylens.jobs import credentials, sessions
from tests.compare import assert_same_rows
from tests.tables import at


def collect_entries(spark, texts):
    files_df = spark.createDataFrame(
        list(enumerate(texts)), "file_id BIGINT, text STRING"
    )
    return credentials.parse_entries(files_df, "file_id").collect()


def read_line_by_line(text):
    sections, name = {None: {}}, None
    for line in re.split("\r\n|\n|\r", text):
        key, separator, value = line.partition("=")
        if line[:1] == "[":
            name = line[1:].rstrip().removesuffix("]")
            sections[name] = {}
        elif separator:
            sections[name][key.strip()] = value.strip()
    return [
        (name, *entry)
        for name, section in sections.items()
        for entry in section.items()
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("[a]\ntoken = t1\naccount=x\n", [("a", "token", "t1"), ("a", "account", "x")]),
        ("[a]\nk=1\nk=2\n", [("a", "k", "2")]),
        ("[a]\nk=1\n[a]\nj=2\n", [("a", "j", "2")]),
        ("[a]\nk=1\n[a]\n", []),
        ("[a]\nnote\nk=\n", [("a", "k", "")]),
        ("[a]\n# k=1\n", [("a", "# k", "1")]),
        ("[a]\n [b]\nk=1\n", [("a", "k", "1")]),
        ("[a]\nk=x==\n", [("a", "k", "x==")]),
        ("k=1\n", [(None, "k", "1")]),
        ("[a] \rk=1\r\n[b\nj=2", [("a", "k", "1"), ("b", "j", "2")]),
        ("\ufeff[a]\nk=1", [(None, "k", "1")]),
        ("[a=b]]\n=", [("a=b]", "", "")]),
        (None, []),
    ],
)
def test_parses_file_entries(spark, text, expected):
    assert_same_rows([row[1:] for row in collect_entries(spark, [text])], expected)


def test_whitespace_set_matches_python_isspace():
    assert sorted(WHITE_SPACE) == [c for c in map(chr, range(0x110000)) if c.isspace()]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("[[]]==ab \t\r\n\n\x1c\x85\u2028\ufeff🙂", max_size=30), min_size=60
    )
)
def test_parser_matches_reference_on_arbitrary_text(spark, texts):
    expected = [
        (n, *entry) for n, text in enumerate(texts) for entry in read_line_by_line(text)
    ]
    assert_same_rows(collect_entries(spark, texts), expected)


def test_parses_file_with_many_sections_without_truncation(spark):
    text = "".join(f"[s{n % 20_000}]\nk={n}\n" for n in range(40_000))
    assert sorted(int(row.value) for row in collect_entries(spark, [text])) == [
        *range(20_000, 40_000)
    ]


REQUEST_CASES = [
    ({"app_id": None, "cluster_id": None}, "missing_app"),
    ({"cluster_id": None, "profile": "full"}, "missing_cluster"),
    ({}, "missing_token"),
    ({"profile": "absent"}, "unknown_profile"),
    ({"profile": "full", "file_id": None}, "unknown_profile"),
    ({"profile": "empty"}, "incomplete_profile"),
    ({"token": "own"}, "missing_account"),
    ({"token": "own", "profile": "absent"}, "unknown_profile"),
    ({"profile": "half"}, "incomplete_profile"),
    ({"profile": "full"}, "ok"),
    ({"profile": "full", "account_id": "own"}, "ok"),
    ({"profile": "absent", "token": "", "account_id": ""}, "ok"),
]


@pytest.fixture
def requests_folder(data_folder):
    text = "[full]\ntoken=t\naccount=a\n[half]\ntoken=t\n[empty]\n"
    defaults = {
        "home_id": 1,
        "file_id": 1,
        "requested_at": at(),
        "app_id": "x",
        "cluster_id": "c",
    }
    return data_folder(
        profile_files=[{"file_id": 1, "home_id": 1, "saved_at": at(), "text": text}],
        session_requests=[
            defaults | overrides | {"request_id": n}
            for n, (overrides, _) in enumerate(REQUEST_CASES)
        ],
    )


def test_request_status_is_first_failed_validation_rule(spark, requests_folder):
    validated = (
        sessions.validated_requests(spark, requests_folder)
        .orderBy("request_id")
        .collect()
    )
    assert [row.status for row in validated] == [status for _, status in REQUEST_CASES]
    assert [row.account_id for row in validated[-3:]] == ["a", "own", ""]


def test_each_request_is_planned_or_rejected_exactly_once_after_rerun(
    spark, requests_folder, tmp_path
):
    for _ in range(2):
        plans = sessions.connection_plans(spark, requests_folder, str(tmp_path))
    rejected = spark.read.parquet(str(tmp_path / "rejected_requests"))
    assert sorted(row.request_id for row in plans.collect()) == [9, 10, 11]
    assert_same_rows(
        rejected.select("request_id", "status").collect(),
        [(n, status) for n, (_, status) in enumerate(REQUEST_CASES) if status != "ok"],
    )
    assert "token" not in plans.columns + rejected.columns


def test_reappearing_token_starts_new_validity_interval(spark, data_folder):
    texts = ["[p]\ntoken=a", "[p]\ntoken=a", None, "[p]\ntoken=a", "[p]\ntoken=b"]
    files = [
        {"file_id": n, "home_id": 1, "saved_at": at(hours=n), "text": text}
        for n, text in enumerate(texts)
    ]
    history = credentials.token_rotation_history(
        spark, data_folder(profile_files=files)
    )
    assert_same_rows(
        history.select("first_file_id", "valid_to", "n_versions").collect(),
        [(0, at(hours=2), 2), (3, at(hours=4), 1), (4, None, 1)],
    )
