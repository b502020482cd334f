"""Tests for secret scanning and redaction. All credentials are fake."""

import random
import re

import pytest

from relaylens.llm.secret_rules import BASE_RULES, RULES, SecretRule
from relaylens.llm.secret_scan import ScanCache, redact_secrets, scan_secrets
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows

ACCESS, HEX = "AKIA" + "X7" * 8, "0a1b" * 6
SECRET_KEY_PATTERNS = ["password", "passwd", "secret", "token", "api_?key"]


def reference_findings(text):
    key_pattern = "|".join(
        re.sub("[a-z]", lambda c: f"[{c[0]}{c[0].upper()}]", name)
        for name in SECRET_KEY_PATTERNS
    )
    assign_pattern = rf"""({key_pattern})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    findings = [
        ("assign", *m.span())
        for m in re.finditer(assign_pattern, text)
        if len(m[2]) >= 6
    ]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 20),
        ("hex", "[0-9a-f]+", 24),
    ):
        findings += [
            (kind, *m.span())
            for m in re.finditer(pattern, text)
            if len(m[0]) >= min_length
        ]
    return sorted(findings, key=lambda finding: finding[1])


def spans(scan_df):
    return [
        (*row[:-1], [tuple(finding)[:3] for finding in row.findings])
        for row in scan_df.collect()
    ]


@pytest.mark.usefixtures("as_if_large")
def test_findings_match_reference(spark):
    rng = random.Random(1)
    parts = [
        "Token=",
        "toKen=",
        "API_KEY' : '",
        "secret",
        "🙂",
        " ",
        ACCESS[:19],
        HEX[:23],
        *"1aZ",
    ]
    rows = [(n, "".join(rng.choices(parts, k=n % 12))) for n in range(600)]
    actual = spans(scan_secrets(documents(spark, rows), rules=BASE_RULES))
    assert_same_rows(
        actual, [(doc_id, reference_findings(text)) for doc_id, text in rows]
    )


def test_scans_only_uncached_blob_and_rule_version_pairs(spark, tmp_path):
    cache = ScanCache(spark, str(tmp_path))
    cached_pairs = []

    def scan(history, rules):
        versions = spark.createDataFrame(
            history, "path STRING, revision INT, text STRING"
        )
        results = spans(
            scan_secrets(versions, ["path", "revision"], str(tmp_path), rules)
        )
        pairs = [
            (row.blob, rule) for row in cache.scans().collect() for rule in row.rules
        ]
        n_new, cached_pairs[:] = len(pairs) - len(cached_pairs), pairs
        return n_new, sorted(row[:2] for row in results if row[2])

    history = [("a", 1, ACCESS), ("a", 2, "pin 1234"), ("b", 1, ACCESS)]
    assert scan(history, BASE_RULES) == (6, [("a", 1), ("b", 1)])
    history += [("c", 1, ACCESS), ("b", 2, "clean")]
    assert scan(history, BASE_RULES) == (3, [("a", 1), ("b", 1), ("c", 1)])
    assert scan(history, BASE_RULES)[0] == 0
    assert scan(history, [BASE_RULES[0], SecretRule("access", r"\d{4}")]) == (
        3,
        [("a", 2)],
    )
    assert not any(
        ACCESS.encode() in file.read_bytes() for file in tmp_path.rglob("*.parquet")
    )

    # Simulate the duplicate cache entries left by two concurrent runs.
    cache.scans().write.mode("append").parquet(str(tmp_path / "scans"))
    rerun_df = scan_secrets(documents(spark, [(1, ACCESS)]), ledger_dir=str(tmp_path))
    assert spans(rerun_df) == [(1, [("access", 0, 20)])]


def test_redacted_text_contains_no_detectable_secrets(spark):
    private_key = "-----BEGIN PRIVATE KEY-----\nbWFkZSB1cA==\n-----END PRIVATE KEY-----"
    cases = {
        f'é token = "{HEX}"; {ACCESS}': 'é token = "[REDACTED]"; [REDACTED]',
        f"{ACCESS}{HEX} {private_key}.": "[REDACTED] [REDACTED].",
        "db://me:hunter2@host Bearer "
        + "x" * 20: "db://me:[REDACTED]@host Bearer [REDACTED]",
        f"ghp_{'x' * 36} xoxb-{'x' * 10} AIza{'x' * 35}": "[REDACTED] [REDACTED] [REDACTED]",
        ".".join(["eyJ" + "x" * 8] * 3): "[REDACTED]",
        "token=short": "token=short",
    }
    redacted = sorted(redact_secrets(documents(spark, enumerate(cases))).collect())
    assert [(row.text, row.n_chars) for row in redacted] == [
        (t, len(t)) for t in cases.values()
    ]
    assert not any(any(rule.find(text)) for rule in RULES for text in cases.values())


def test_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert_same_rows(
        spans(scan_secrets(odd_docs)), [(row[0], []) for row in make_edge_case_rows()]
    )
    assert_same_rows(redact_secrets(odd_docs).collect(), odd_docs.collect())
    assert scan_secrets(no_docs).collect() == []


def test_runs_write_separate_directories_and_skip_write_when_fully_cached(
    spark, tmp_path
):
    # The partially written file and the passwords are fake test data.
    partial_file = (
        tmp_path / "scans" / "run-other" / "_temporary" / "0" / "part-0.parquet"
    )
    partial_file.parent.mkdir(parents=True)
    partial_file.write_bytes(b"PAR1")
    for text in ["password=made-up-1", "password=made-up-2", "password=made-up-1"]:
        [row] = scan_secrets(
            documents(spark, [(1, text)]), ledger_dir=str(tmp_path)
        ).collect()
        assert [finding.kind for finding in row.findings] == ["assign"]
    assert [entry.is_dir() for entry in (tmp_path / "scans").iterdir()] == [True] * 3
    assert partial_file.exists()
