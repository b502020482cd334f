import random
from collections import Counter

import numpy as np
import pytest

from relaylens.llm.quality_rules import (
    METRIC_COLUMNS,
    BetaPrior,
    apply_rules,
    extract_domain,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def reference_metrics(text):
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = sum(map(data.count, b"#*$%&|<>"))
    n_chars = len(b"".join(words).decode())
    return (
        len(words),
        n_chars,
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def assert_metrics_match_reference(docs, rows):
    actual = apply_rules(docs).select("doc_id", *METRIC_COLUMNS).collect()
    assert_same_rows(
        actual, [(doc_id, *reference_metrics(text)) for doc_id, text, *_ in rows]
    )


def test_metrics_match_reference_on_repetitive_texts(spark):
    rng = random.Random(1)
    parts, weights = ["a ", "é# ", "a\n", "\r\n", " \n", "A "], [20, 2, 4, 1, 1, 1]
    rows = [(n, "".join(rng.choices(parts, weights, k=n % 40))) for n in range(400)]
    assert_metrics_match_reference(documents(spark, rows), rows)


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert_metrics_match_reference(odd_docs, make_edge_case_rows())
    assert apply_rules(no_docs).collect() == []


@pytest.mark.usefixtures("as_if_large")
def test_rejects_entire_low_quality_host_but_not_host_with_few_documents(spark):
    hosts = {f"fine{n}": (3, 37) for n in range(30)} | {
        "bad": (36, 4),
        "new": (2, 1),
        None: (9, 1),
    }
    texts = [
        (text, host)
        for host, (n_failing, n_passing) in hosts.items()
        for text in ["too short"] * n_failing + [generate_text(1, 20)] * n_passing
    ]
    results = apply_rules(
        documents(spark, [(n, *row) for n, row in enumerate(texts)])
    ).collect()
    assert {row.host for row in results if row.host_rejected} == {"bad"}
    kept_counts = Counter(row.host for row in results if row.kept)
    assert kept_counts == {
        host: n_passing for host, (_, n_passing) in hosts.items() if host != "bad"
    }
    assert {tuple(row.failed_rules) for row in results} == {(), ("too_short",)}


def test_beta_prior_fit_recovers_simulated_parameters(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 200, 4_000)
    failures = rng.binomial(sizes, rng.beta(4, 16, len(sizes)))
    hosts = spark.createDataFrame(
        zip(sizes.tolist(), failures.tolist()), ["host_docs", "host_failures"]
    )
    prior = BetaPrior.fit(hosts)
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 20), rel=0.1)


def test_extracts_normalized_domain_from_url(spark):
    urls = spark.createDataFrame(
        zip(["https://WWW.Example.org:8/a", "not a url", None]), ["url"]
    )
    assert urls.select(extract_domain("url")).collect() == [
        ("example.org",),
        (None,),
        (None,),
    ]
