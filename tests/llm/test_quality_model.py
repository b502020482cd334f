"""Tests for the document quality model. The low-quality texts are synthetic."""

import zlib
from itertools import combinations

import numpy as np
import pytest

from relaylens.llm.factorisation import FactorisationMachine, SparseRows, TrainingConfig
from relaylens.llm.quality_model import fit_quality_model, score_quality
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

TEXT_CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:9] for _ in range(9)),
    lambda words: "!! ".join(words).upper(),
]


def is_held_out(key):
    return zlib.crc32(str(key).encode()) % 5 == 0


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id BIGINT, quality INT")


def test_sum_of_squares_formula_matches_explicit_pairwise_interactions():
    rng = np.random.default_rng(1)
    model = FactorisationMachine(rng.normal(size=9), rng.normal(0, 0.4, (3, 9)))
    features = rng.permutation(9)[:6]
    values = rng.random(6)
    log_odds = model.weights[features] @ values + sum(
        model.factors[:, features[i]]
        @ model.factors[:, features[j]]
        * values[i]
        * values[j]
        for i, j in combinations(range(6), 2)
    )
    [probability] = model.probabilities(SparseRows(features, values, np.array([0, 6])))
    assert probability == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_classifies_held_out_documents_without_label_leakage(spark):
    rows = [
        (
            n,
            (
                generate_text(n, 30 + n % 90)
                if n % 4
                else TEXT_CORRUPTIONS[n % 3](generate_text(n, 30 + n % 90).split())
            ),
        )
        for n in range(400)
    ]
    docs = documents(spark, rows)

    def fit_and_score(label_fn):
        model = fit_quality_model(
            docs, make_labels_df(spark, ((n, int(label_fn(n))) for n in range(400)))
        )
        return dict(score_quality(docs, model).collect())

    baseline_scores = fit_and_score(lambda n: n % 4 > 0)
    assert all(
        (baseline_scores[n] >= 0.3) == (n % 4 > 0)
        for n in filter(is_held_out, range(400))
    )
    assert fit_and_score(lambda n: (n % 4 > 0) != is_held_out(n)) == pytest.approx(
        baseline_scores
    )


def test_learns_word_and_metadata_interaction(spark):
    """Neither feature is predictive alone (XOR pattern), so no linear model could fit the labels."""
    rows = [
        (n, ["red apple", "big apple"][n % 2], f"s{n // 2 % 2}") for n in range(200)
    ]
    docs = documents(spark, rows)
    labels = {n: int(n % 2 == n // 2 % 2) for n in range(200)}
    model = fit_quality_model(
        docs, make_labels_df(spark, labels.items()), metadata=["source"]
    )
    assert {
        doc_id: round(score) for doc_id, score in score_quality(docs, model).collect()
    } == labels


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    labels_df = make_labels_df(
        spark, [(1, 1), (2, None), (None, 1), (6, 0), (6, 1), (7, 0), (9, 0)]
    )
    model = fit_quality_model(
        odd_docs, labels_df, metadata=["n_chars"], training=TrainingConfig(steps=20)
    )
    scored_rows = score_quality(odd_docs, model).collect()
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert dict(scored_rows)[1] == dict(scored_rows)[2]
    assert score_quality(no_docs, model).collect() == []
    untrained_model = fit_quality_model(no_docs, labels_df)
    assert {
        row.score for row in score_quality(odd_docs, untrained_model).collect()
    } == {0.5}
