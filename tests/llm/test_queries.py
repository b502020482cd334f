"""Tests for the LLM data queries, run against generated tables."""

import hashlib

import pytest

from relaylens.llm import queries
from relaylens.sources.tables import read_table
from tests.compare import assert_same_rows, connect_duckdb
from tests.llm.corpus import documents


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", [queries.license_labels, queries.rule_verdicts])
def test_counts_match_duckdb(spark, medium_data, query):
    with connect_duckdb(medium_data) as connection:
        expected = connection.sql(queries.get_duckdb_sql(query))
        assert_same_rows(
            query(spark, medium_data).select(expected.columns).collect(),
            expected.fetchall(),
        )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_predicts_both_classes_on_held_out_documents(spark, large_data, query, label):
    predictions = query(spark, large_data).join(
        read_table(spark, large_data, "labels"), "doc_id"
    )
    positive_rates = dict(
        predictions.filter("held_out").groupBy(label).avg("predicted").collect()
    )
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.9


def test_queries_return_expected_digests_and_spans(spark, tmp_path):
    # The token is a fake test value.
    rows = [(1, "Hello world"), (2, "é token=" + "ab" * 80), (3, None)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def run_query(query):
        return [tuple(row)[1:] for row in sorted(query(spark, str(tmp_path)).collect())]

    spans = "assign:2:168,hex:8:168"
    assert run_query(queries.secret_findings)[1:] == [
        (1, 0, 1, sha256(spans), spans),
        (0, 0, 0, sha256(""), ""),
    ]
    assert run_query(queries.token_digests)[::2] == [
        (2, sha256("15496 995"), sha256("Hello world")),
        (0, sha256(""), sha256("")),
    ]
    assert run_query(queries.repeated_passages)[1:] == [
        (169, 158, 1, sha256("é token=ab")),
        (0, 0, 0, sha256("")),
    ]
    assert run_query(queries.near_duplicate_components)[2] == ("0" * 16, 3, 1)
