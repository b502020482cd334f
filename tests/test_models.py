"""Evaluate the models against simple baselines on holdout data."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from relaylens.jobs import models
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_same_rows, connect_duckdb
from tests.tables import at

CUTOFF = at(days=16)


@pytest.mark.parametrize("data", ["medium_data", "large_data"])
def test_runtime_model_outperforms_input_size_baseline(spark, request, data, tmp_path):
    data_dir = request.getfixturevalue(data)
    statements = connect_duckdb(data_dir).execute("""
        SELECT DISTINCT statement_id, submitted_at, ln(1 + greatest(input_bytes, 0)) AS x,
               if(duration_ms > 0, ln(duration_ms), NULL) AS y
        FROM sql_statements""").df()
    train = statements[statements.submitted_at < CUTOFF].dropna()
    holdout = statements[statements.submitted_at >= CUTOFF]

    predictions = models.statement_runtime_model(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    assert sorted(predictions.statement_id) == sorted(holdout.statement_id)
    scored = holdout.merge(predictions).dropna(subset="y")
    rmse = np.sqrt(np.mean((np.log(scored.predicted_ms) - scored.y) ** 2))
    baseline = np.polyval(np.polyfit(train.x, train.y, 1), scored.x)
    assert rmse < np.sqrt(np.mean((baseline - scored.y) ** 2))

    output_dir = tmp_path / "statement_runtime_model"
    assert PipelineModel.load(str(output_dir / "model")).stages
    assert spark.read.parquet(str(output_dir / "metrics")).first() == (
        len(scored),
        pytest.approx(rmse),
    )


@pytest.mark.parametrize(
    ("data", "allowance"), [("medium_data", 1.1), ("large_data", 1.0)]
)
def test_drop_model_is_no_worse_than_keepalive_baseline(
    spark, request, data, allowance, tmp_path
):
    data_dir = request.getfixturevalue(data)
    connections = connect_duckdb(data_dir).execute("""
        SELECT conn_id, opened_at,
               CASE outcome WHEN 'dropped' THEN 1.0 WHEN 'closed' THEN 0 END AS y,
               (isfinite(ping_interval) AND ping_interval > 0 AND use_java IS NOT TRUE) IS TRUE
                   AS side
        FROM relay_connections LEFT JOIN session_requests USING (request_id)""").df()
    train = connections[connections.opened_at < CUTOFF].groupby("side").y
    holdout = connections[connections.opened_at >= CUTOFF]

    predictions = models.connection_drop_model(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    assert sorted(predictions.conn_id) == sorted(holdout.conn_id)
    scored = holdout.merge(predictions).dropna(subset="y")

    def log_loss(probability):
        return -np.mean(np.log(np.where(scored.y == 1, probability, 1 - probability)))

    loss = log_loss(scored.drop_probability)
    assert loss <= allowance * log_loss(
        scored.side.map((train.sum() + 1) / (train.count() + 2))
    )
    metrics_df = spark.read.parquet(str(tmp_path / "connection_drop_model" / "metrics"))
    assert metrics_df.first() == (len(scored), pytest.approx(loss))


@pytest.mark.parametrize(
    ("model", "ceiling"),
    [(models.statement_runtime_model, float("inf")), (models.connection_drop_model, 1)],
)
def test_predictions_are_in_range_without_label_leakage(
    spark, awkward_data, data_folder, model, ceiling
):
    tables = generate_edge_case_tables(seed=1)
    for statement in tables["sql_statements"]:
        if statement["submitted_at"] >= CUTOFF:
            statement.update(duration_ms=1, status="failed")
    for connection in tables["relay_connections"]:
        if connection["opened_at"] >= CUTOFF:
            connection.update(outcome="dropped")

    predictions = model(spark, awkward_data).collect()
    assert predictions and all(0 < value < ceiling for _, value in predictions)
    assert_same_rows(model(spark, data_folder(**tables)).collect(), predictions)


@pytest.mark.parametrize(
    ("past_durations", "expected"), [([None, 0], None), ([250], 250)]
)
def test_runtime_model_with_minimal_training_data(
    spark, data_folder, past_durations, expected
):
    train = [
        {"statement_id": n, "submitted_at": at(), "duration_ms": duration}
        for n, duration in enumerate(past_durations)
    ]
    data_dir = data_folder(
        sql_statements=[*train, {"statement_id": 9, "submitted_at": CUTOFF}]
    )
    assert models.statement_runtime_model(spark, data_dir).collect() == [
        (9, pytest.approx(expected))
    ]


@pytest.mark.parametrize("past_outcomes", [[], ["closed"] * 5])
def test_drop_probability_is_nonzero_without_positive_labels(
    spark, data_folder, past_outcomes
):
    train = [
        {"conn_id": n, "opened_at": at(), "outcome": outcome}
        for n, outcome in enumerate(past_outcomes)
    ]
    data_dir = data_folder(
        relay_connections=[*train, {"conn_id": 9, "opened_at": CUTOFF}]
    )
    predictions_df = models.connection_drop_model(spark, data_dir)
    assert predictions_df.where(col("drop_probability").between(0.01, 0.5)).count() == 1
