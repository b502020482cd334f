"""Tests that sampled and approximate results are deterministic and within their error bounds."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_add, when

from relaylens.functions.clock import timestamp_literal
from relaylens.plans.explain import get_physical_plan
from relaylens.queries import estimates, rows
from relaylens.sources.tables import read_table
from tests.compare import assert_same_rows, connect_duckdb


@pytest.fixture(scope="module")
def crowded_data(spark, tmp_path_factory):
    """Write chunks with daily cardinality far above sketch capacity and app frequencies near 1%."""
    row_id = col("id")
    bucket = row_id % 1_000
    app_id = (
        when(bucket < 330, "hot")
        .when(bucket < 341, "just above")
        .when(bucket < 345, "well below")
        .when(bucket < 360, lit(None))
        .otherwise(row_id.cast("string"))
    )
    read_at = timestamp_add("DAY", (row_id % 3) * 4, timestamp_literal("2025-03-01"))
    data_dir = tmp_path_factory.mktemp("crowded")
    spark.range(400_000).select(
        (row_id % 250_001).alias("conn_id"),
        app_id.alias("app_id"),
        read_at.alias("read_at"),
        timestamp_add("MICROSECOND", F.hash(row_id), read_at).alias("shipped_at"),
    ).write.parquet(f"{data_dir}/relay_chunks.parquet")
    return str(data_dir)


@pytest.fixture(params=["large_data", "awkward_data", "crowded_data"])
def chunk_data(request, as_if_large):
    return request.getfixturevalue(request.param)


def rewrite_table(df, table_name, data_dir):
    df.repartition(5).write.parquet(f"{data_dir}/{table_name}.parquet")
    return str(data_dir)


def test_active_counts_are_within_five_percent(spark, chunk_data):
    exact = connect_duckdb(chunk_data).execute(
        """
        SELECT day, count(*), count(DISTINCT conn_id),
               (SELECT count(DISTINCT app_id) FROM relay_chunks
                WHERE read_at::DATE BETWEEN day - 6 AND day)
        FROM (SELECT conn_id, read_at::DATE AS day FROM relay_chunks) GROUP BY day ORDER BY day"""
    )
    estimated = sorted(estimates.estimated_active_counts(spark, chunk_data).collect())
    for actual, expected in zip(estimated, exact.fetchall(), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_estimates_are_unaffected_by_duplicates_and_row_order(
    spark, crowded_data, tmp_path
):
    chunks = read_table(spark, crowded_data, "relay_chunks")
    duplicated_dir = rewrite_table(chunks.union(chunks), "relay_chunks", tmp_path)
    original_df, duplicated_df = (
        estimates.estimated_active_counts(spark, data_dir)
        for data_dir in (crowded_data, duplicated_dir)
    )
    assert_same_rows(
        original_df.drop("n_rows").collect(), duplicated_df.drop("n_rows").collect()
    )


def test_delay_quantiles_are_observed_values_within_rank_error(spark, chunk_data):
    exact = connect_duckdb(chunk_data).execute("""
        SELECT read_at::DATE, list_sort(list(epoch_us(shipped_at) - epoch_us(read_at)))
        FROM relay_chunks GROUP BY 1 ORDER BY 1""")
    estimated = sorted(estimates.estimated_delay_quantiles(spark, chunk_data).collect())
    for actual, (day, delays) in zip(estimated, exact.fetchall(), strict=True):
        assert actual[:2] == (day, len(delays))
        assert list(actual[2:]) == sorted(actual[2:])
        for quantile, delay in zip((0.5, 0.95, 0.99), actual[2:]):
            ranks = np.flatnonzero(np.array(delays) == delay) + 1
            assert np.abs(ranks - quantile * len(delays)).min() <= 1 + 0.001 * len(
                delays
            )


def test_finds_all_heavy_hitters_and_excludes_rare_applications(spark, chunk_data):
    query = (
        "SELECT app_id, count(*) FROM relay_chunks WHERE app_id IS NOT NULL GROUP BY 1"
    )
    exact = dict(connect_duckdb(chunk_data).execute(query).fetchall())
    total = sum(exact.values())
    heavy_hitters = dict(estimates.dominant_applications(spark, chunk_data).collect())
    assert {app for app, count in exact.items() if count > 0.01 * total} <= set(
        heavy_hitters
    )
    for app, estimate in heavy_hitters.items():
        assert exact[app] >= 0.005 * total
        assert abs(estimate - exact[app]) <= 0.005 * total


def test_draws_are_uniform_and_serially_uncorrelated(spark, large_data):
    draws = np.array(
        [row.draw for row in sorted(rows.request_draws(spark, large_data).collect())]
    )
    tolerance = 3 / math.sqrt(len(draws))
    assert len(draws) == read_table(spark, large_data, "session_requests").count()
    assert 0 <= draws.min() and draws.max() < 1
    assert (
        np.abs(np.sort(draws) - np.arange(len(draws)) / len(draws)).max() <= tolerance
    )
    assert abs(np.corrcoef(draws[1:], draws[:-1])[0, 1]) <= tolerance


def test_draws_depend_on_seed_and_not_on_file_layout(spark, medium_data, tmp_path):
    requests = read_table(spark, medium_data, "session_requests")
    repartitioned_dir = rewrite_table(requests, "session_requests", tmp_path)
    draws = set(rows.request_draws(spark, medium_data).collect())
    assert draws == set(rows.request_draws(spark, repartitioned_dir).collect())
    assert not draws & set(rows.request_draws(spark, medium_data, seed=7).collect())


@pytest.mark.parametrize("data", ["large_data", "awkward_data"])
def test_samples_match_expected_fractions_and_are_independent(spark, request, data):
    samples = rows.connection_samples(spark, request.getfixturevalue(data)).toPandas()
    outcome = samples.outcome
    in_split_a = samples.split == "a"
    cases = [
        (samples.in_sample, 0.1),
        (in_split_a, 0.8),
        (in_split_a[samples.in_sample], 0.8),
        (samples.in_sample[samples.in_strata], 0.1),
        (samples.in_strata[outcome == "closed"], 0.05),
        (samples.in_strata[outcome == "dropped"], 0.5),
    ]
    for mask, fraction in cases:
        expected = len(mask) * fraction
        assert abs(mask.sum() - expected) <= 2 + 5 * math.sqrt(
            expected * (1 - fraction)
        )
    assert samples.in_strata[outcome == "refused"].all()
    assert not samples.in_strata[~outcome.isin(["closed", "dropped", "refused"])].any()


@pytest.mark.parametrize(
    "job",
    [
        estimates.estimated_active_counts,
        estimates.estimated_delay_quantiles,
        estimates.dominant_applications,
    ],
)
def test_sketches_preserve_scan_parallelism_and_shuffle_by_lane_column(
    spark, small_data, job
):
    plan = get_physical_plan(job(spark, small_data), "simple")
    assert "Coalesce " not in plan and re.search(r"hashpartitioning\(.*_lane", plan)
