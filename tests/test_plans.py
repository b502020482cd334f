"""Test physical plans for predicate pushdown, shuffles and join strategies."""

import re

import pytest

from relaylens.jobs.audits import relay_close_audit
from relaylens.jobs.credentials import parse_entries
from relaylens.operators import skew
from relaylens.operators.chunks import assemble_parts, split_payloads
from relaylens.plans import lineage
from relaylens.plans.explain import get_physical_plan
from relaylens.queries import joins, nested, ordering, rows, scalars, sql_text, windows
from relaylens.sources.schemas import CHUNK_KEY, STREAM_KEY
from relaylens.sources.tables import read_distinct_chunks, read_table


def job_name(job):
    return job.__name__


def test_parameterized_filters_are_pushed_down(spark, small_data):
    [pushed] = re.findall(
        "PushedFilters.*",
        get_physical_plan(sql_text.statement_search(spark, small_data)),
    )
    assert (
        "EqualTo(status,ok)" in pushed and "GreaterThanOrEqual(submitted_at" in pushed
    )


@pytest.mark.parametrize(
    "job",
    [
        rows.request_draws,
        rows.connection_samples,
        rows.typed_option_values,
        scalars.gateway_address_parts,
        nested.effective_options,
    ],
    ids=job_name,
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, small_data, job):
    assert not re.search("Exchange|Python", get_physical_plan(job(spark, small_data)))


def test_file_parsing_and_payload_splitting_avoid_shuffles_and_python_udfs(
    spark, small_data
):
    entries = parse_entries(read_table(spark, small_data, "profile_files"), "file_id")
    chunks = split_payloads(
        read_table(spark, small_data, "payloads"), ["payload_id"], "payload"
    )
    assert not re.search(
        "Exchange|Python", get_physical_plan(entries) + get_physical_plan(chunks)
    )


@pytest.mark.parametrize(
    ("strategy", "operator"),
    [
        ("broadcast", "BroadcastHashJoin"),
        ("merge", "SortMergeJoin"),
        ("shuffle_hash", "ShuffledHashJoin"),
    ],
)
def test_join_strategy_is_applied_without_changing_results(
    spark, small_data, strategy, operator
):
    hinted_df = joins.traffic_by_cluster_and_version(spark, small_data, strategy)
    assert set(hinted_df.collect()) == set(
        joins.traffic_by_cluster_and_version(spark, small_data).collect()
    )
    assert set(re.findall(r"\w+Join", get_physical_plan(hinted_df))) == {operator}


def test_oversized_broadcast_is_rejected(spark, small_data):
    with pytest.raises(ValueError, match="too large to broadcast"):
        joins.traffic_by_cluster_and_version(
            spark, small_data, "broadcast", max_broadcast_bytes=10
        )


@pytest.mark.parametrize(
    "job",
    [
        ordering.slowest_statements_per_application,
        joins.largest_applications_within_limit,
    ],
    ids=job_name,
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_data, job):
    assert re.search(
        r"row_number\(\), \d, Partial", get_physical_plan(job(spark, small_data))
    )


@pytest.mark.parametrize(
    "job",
    [ordering.statement_preview, ordering.statement_page, ordering.busiest_connections],
    ids=job_name,
)
def test_pagination_avoids_global_sort(spark, small_data, job):
    plan = get_physical_plan(job(spark, small_data))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_split_point_sampling_skips_deduplication_and_prunes_chunk_column(
    spark, small_data
):
    chunks = read_distinct_chunks(spark, small_data, "app_id", "n_bytes")
    plan = get_physical_plan(
        skew._sample_split_points(chunks, ["app_id"], CHUNK_KEY), "simple"
    )
    assert plan.count("Exchange") == 1 and "chunk#" not in plan


def test_python_udf_fallback_only_receives_long_rejected_json(spark, small_data):
    plan = get_physical_plan(nested.statement_arguments(spark, small_data), "simple")
    assert "Exchange" not in plan and plan.count("Python") == 1
    assert re.search(r"_within_limits\(CASE WHEN \(length\(args#\d+\) > 1000\)", plan)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job",
    [windows.running_traffic, windows.trailing_hour_traffic, relay_close_audit],
    ids=job_name,
)
def test_chunk_column_is_scanned_once_despite_skew(
    spark, awkward_data, monkeypatch, job
):
    dfs, write_table = [], lineage.write_table
    monkeypatch.setattr(
        lineage, "write_table", lambda *args: dfs.append(args[0]) or write_table(*args)
    )
    dfs.append(job(spark, awkward_data))
    assert sum(get_physical_plan(df).count("chunk:binary") for df in dfs) == 1


@pytest.mark.usefixtures("as_if_large")
def test_stream_reassembly_scans_and_shuffles_chunk_bytes_once(spark, awkward_data):
    parts = assemble_parts(read_table(spark, awkward_data, "relay_chunks"), STREAM_KEY)
    parts.collect()
    final_plan = get_physical_plan(parts, "simple").split("Initial Plan")[0]
    assert final_plan.count("FileScan") == final_plan.count("ReusedExchange") == 1
    assert final_plan.count("- Exchange") == 3
