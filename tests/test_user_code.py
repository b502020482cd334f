from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from relaylens.operators.batches import portable
from relaylens.operators.user_code import (
    NextPass,
    GroupAggregator,
    GroupScanner,
    map_groups,
)
from relaylens.queries import group_rules, rules, user_rules
from tests.compare import assert_same_rows
from tests.tables import at, write_tables


@pytest.fixture
def numbers(spark):
    rows = [
        (key, n)
        for n in (3, 1, 2)
        for key in ("a", None, "silent", *map(str, range(100)))
    ]
    return spark.createDataFrame(rows, "key STRING, n BIGINT")


def test_map_groups_passes_each_group_separately_and_sorted(numbers):
    def compute_running_totals(group):
        return {"total": group["n"].cumsum()}

    totals_df = map_groups(
        [numbers], ["key"], ["n"], compute_running_totals, "total BIGINT", block_rows=7
    )
    keys = {row.key for row in numbers.collect()}
    assert_same_rows(
        totals_df.collect(), [(key, total) for key in keys for total in (1, 3, 6)]
    )


def test_cogroup_includes_unmatched_keys_and_allows_empty_output(spark, numbers):
    right_rows = [("a", 2**60 + 1), (None, 7), ("new", 5), ("silent", 0)]

    def compare(left, right):
        if right["n"].tolist() == [0]:
            return {"n_left": [], "first_right": []}
        first_right = int(right["n"][0]) if len(right["n"]) else None
        return {"n_left": [len(left["n"])], "first_right": [first_right]}

    tables = [numbers, spark.createDataFrame(right_rows, numbers.schema)]
    result_df = map_groups(
        tables, ["key"], ["n"], compare, "n_left BIGINT, first_right BIGINT"
    )
    unmatched_rows = [(str(key), 3, None) for key in range(100)] + [("new", 0, 5)]
    assert_same_rows(
        result_df.collect(), [("a", 3, 2**60 + 1), (None, 3, 7), *unmatched_rows]
    )


@settings(database=None, derandomize=True)
@given(st.text("a;;'' \n\"", max_size=25))
def test_splits_scripts_on_semicolons_outside_single_quotes(script):
    splits = [
        n
        for n, char in enumerate(script)
        if char == ";" and script[:n].count("'") % 2 == 0
    ]
    commands = [
        script[start + 1 : end].strip()
        for start, end in zip([-1, *splits], [*splits, None])
    ]
    assert list(rules.SplitCommands().eval(script)) == list(
        enumerate(filter(None, commands), 1)
    )


def test_hot_key_results_match_single_pass_computation(spark, data_folder):
    rtts = np.random.default_rng(1).lognormal(3, 2, 40_000)
    pings = [
        {"conn_id": 1, "sent_at": at(seconds=n), "rtt_ms": ms}
        for n, ms in enumerate(rtts)
    ]
    data_dir = data_folder(relay_pings=pings)

    smoothed = (
        user_rules.smoothed_ping_times(spark, data_dir).orderBy("sent_at").toPandas()
    )
    assert smoothed.ping_no.tolist() == list(range(1, 40_001))
    expected_ewma = pd.Series(rtts).ewm(alpha=1 / 8, adjust=False).mean()
    np.testing.assert_allclose(smoothed.smoothed_ms, expected_ewma, rtol=1e-12)

    median = np.median(rtts)
    expected = (1, 40_000, float(median), float(np.median(np.abs(rtts - median))))
    assert_same_rows(user_rules.ping_jitter(spark, data_dir).collect(), [expected])


GROUP_SIZES = {1: 10, 2: 40_000}


@pytest.fixture(scope="module")
def small_and_hot(tmp_path_factory):
    """Write a small and a hot connection with one ping per second.

    Each ping is followed half a second later by a chunk of 1 to 97 bytes.
    """
    rows = [
        (key, n, n * 37 % 97 + 1)
        for key, size in GROUP_SIZES.items()
        for n in range(size)
    ]
    pings = [
        {"conn_id": key, "sent_at": at(seconds=n), "rtt_ms": v} for key, n, v in rows
    ]
    chunks = [
        {"conn_id": key, "direction": "down", "seq": n, "read_at": at(seconds=n + 0.5)}
        | {"chunk": bytes(size)}
        for key, n, size in rows
    ]
    connections = [{"conn_id": key, "opened_at": at()} for key in [*GROUP_SIZES, 3]]
    tables = {
        "relay_pings": pings,
        "relay_chunks": chunks,
        "relay_connections": connections,
    }
    return write_tables(tmp_path_factory.mktemp("small_and_hot"), tables)


@portable
class RunningMaximum(GroupScanner):
    columns = "sent_at TIMESTAMP_NTZ, highest DOUBLE"

    def summarize(self, rows):
        return rows["rtt_ms"].max()

    def merge(self, earlier, later):
        return max(earlier, later)

    def apply(self, prefix_max, rows):
        running_max = np.maximum.accumulate(rows["rtt_ms"]).clip(min=prefix_max or 0)
        return {"sent_at": rows["sent_at"], "highest": running_max}


@portable
class OrderedChecksum(GroupAggregator):
    """Order-sensitive checksum that weights each value of the last table's ``column`` by position."""

    columns = "n_others BIGINT, checksum BIGINT, was_cut BOOLEAN"

    def __init__(self, column):
        self.column = column

    def summarize(self, pass_params, *tables):
        values = tables[-1][self.column].astype(np.int64) % 1_009
        n_others = sum(len(table["at"]) for table in tables[:-1])
        return np.array(
            [len(values), values.sum(), values @ np.arange(len(values)), n_others, 1]
        )

    def merge(self, earlier, later):
        return earlier + later + [0, 0, earlier[0] * later[1], 0, 0]

    def finish(self, pass_params, summary):
        return {
            "n_others": summary[[3]],
            "checksum": summary[[2]],
            "was_cut": summary[[4]] > 1,
        }


def test_custom_scanner_applies_to_every_row_of_small_and_hot_groups(
    spark, small_and_hot
):
    result = user_rules.smoothed_ping_times(
        spark, small_and_hot, RunningMaximum()
    ).toPandas()
    for key, size in GROUP_SIZES.items():
        running_max = result[result.conn_id == key].sort_values("sent_at").highest
        assert (
            running_max.tolist()
            == np.maximum.accumulate(np.arange(size) * 37 % 97 + 1).tolist()
        )


@pytest.mark.parametrize(
    ("query", "column", "n_others"),
    [
        (user_rules.ping_jitter, "rtt_ms", {1: 0, 2: 0}),
        (user_rules.connection_silences, "at", GROUP_SIZES),
        (user_rules.slow_reader_backlog, "n_bytes", {1: 1, 2: 1}),
    ],
)
def test_custom_aggregator_applies_to_small_and_hot_groups(
    spark, small_and_hot, query, column, n_others
):
    def compute_checksum(size):
        positions = np.arange(size)
        start_us = np.datetime64(at(), "us").astype(np.int64)
        values = (
            start_us + positions * 1_000_000
            if column == "at"
            else positions * 37 % 97 + 1
        )
        return int(values % 1_009 @ positions)

    expected = [
        (key, n_others[key], compute_checksum(size), size > 10)
        for key, size in GROUP_SIZES.items()
    ]
    assert_same_rows(
        query(spark, small_and_hot, OrderedChecksum(column)).collect(), expected
    )


def aggregate_slices(aggregator, slices):
    result = NextPass(None)
    while isinstance(result, NextPass):
        summaries = (
            aggregator.summarize(result.question, *tables) for tables in slices
        )
        result = aggregator.finish(result.question, reduce(aggregator.merge, summaries))
    return [column[0] for column in result.values()]


@settings(database=None, derandomize=True, deadline=None)
@given(
    st.lists(st.floats(-1e9, 1e9, allow_subnormal=False), min_size=1), st.integers(1, 5)
)
def test_median_absolute_deviation_is_exact_with_small_summary_size(values, n_slices):
    slices = [[{"rtt_ms": part}] for part in np.array_split(np.array(values), n_slices)]
    median = np.median(values)
    expected = [len(values), median, np.median(np.abs(np.array(values) - median))]
    assert aggregate_slices(group_rules.MedianAndDeviation(4), slices) == pytest.approx(
        expected
    )


@settings(database=None, derandomize=True, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(1, 4)), min_size=1),
    st.integers(-1, 40),
    st.sets(st.integers(0, 30)),
)
def test_buffer_backlog_is_independent_of_slice_boundaries(
    chunks, close_step, boundaries
):
    """Compare with a simulation that drains half a byte per half-millisecond step."""
    half_bytes, backlog = 0, {}
    for step in range(-1, 41):
        half_bytes = max(half_bytes - 1, 0) + 2 * sum(
            size for arrival, size in chunks if arrival == step
        )
        backlog[step] = half_bytes
    peak_step = max(backlog, key=backlog.get)

    def make_slice(start, stop):
        steps, sizes = np.array(
            [c for c in sorted(chunks) if start <= c[0] < stop] + [(0, 0)]
        ).T
        close_steps = np.array([close_step] * (start <= close_step < stop), np.int64)
        connection = {"at": 500 * close_steps, "closed": close_steps == close_step}
        return connection, {"at": 500 * steps[:-1], "n_bytes": sizes[:-1]}

    slices = [make_slice(*span) for span in pairwise([-1, *sorted(boundaries), 41])]
    expected = [
        (backlog[peak_step] + 1) // 2,
        500 * peak_step,
        (backlog[close_step] + 1) // 2,
    ]
    assert aggregate_slices(group_rules.ConstantRateBuffer(), slices) == expected
