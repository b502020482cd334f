"""Test that skew-aware operators match Spark's built-ins and spread hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    cume_dist,
    dense_rank,
    desc,
    explode,
    first,
    lag,
    last,
    lead,
    lit,
    nth_value,
    ntile,
    percent_rank,
    rank,
    row_number,
    when,
)

from relaylens.functions.clock import time_bucket_start
from relaylens.functions.numbers import quotient
from relaylens.operators import joins, windows
from relaylens.operators.ranking import filter_top_n_candidates, page, with_ranks
from relaylens.operators.sequences import (
    concat_in_order,
    explode_range,
    with_trailing_sums,
)
from relaylens.operators.skew import Salts, Slices
from relaylens.plans.explain import get_physical_plan
from relaylens.session import scoped_settings
from tests.compare import assert_same_rows


@pytest.fixture
def readings(spark):
    """Return a DataFrame with two hot keys (one of them null) and long runs of null values."""
    rng = random.Random(1)
    base_rows = [
        (n, rng.choice(["hot", "hot", None, f"k{n % 40}"]), rng.randrange(12))
        for n in range(400)
    ]
    rows = [
        (*row, None if row[2] in (0, 1, 5, 6, 7, 11) else row[0] % 9)
        for row in base_rows
    ]
    return spark.createDataFrame(
        rows, "id BIGINT, key STRING, time BIGINT, value BIGINT"
    )


@pytest.fixture
def a_third_hot(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5_000 + 1)
    return spark.range(600_000).select("id", key.alias("key"), lit(7).alias("time"))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "whole table"])
def test_measures_match_builtin_window_functions(readings, keys):
    window = Window.partitionBy(*keys).orderBy("time", "id")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    running = window.rowsBetween(start, 0)
    unbounded = window.rowsBetween(start, end)
    pairs = [
        (windows.RowNumber(), row_number().over(window)),
        (windows.RunningSum("value"), coalesce(F.sum("value").over(running), lit(0))),
        (windows.GroupSum("value"), F.sum("value").over(unbounded)),
        (
            windows.PrecedingMax("value"),
            F.max("value").over(window.rowsBetween(start, -1)),
        ),
        (windows.Lag("value"), lag("value").over(window)),
        (windows.Lead("value"), lead("value").over(window)),
        (windows.ForwardFill("value"), last("value", True).over(running)),
        (
            windows.BackwardFill("value"),
            first("value", True).over(window.rowsBetween(0, end)),
        ),
        (windows.NthNonNull("value", 12), nth_value("value", 12, True).over(unbounded)),
        (windows.MovingAverage("id", 30), avg("id").over(window.rowsBetween(-29, 0))),
    ]
    assert Slices.sampled_from(readings, keys, ["time", "id"]).cut_count > 10
    measures = {f"m{n}": measure for n, (measure, _) in enumerate(pairs)}
    assert_same_rows(
        windows.apply_windows(readings, keys, ["time", "id"], measures).collect(),
        readings.select("*", *(builtin for _, builtin in pairs)).collect(),
    )


@pytest.mark.usefixtures("as_if_large")
def test_ranks_match_builtins_when_ties_span_slices(readings):
    by_value = Window.partitionBy("key").orderBy("value")
    total_order = by_value.orderBy("value", "id")
    expected = [row_number().over(total_order), ntile(7).over(total_order)]
    expected += [
        fn().over(by_value) for fn in (rank, dense_rank, percent_rank, cume_dist)
    ]
    assert_same_rows(
        with_ranks(readings, ["key"], col("value"), "id", tiles=7).collect(),
        readings.select("*", *expected).collect(),
    )


@pytest.mark.usefixtures("as_if_large")
def test_concat_preserves_order_across_all_null_slices(readings):
    text_df = readings.withColumn("text", col("value").cast("string")).replace(
        "0", "", "text"
    )
    items_by_key = {row.key: [] for row in text_df.collect()}
    for row in text_df.dropna(subset="text").orderBy("time", "id").collect():
        items_by_key[row.key].append(row.text)
    assert_same_rows(
        concat_in_order(text_df, ["key"], ["time", "id"], "text", ",").collect(),
        [(key, ",".join(items)) for key, items in items_by_key.items()],
    )


def test_only_hot_key_is_split_even_when_all_times_tie(a_third_hot):
    slices = Slices.sampled_from(a_third_hot, ["key"], ["time", "id"])
    slice_sizes_df = a_third_hot.groupBy("key", slices.number()).count()
    assert len(slices.hot_groups) == 1
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 600_000 / 10


def test_only_hot_key_is_salted(a_third_hot):
    salts = Salts.sampled_from(a_third_hot, ["key"], ["id"])
    bucket_sizes_df = a_third_hot.groupBy("key", salts.one()).count()
    assert len(salts.pieces) == 1
    assert bucket_sizes_df.agg(F.max("count")).first()[0] < 600_000 / 16


def test_split_point_count_scales_with_shuffle_partitions_not_rows(spark):
    for partitions in (2, 16):
        with scoped_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
            assert (
                Slices.sampled_from(spark.range(20_000_000), [], ["id"]).cut_count
                == 4 * partitions
            )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_builtin_join(spark, readings, how):
    labels = [("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("unused", 5)]
    lookup_df = spark.createDataFrame(labels, "key STRING, label INT")
    actual = joins.lookup_join(readings, lookup_df, ["key"], ["id"], how)
    assert "_salt" in get_physical_plan(
        actual
    ) and "Broadcast" not in get_physical_plan(actual)
    assert_same_rows(actual.collect(), readings.join(lookup_df, "key", how).collect())


def test_lookup_join_rejects_full_join_and_mismatched_key_types(readings):
    with pytest.raises(ValueError, match="full"):
        joins.lookup_join(readings, readings, ["key"], ["id"], "full")
    with pytest.raises(TypeError, match="same types"):
        joins.lookup_join(
            readings, readings.select(col("time").cast("int")), ["time"], ["id"]
        )


@pytest.mark.usefixtures("as_if_large")
def test_asof_join_matches_brute_force_search(spark, readings):
    offers = [
        ("hot", 3, 1),
        ("hot", 3, 2),
        ("hot", 10, 0),
        ("hot", None, 9),
        (None, 0, 3),
        ("k1", 5, 4),
    ]
    offers_df = spark.createDataFrame(offers, "key STRING, since BIGINT, offer BIGINT")

    def get_latest_offer(row):
        matches = [
            o[1:]
            for o in offers
            if None not in o and o[0] == row.key and o[1] <= row.time
        ]
        return max(matches, default=(None, None))

    assert_same_rows(
        joins.join_asof(
            readings, offers_df, ["key"], "time", "since", "id", "offer"
        ).collect(),
        [(*row, *get_latest_offer(row)) for row in readings.collect()],
    )


def test_range_join_matches_nested_loop_join(spark, readings):
    bounds = [(-9, 0), (0, 11), (3, 3), (4, 7), (8, 2), (None, 5)]
    ranges_df = spark.createDataFrame(bounds, "low BIGINT, high BIGINT")
    actual = joins.join_ranges(
        readings, ranges_df, "time", "low", "high", lambda n: quotient(n, 4), ["id"]
    )
    expected = readings.join(ranges_df, col("time").between(col("low"), col("high")))
    assert_same_rows(actual.collect(), expected.collect())


def test_explode_range_is_contiguous_across_blocks(spark):
    df = spark.createDataFrame(
        [(-3, 9_000), (5, 4), (None, None)], "first BIGINT, last BIGINT"
    )
    rows = explode_range(df, "first", "last", "n").collect()
    assert sorted(row.n for row in rows) == list(range(-3, 9_001))


@pytest.mark.usefixtures("as_if_large")
def test_trailing_sums_match_builtin_range_frame(readings):
    df = readings.withColumn("at", time_bucket_start("time", 1))
    window = Window.partitionBy("key").orderBy("time").rangeBetween(-3, 0)
    assert_same_rows(
        with_trailing_sums(
            df, ["key"], "at", ["id"], 3, {"sum": col("value")}
        ).collect(),
        df.select("*", coalesce(F.sum("value").over(window), lit(0))).collect(),
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("count", [1, 45, 399, 1_000])
def test_top_n_candidates_cover_page_despite_ties_and_duplicates(
    readings, count, descending
):
    duplicated_df = readings.select("*", explode(lit([0] * 5))).drop("col")
    order = [desc("time") if descending else asc("time"), "id"]
    candidates = filter_top_n_candidates(
        duplicated_df, "time", "id", count, descending
    ).distinct()
    assert_same_rows(
        page(candidates, order, count).collect(), page(readings, order, count).collect()
    )
    assert candidates.count() <= 2 * count + 60
