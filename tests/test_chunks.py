import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from relaylens.jobs import payloads
from relaylens.operators import chunks
from relaylens.sources.tables import read_chunks_for_aggregation, read_distinct_chunks
from tests.compare import assert_same_rows


def make_chunks_df(spark, rows):
    return spark.createDataFrame(rows, "id BIGINT, seq BIGINT, chunk BINARY")


def split(spark, contents, **options):
    payloads_df = spark.createDataFrame(
        list(enumerate(contents)), "id BIGINT, payload BINARY"
    )
    return chunks.split_payloads(payloads_df, ["id"], "payload", **options)


def concat_parts(parts_df):
    contents = {}
    for part in parts_df.orderBy("id", "block_no", "part_no").collect():
        contents[part.id] = contents.get(part.id, b"") + part.payload
    return contents


def test_splits_payloads_at_default_chunk_size_boundary(spark):
    chunk_rows = split(spark, [None, b"", b"x" * 65_536, b"x" * 65_537]).collect()
    assert_same_rows(
        [(row.id, row.seq, len(row.chunk)) for row in chunk_rows],
        [(1, 0, 0), (2, 0, 65_536), (3, 0, 65_536), (3, 1, 1)],
    )


def test_rejects_chunk_size_below_one(spark):
    with pytest.raises(ValueError, match="at least one byte"):
        split(spark, [b"x"], size=0)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(st.binary(max_size=200), min_size=10, max_size=20), st.integers(1, 5))
def test_split_and_assemble_round_trip(spark, contents, size):
    contents = [*contents, "é🙂".encode() * 60]
    chunks_df = split(spark, contents, size=size)
    parts_df = chunks.assemble_parts(
        chunks_df.union(chunks_df).repartition(3), ["id"], 11, block_chunks=7
    )
    assert concat_parts(parts_df) == dict(enumerate(contents))


@pytest.mark.parametrize("limits", [(1, 1), (1, 2), (1, 1_000), (200, 2), ()])
def test_streams_stop_at_first_end_marker_regardless_of_part_boundaries(spark, limits):
    streams = {
        1: [(0, b"ab"), (1, b""), (2, b"cd"), (7, b"")],
        2: [(0, b"")],
        3: [(0, b"a"), (2, b"c"), (3, b"")],
        4: [(0, b"a"), (1, b"b"), (2, b"c")],
        5: [(-1, b"z"), (1, b"b"), (2, b"")],
    }
    chunks_df = make_chunks_df(
        spark, [(key, *row) for key, stream in streams.items() for row in stream]
    )
    summary_df = chunks.describe_payloads(
        chunks.assemble_parts(chunks_df, ["id"], *limits), ["id"]
    )
    expected = [
        (1, 1, b"ab", True, True),
        (2, 0, b"", True, True),
        (3, 2, b"ac", True, False),
        (4, 3, b"abc", False, False),
        (5, 2, b"zb", True, False),
    ]
    assert_same_rows(
        summary_df.collect(),
        [
            (key, n, len(data), hashlib.md5(data).hexdigest(), *flags)
            for key, n, data, *flags in expected
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_long_stream_has_bounded_parts_and_full_payload_checksum(spark):
    data = random.Random(1).randbytes(300_000)
    parts_df = chunks.assemble_parts(
        split(spark, [data], size=10), ["id"], 20, block_chunks=5
    )
    assert max(len(part.payload) for part in parts_df.collect()) == 20
    [summary] = chunks.describe_payloads(parts_df, ["id"]).collect()
    assert summary.payload_md5 == hashlib.md5(data).hexdigest()


def test_large_sequence_gap_is_reported_as_single_range(spark):
    max_seq = 2**63 - 1
    chunks_df = make_chunks_df(
        spark,
        [(1, -5, b"x"), (1, 2, b"x"), (1, max_seq, b"x"), (2, 1, b""), (2, 9, b"x")],
    )
    assert_same_rows(
        chunks.find_missing_ranges(chunks_df, ["id"]).collect(),
        [(1, 0, 1, 2), (1, 3, max_seq - 1, max_seq - 3), (2, 0, 0, 1)],
    )


def test_rerun_overwrites_stored_chunks(spark, data_folder, tmp_path):
    data_dir = data_folder(payloads=[{"payload_id": 1, "payload": b"abcde"}])
    payloads.payload_chunks(spark, data_dir, str(tmp_path), size=1)
    payloads.payload_chunks(spark, data_dir, str(tmp_path), size=3)
    stored_df = spark.read.parquet(str(tmp_path / "payload_chunks"))
    assert_same_rows(stored_df.collect(), [(1, 0, b"abc"), (1, 1, b"de")])


def test_packed_deduplication_matches_plain_deduplication(spark, awkward_data):
    columns = ["app_id", "read_at", "n_bytes"]
    assert_same_rows(
        read_chunks_for_aggregation(spark, awkward_data, *columns).collect(),
        read_distinct_chunks(spark, awkward_data, *columns).collect(),
    )
