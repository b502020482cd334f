import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from relaylens.llm.substring_dedup import ShardingConfig, find_repeats, remove_repeats
from relaylens.llm.suffix_arrays import build_lcp_array, build_suffix_array
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def reference_repeats(rows, width):
    """Find repeated spans by brute force, tracking every byte window seen in corpus order."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removal_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id, text] = (doc_id, len(data), spans, kept_bytes)
    return [results[row[:2]] for row in rows]


def collect_repeats(docs, *options):
    rows = find_repeats(docs, *options).collect()
    return [
        (doc_id, size, list(map(tuple, spans)), kept_bytes)
        for doc_id, size, spans, kept_bytes in rows
    ]


@settings(database=None, derandomize=True, deadline=None)
@given(
    st.one_of(st.binary(), st.text("\0ab").map(str.encode)),
    st.integers(1, 9),
    st.integers(1, 40),
)
def test_suffix_and_lcp_arrays_match_reference(pattern, n_repeats, limit):
    data = pattern * n_repeats
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text)
    suffixes = [data[start:] for start in suffix_array]
    assert suffixes == sorted(data[start:] for start in range(len(data)))
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(text, suffix_array, limit).tolist() == [
        min(n, limit) for n in lcp_lengths
    ]


@pytest.mark.parametrize(
    ("width", "sharding"),
    [
        (100, ShardingConfig()),
        (100, ShardingConfig(300, 3)),
        (24, ShardingConfig(200, 50)),
        (1, ShardingConfig(500, 5)),
    ],
)
def test_results_do_not_depend_on_shards_or_salts(spark, width, sharding):
    rng = random.Random(width)
    shared_passages = [
        generate_text(1, 90),
        generate_text(2, 25),
        "ab" * 200,
        "é" * 150,
        "\0" * 130,
    ]

    def sample_fragment():
        passage = rng.choice([*shared_passages, generate_text(rng.getrandbits(30), 20)])
        return passage[rng.randrange(20) : rng.randrange(20, len(passage) + 1)]

    texts = [
        "".join(sample_fragment() for _ in range(rng.randrange(5))) for _ in range(90)
    ]
    rows = list(zip(rng.sample(range(-500, 500), 120), texts + texts[:10] * 3))
    actual = collect_repeats(documents(spark, rows), width, sharding)
    assert_same_rows(actual, reference_repeats(rows, width))


def test_default_minimum_repeat_length_is_100_bytes(spark):
    passage = random.Random(1).randbytes(50).hex()
    rows = [(3, f"({passage[:99]})"), (2, f"[{passage}]"), (1, f"<{passage}>")]
    spans_by_doc = {
        doc_id: spans for doc_id, _, spans, _ in collect_repeats(documents(spark, rows))
    }
    assert spans_by_doc == {1: [], 2: [(1, 101)], 3: []}


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows(odd_docs):
    assert_same_rows(
        collect_repeats(odd_docs), reference_repeats(make_edge_case_rows(), 100)
    )


def test_empty_input(no_docs):
    assert find_repeats(no_docs).collect() == []


def test_removal_respects_utf8_character_boundaries(spark):
    """The characters next to the passage differ between documents but share some UTF-8 bytes."""
    passage = generate_text(1, 30)
    rows = [(1, f"é{passage}🙂"), (2, f"ĩ{passage}🙃"), (3, passage), (4, None)]
    cleaned = remove_repeats(documents(spark, rows)).select("doc_id", "text", "n_chars")
    expected = [
        (1, rows[0][1], len(passage) + 2),
        (2, "ĩ🙃", 2),
        (3, "", 0),
        (4, None, None),
    ]
    assert_same_rows(cleaned.collect(), expected)
