import random
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest

from relaylens.llm import fingerprints
from relaylens.llm.blocks import Strings
from relaylens.llm.fingerprints import fingerprint, fingerprint_similarity
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def levels_of(*texts):
    return list(islice(fingerprints.parse_levels(Strings.of(pa.array(texts))), 16))


def test_phrase_length_is_bounded_and_levels_reduce_to_one_signature():
    rng, symbols = random.Random(1), [0]
    while len(symbols) < 20_000:
        symbols.append((symbols[-1] + rng.choice([1, 1, 1, 2, 128, 255])) % 256)
    levels = levels_of(bytes(symbols))
    assert set(np.diff(levels[0].firsts)[1:]) <= set(range(2, 11))
    assert [len(level.names) for level in levels if len(level.names) < 2][:2] == [1, 0]


def test_parsing_is_independent_of_other_texts_in_batch():
    rng = random.Random(1)
    texts = [bytes(rng.choices(b"aab\0\xff", k=n % 40)) for n in range(200)]
    batch_levels = levels_of(*texts)
    for i, text in enumerate(texts):
        for single_level, batch_level in zip(levels_of(text), batch_levels):
            text_slice = slice(*batch_level.offsets[i : i + 2])
            assert batch_level.names[text_slice].tolist() == single_level.names.tolist()


def test_interior_signatures_are_shift_invariant(spark):
    passage = generate_text(1, 500)
    prefixes = {n: generate_text(n + 2, 99)[:n] for n in (0, 1, 2, 3, 50, 333)}
    docs = documents(
        spark,
        [(n, prefix + passage + generate_text(n, 9)) for n, prefix in prefixes.items()],
    )
    interior_signatures = {n: set() for n in prefixes}
    for doc_id, start, signature in fingerprints.phrase_signatures(
        docs, level=3
    ).collect():
        if (
            300
            < (passage_offset := start - len(prefixes[doc_id].encode()))
            < len(passage) - 300
        ):
            interior_signatures[doc_id].add((passage_offset, signature))
    assert len(interior_signatures[0]) > 50 and all(
        signatures == interior_signatures[0]
        for signatures in interior_signatures.values()
    )


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 600)
    other_text = generate_text(2, 600)
    half = len(text) // 2
    pairs = [
        (text, variant)
        for variant in (
            text,
            text[half:] + text[:half],
            text[:half] + other_text[:half],
            other_text,
        )
    ]
    pairs_df = spark.createDataFrame(
        [*pairs, (text, None), ("", None)], "a STRING, b STRING"
    )
    similarities = [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]
    assert similarities[1:4] == pytest.approx([0.95, 0.33, 0], abs=0.15)
    assert (similarities[0], *similarities[4:]) == (1, 0, 1)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    fingerprint_rows = odd_docs.select("text", fingerprint("text")).collect()
    pairs = {(text or "", value) for text, value in fingerprint_rows}
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})
    assert set(dict(pairs)[""]) == {"0"}
    assert fingerprints.fingerprint_documents(odd_docs).count() == len(
        make_edge_case_rows()
    )
    assert (
        fingerprints.phrase_signatures(odd_docs).filter("doc_id IN (1, 2, 4)").isEmpty()
    )
    assert fingerprints.fingerprint_documents(no_docs).collect() == []
