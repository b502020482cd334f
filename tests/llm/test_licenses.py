import random
import re
from itertools import pairwise

import pytest

from relaylens.llm.license_texts import LICENSE_TEMPLATES
from relaylens.llm.licenses import LicensePatterns, find_matching_blocks, scan_licenses
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_filtered_search_matches_brute_force(spark, threshold):
    rng = random.Random(1)

    def generate_letters(size):
        return " ".join(rng.choices("abcdefg", [9, 5, 3, 2, 1, 1, 1], k=size))

    patterns = LicensePatterns(
        {},
        {generate_letters(rng.randint(3, 12)): f"t{n}" for n in range(15)},
        threshold,
    )
    rows = [(doc_id, generate_letters(rng.randrange(90))) for doc_id in range(60)]
    expected = []
    for doc_id, text in rows:
        for start in range(
            0, len(bigrams := list(pairwise(tokenize(text)))), patterns.stride
        ):
            block_bigrams = set(bigrams[start : start + 2 * patterns.stride])
            for template, label in patterns.templates.items():
                template_bigrams = set(pairwise(tokenize(template)))
                if (
                    containment := len(template_bigrams & block_bigrams)
                    / len(template_bigrams)
                ) >= threshold:
                    expected.append((doc_id, start, template, label, containment))
    assert len(expected) > 50
    assert_same_rows(
        find_matching_blocks(documents(spark, rows), patterns).collect(), expected
    )


def test_counts_phrases_and_detects_reworded_notices(spark):
    notice = next(
        text for text in LICENSE_TEMPLATES if text.startswith("Redistribution")
    )
    rows = [
        (1, "CC BY-NC, cc_by_nc; released UNDER the\nMIT license."),
        (2, "under the mit licenses, or the Apache License Version 20"),
        (
            3,
            f"{generate_text(1, 55)} {notice.replace('permitted', 'allowed')} {generate_text(2, 50)}",
        ),
        (4, "under the mit"),
        (5, "license. All rights reserved."),
    ]
    assert_same_rows(
        scan_licenses(
            documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
        ).collect(),
        [
            (1, 11, 3, 0, 7, ["cc-by-nc", "mit"], ["cc-by-nc", "mit"], 1.0),
            (2, 10, 0, None, None, [], [], 0.0),
            (3, 126, 0, None, None, [], ["bsd"], 0.9),
            (4, 3, 0, None, None, [], [], 0.0),
            (5, 4, 0, None, None, [], ["all-rights-reserved"], 1.0),
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    expected = [
        (doc_id, len(tokenize(text)), 0, None, None, [], [], 0.0)
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_same_rows(scan_licenses(odd_docs).collect(), expected)
    assert scan_licenses(no_docs).collect() == []


@pytest.mark.parametrize(
    "given",
    [({}, {"word": "x"}), ({"?": "x"}, LICENSE_TEMPLATES), ({}, LICENSE_TEMPLATES, 0)],
)
def test_rejects_invalid_license_patterns(given):
    with pytest.raises(ValueError):
        LicensePatterns(*given)
