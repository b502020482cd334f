"""Tests for BPE encoding and decoding. The malformed texts are synthetic."""

import os
import random

import pytest
import tiktoken

from relaylens.llm import bpe
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows


def assert_matches_tiktoken(docs, rows, vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens) if token}
    reference_encoding = tiktoken.Encoding(
        "t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = [
        (doc_id, reference_encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect(), expected
    )


@pytest.mark.parametrize(
    "file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, file):
    vocabulary = bpe.Vocabulary.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file)
    )
    rng = random.Random(1)
    fragments = [
        *"   \n\t\r\0\x1c\x85\xa0 　aéĀ▁中🙂1²!",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
        "<unk>",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 30)) for n in range(1_500)]
    texts.append(
        "\n".join(token.decode(errors="ignore") for token in vocabulary.tokens)
    )
    texts.append(" ".join(f"a{chr(code_point)}1" for code_point in range(0x800)))
    rows = list(enumerate(texts))
    assert_matches_tiktoken(documents(spark, rows), rows, vocabulary)


def test_supports_rank_gaps_and_tokens_unreachable_by_merges(spark):
    vocabulary = bpe.Vocabulary(
        [*(bytes([n]) for n in range(256)), b"", b"aa", b"xyz", b"aaa"]
    )
    rows = list(enumerate(["aaaaa", "xyz", "xyzx xyz"]))
    assert_matches_tiktoken(documents(spark, rows), rows, vocabulary)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, vocabulary):
    assert_matches_tiktoken(odd_docs, make_edge_case_rows(), vocabulary)
    assert_matches_tiktoken(no_docs, [], vocabulary)


def test_invalid_utf8_round_trips(spark, vocabulary):
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF20C3' AS STRING) AS text")
    assert (
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary).first().decoded
        == b"a\xff \xc3"
    )


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary([b"a"])
