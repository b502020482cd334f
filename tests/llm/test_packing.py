import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from relaylens.llm import bpe
from relaylens.llm.packing import (
    PackingConfig,
    pack_best_fit,
    pack_documents,
    build_packed_sequences,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def reference_best_fit(pieces, config):
    """Yield each piece's best-fit bin and offset by brute force, checking every bin."""
    bins = []
    for size, source, cluster in pieces:
        bin_loads = [sum(piece[0] for piece in bin_pieces) for bin_pieces in bins]
        candidate_bins = [
            bin_id
            for bin_id, bin_pieces in enumerate(bins)
            if bin_loads[bin_id] + size <= config.capacity
            and (
                source is None
                or sum(piece[1] == source for piece in bin_pieces) < config.per_source
            )
            and (cluster is None or all(piece[2] != cluster for piece in bin_pieces))
        ]
        bin_id = max(candidate_bins, key=bin_loads.__getitem__, default=len(bins))
        if not candidate_bins:
            bins.append([])
        bins[bin_id].append((size, source, cluster))
        yield bin_id, bin_loads[bin_id] if candidate_bins else 0


def group_by_bin(plan):
    pieces_by_bin = defaultdict(list)
    for piece in sorted(
        (row for row in plan if row.n_tokens), key=lambda row: row.bin_offset
    ):
        pieces_by_bin[piece.bin_id].append(piece)
    return list(pieces_by_bin.values())


def assert_valid_packing(plan, config):
    for bin_pieces in group_by_bin(plan):
        offsets = [0, *accumulate(piece.n_tokens for piece in bin_pieces)]
        assert [piece.bin_offset for piece in bin_pieces] == offsets[:-1]
        assert {piece.bin_tokens for piece in bin_pieces} == {offsets[-1]} and offsets[
            -1
        ] <= config.capacity
        assert len({piece.cluster for piece in bin_pieces}) == len(bin_pieces)
        source_counts = Counter(piece.source for piece in bin_pieces if piece.source)
        assert max(source_counts.values(), default=0) <= config.per_source


@pytest.mark.parametrize("per_source", [1, 3])
def test_assigns_each_piece_to_best_fit_bin_without_conflicts(per_source):
    rng = random.Random(1)
    config = PackingConfig(50, per_source)
    pieces = [
        (
            rng.randint(1, 30),
            rng.choice([0, 0, 1, 2, None]),
            rng.choice([None, *range(9)]),
        )
        for _ in range(400)
    ]
    assert pack_best_fit(*zip(*pieces), config) == list(
        reference_best_fit(pieces, config)
    )


def test_spreads_hot_source_and_duplicates_with_high_bin_utilization(spark, vocabulary):
    rows = [
        (
            n,
            generate_text(n, 3 + n * n % 97) if n % 10 else "a copy",
            f"s{n % 17}" if n % 3 else "hot",
        )
        for n in range(900)
    ]
    docs = documents(spark, rows)
    config = PackingConfig(256, shard_pieces=400)
    plan = pack_documents(docs, vocabulary, config).collect()
    assert_valid_packing(plan, config)
    assert sum(piece.n_tokens for piece in plan) > 0.95 * config.capacity * len(
        group_by_bin(plan)
    )
    assert set(
        pack_documents(docs.repartition(5), vocabulary, config).collect()
    ) == set(plan)


def test_sequences_contain_every_token_once_and_in_order(spark, vocabulary):
    docs = documents(spark, [(n, generate_text(n, n)) for n in range(1, 60)])
    config = PackingConfig(64, 2, 50)
    sequences = {
        row.bin_id: row
        for row in build_packed_sequences(docs, vocabulary, config).collect()
    }
    reconstructed_ids = defaultdict(list)
    for piece in (
        pack_documents(docs, vocabulary, config).orderBy("token_start").collect()
    ):
        sequence = sequences[piece.bin_id]
        assert (piece.doc_id, piece.bin_offset) in zip(
            sequence.doc_ids, sequence.offsets
        )
        reconstructed_ids[piece.doc_id] += sequence.ids[piece.bin_offset :][
            : piece.n_tokens
        ]
    assert reconstructed_ids == dict(bpe.encode(docs, vocabulary).collect())
    assert sum(len(row.ids) for row in sequences.values()) == sum(
        map(len, reconstructed_ids.values())
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, vocabulary):
    plan = pack_documents(odd_docs, vocabulary).collect()
    assert_valid_packing(plan, PackingConfig())
    first_pieces = [piece for piece in plan if piece.token_start == 0]
    assert len(first_pieces) == len({row[:2] for row in make_edge_case_rows()})
    assert sum(piece.n_tokens for piece in plan) == sum(
        piece.doc_tokens for piece in first_pieces
    )
    assert {piece.doc_id for piece in plan if piece.bin_id is None} == {1, 2, None}
    assert pack_documents(no_docs, vocabulary).collect() == []
