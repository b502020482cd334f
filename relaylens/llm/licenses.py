"""License detection using an exact set containment join between text blocks and templates.

A token is a word bigram. A block *contains* a template if it includes at least a ``threshold``
fraction of the template's distinct tokens. With both sets sorted by ascending corpus frequency, a
matching pair must share a token in the template's prefix (prefix filter), and enough tokens must
follow the first shared token on both sides (positional filter; Xiao et al., 2008). Only candidate
pairs that pass these filters are verified.

Words are runs of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
"""

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_union,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    from_json,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    when,
)

from relaylens.llm.blocks import Strings, to_list_array, map_text_blocks
from relaylens.llm.documents import IDENTITY_COLUMNS, doc_id, identity, to_utf8_bytes
from relaylens.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES
from relaylens.plans.lineage import materialize

_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_SCAN_SCHEMA = """n_words BIGINT, places ARRAY<STRUCT<word: BIGINT, item: BIGINT>>,
    hits ARRAY<STRUCT<word: BIGINT, item: BIGINT>>"""


@dataclass(frozen=True)
class LicensePatterns:
    """Exact-match ``phrases`` and fuzzy-match ``templates``, each mapped to a license label."""

    phrases: Mapping[str, str]
    templates: Mapping[str, str]
    threshold: float = 0.8

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        if min(map(len, map(_split_words, self.phrases)), default=1) < 1:
            raise ValueError("A phrase needs a word")
        if min(map(len, map(_split_words, self.templates)), default=0) < 2:
            raise ValueError("There must be templates, each of two words or more")

    @cached_property
    def tokens(self) -> dict[tuple[bytes, bytes], int]:
        """Map each template token to an id. Other tokens cannot contribute to containment."""
        bigrams = chain.from_iterable(
            pairwise(_split_words(text)) for text in self.templates
        )
        return {
            bigram: token_id for token_id, bigram in enumerate(dict.fromkeys(bigrams))
        }

    @cached_property
    def stride(self) -> int:
        """Block stride in tokens. Blocks are two strides long, so any notice fits in one block."""
        return math.ceil(
            max(len(_split_words(text)) for text in self.templates) / self.threshold
        )


def scan_licenses(docs: DataFrame, notices: LicensePatterns | None = None) -> DataFrame:
    """Return the license labels detected in each row.

    ``n_base`` is the number of exact phrase matches; ``first_word`` and ``last_word`` are their
    minimum and maximum start positions, or null if there are none. ``base_labels`` holds the labels
    of matched phrases, and ``labels`` adds those of matched templates; both are sorted arrays.
    ``score`` is 1 if a phrase matches, otherwise the highest containment that meets the threshold,
    otherwise 0. Null or empty text scores 0.
    """
    notices = notices or LicensePatterns(LICENSE_PHRASES, LICENSE_TEMPLATES)
    scanned = _scan_documents(docs, notices)
    # Materialize before the join; otherwise Spark can neither estimate its size nor split it.
    template_matches = materialize(
        _join_templates(scanned, notices)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            collect_set("label").alias("contained"),
            F.max("containment").alias("containment"),
        )
    )
    labels = lit(list(notices.phrases.values())).cast("array<string>")
    base_labels = array_distinct(
        transform("places", lambda match: get(labels, match["item"]))
    )
    return scanned.join(template_matches, IDENTITY_COLUMNS, "left").select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        sort_array(base_labels).alias("base_labels"),
        sort_array(array_union(base_labels, coalesce("contained", base_labels))).alias(
            "labels"
        ),
        coalesce(when(size("places") > 0, 1.0), "containment", lit(0.0)).alias("score"),
    )


def find_matching_blocks(
    docs: DataFrame, notices: LicensePatterns | None = None
) -> DataFrame:
    """Return ``doc_id``, ``first_word``, ``template``, ``label`` and ``containment`` per match.

    Blocks overlap by half, so a notice usually matches two blocks. Duplicate rows count once.
    """
    notices = notices or LicensePatterns(LICENSE_PHRASES, LICENSE_TEMPLATES)
    return _join_templates(_scan_documents(docs, notices), notices).drop(
        *IDENTITY_COLUMNS
    )


def _scan_documents(docs: DataFrame, notices: LicensePatterns) -> DataFrame:
    """Find phrase matches (``places``) and template token matches (``hits``) in a single pass."""
    phrases = [_split_words(phrase) for phrase in notices.phrases]
    tokens = list(notices.tokens)
    vocabulary = list(dict.fromkeys(chain(*phrases, *tokens)))
    word_to_id = {word: word_id for word_id, word in enumerate(vocabulary)}
    patterns = {
        name: [[word_to_id[word] for word in words] for words in ngrams]
        for name, ngrams in (("places", phrases), ("hits", tokens))
    }

    def scan_batch(texts: Strings) -> dict:
        words, offsets = texts.lower().split(_SEPARATORS)
        word_ids = pc.index_in(
            words.to_arrow(), pa.array(vocabulary, pa.large_binary())
        )
        word_ids = word_ids.fill_null(-1).to_numpy()
        matches = {
            name: _find_occurrences(word_ids, offsets, ngrams)
            for name, ngrams in patterns.items()
        }
        return {"n_words": np.diff(offsets), **matches}

    input_df = docs.select(doc_id(), *identity(), to_utf8_bytes().alias("text"))
    return materialize(map_text_blocks(input_df, scan_batch, _SCAN_SCHEMA, 1 << 20))


def _find_occurrences(
    word_ids: np.ndarray, offsets: np.ndarray, ngrams: list[list[int]]
) -> pa.Array:
    """Return each text's n-gram matches as (``word``: start position, ``item``: n-gram index)."""
    candidates = np.flatnonzero(word_ids >= 0)
    words_remaining = (
        offsets[np.searchsorted(offsets, candidates, "right")] - candidates
    )
    first_word_ids = word_ids[candidates]
    matches = [np.empty((2, 0), np.int64)]
    for ngram_id, ngram in enumerate(ngrams):
        starts = candidates[
            (first_word_ids == ngram[0]) & (words_remaining >= len(ngram))
        ]
        for shift, word_id in enumerate(ngram[1:], 1):
            starts = starts[word_ids[starts + shift] == word_id]
        matches.append([starts, np.full(len(starts), ngram_id)])
    matches = np.concatenate(matches, axis=1)
    starts, ngram_ids = matches[:, np.argsort(matches[0], kind="stable")]
    relative_starts = starts - offsets[np.searchsorted(offsets, starts, "right") - 1]
    occurrences = pa.StructArray.from_arrays(
        [relative_starts, ngram_ids], ["word", "item"]
    )
    return to_list_array(occurrences, np.searchsorted(starts, offsets))


def _join_templates(scanned: DataFrame, notices: LicensePatterns) -> DataFrame:
    block_start = col("word") - col("word") % notices.stride
    overlapping_starts = array(
        block_start, greatest(block_start - notices.stride, lit(0))
    )
    blocks = materialize(
        scanned.select("doc_id", *IDENTITY_COLUMNS, inline("hits"))
        .withColumn("first_word", explode(overlapping_starts))
        .groupBy("doc_id", *IDENTITY_COLUMNS, "first_word")
        .agg(collect_set("item").alias("tokens"))
    )
    # Safe to collect: at most one row per template token, regardless of corpus size.
    frequency = dict(blocks.select(explode("tokens")).groupBy("col").count().collect())
    counts = [frequency.get(token, 0) for token in notices.tokens.values()]
    ranks = np.argsort(np.argsort(counts, kind="stable")).tolist()
    rank_lookup = from_json(lit(str(ranks)), "ARRAY<BIGINT>")
    sorted_ranks = sort_array(
        transform("tokens", lambda token: get(rank_lookup, token))
    )

    prefix_index = scanned.sparkSession.createDataFrame(
        _build_prefix_index(notices, ranks)
    )
    min_overlap = col("needed")
    length_filter = size("tokens") >= min_overlap
    positional_filter = size("tokens") - col("position") >= min_overlap
    is_first_match = ~arrays_overlap(
        "tokens", F.slice("wanted", 1, col("wanted_position"))
    )
    return (
        blocks.withColumn("tokens", sorted_ranks)
        .select("*", posexplode("tokens").alias("position", "token"))
        .join(broadcast(prefix_index), "token")
        .filter(
            length_filter
            & positional_filter
            & is_first_match
            & (_count_token_overlap() >= min_overlap)
        )
        .withColumn("containment", _count_token_overlap() / size("wanted"))
        .select(
            "doc_id",
            *IDENTITY_COLUMNS,
            "first_word",
            "template",
            "label",
            "containment"
        )
    )


def _count_token_overlap() -> Column:
    return size(array_intersect("tokens", "wanted"))


def _build_prefix_index(notices: LicensePatterns, ranks: list[int]) -> pa.Table:
    """Index each template by its rarest tokens; a matching block must contain at least one."""
    rows = []
    for template, label in notices.templates.items():
        token_ranks = sorted(
            {
                ranks[notices.tokens[bigram]]
                for bigram in pairwise(_split_words(template))
            }
        )
        min_overlap = math.ceil(Fraction(str(notices.threshold)) * len(token_ranks))
        fields = {
            "template": template,
            "label": label,
            "wanted": token_ranks,
            "needed": min_overlap,
        }
        for position, token in enumerate(
            token_ranks[: len(token_ranks) - min_overlap + 1]
        ):
            rows.append({"token": token, "wanted_position": position, **fields})
    return pa.Table.from_pylist(rows)


def _split_words(text: str) -> list[bytes]:
    return re.findall(b"[^%s]+" % re.escape(_SEPARATORS), text.encode().lower())
