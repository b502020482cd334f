"""Document quality classification with a factorisation machine.

Features are hashed words, structural text statistics and hashed metadata. The model learns a weight
for each feature as well as pairwise interactions, such as a word that is neutral in prose but
predictive in a short list.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, pmod, struct, xxhash64

from relaylens.llm.blocks import (
    WHITE_SPACE,
    Strings,
    to_list_array,
    count_per_list,
    hash_lists,
    map_text_blocks,
    sizes_to_offsets,
    is_run_start,
    offsets_to_parent_indices,
)
from relaylens.llm.documents import doc_id, select_training_examples, to_utf8_bytes
from relaylens.llm.factorisation import FactorisationMachine, SparseRows, TrainingConfig
from relaylens.llm.structure import CONTINUATION_BYTES, SYMBOLS, count_lines

WORD_BUCKETS = 1 << 13
METADATA_BUCKETS = 1 << 8

_BYTE_CLASSES = [
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.punctuation.encode(),
    SYMBOLS,
    CONTINUATION_BYTES,
]
_N_STATISTICS = len(_BYTE_CLASSES) + 10
# Each statistic is interpolated between its two nearest knots, so its effect can be non-linear.
_N_KNOTS = 6
_METADATA_FEATURE_OFFSET = _N_STATISTICS * _N_KNOTS
_WORD_FEATURE_OFFSET = _METADATA_FEATURE_OFFSET + METADATA_BUCKETS
_N_FEATURES = _WORD_FEATURE_OFFSET + WORD_BUCKETS


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the SQL expressions for its metadata features."""

    machine: FactorisationMachine
    metadata: Sequence[str]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    metadata: Sequence[str] = (),
    max_examples: int = 10_000,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a model on at most ``max_examples`` labelled documents, excluding the holdout set.

    Features are extracted on the executors and the model is fitted on the driver, which collects
    fewer than 9,000 features per example. Rows with the same id yield a single example. With no
    training examples, all scores are 0.5.
    """

    def featurize(texts: Strings, metadata_buckets: pa.Array) -> dict:
        rows = _extract_features(texts, metadata_buckets)
        return {
            "features": to_list_array(rows.features.astype(np.int16), rows.offsets),
            "values": to_list_array(rows.values, rows.offsets),
        }

    train_df = select_training_examples(
        _select_model_inputs(docs, metadata), labels, label_col, max_examples
    )
    feature_schema = "features ARRAY<SMALLINT>, values ARRAY<FLOAT>"
    examples = (
        map_text_blocks(train_df, featurize, feature_schema, arguments=["metadata"])
        .groupBy("doc_id", "label")
        .agg(F.min(struct("features", "values")).alias("row"))
        .select("doc_id", "label", "row.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features, values = (
        examples[name].combine_chunks() for name in ("features", "values")
    )
    rows = SparseRows(
        features.flatten().to_numpy(),
        values.flatten().to_numpy(),
        sizes_to_offsets(features.value_lengths().to_numpy()),
    )
    classifier = FactorisationMachine.fit(
        rows, examples["label"].to_numpy(), _N_FEATURES, training
    )
    return QualityModel(classifier, metadata)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the predicted probability of label 1, for each row.

    Null or empty text is scored from its all-zero statistics and its metadata. Null metadata is
    treated as a regular categorical value.
    """
    classifier = model.machine
    return map_text_blocks(
        _select_model_inputs(docs, model.metadata),
        lambda texts, buckets: {
            "score": classifier.probabilities(_extract_features(texts, buckets))
        },
        "score DOUBLE",
        arguments=["metadata"],
    )


def _select_model_inputs(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    buckets = (
        pmod(xxhash64(lit(expr), F.expr(expr)), METADATA_BUCKETS) for expr in metadata
    )
    hashed_metadata = array(*buckets).cast("array<bigint>")
    return docs.select(
        doc_id(), to_utf8_bytes().alias("text"), hashed_metadata.alias("metadata")
    )


def _extract_features(texts: Strings, metadata: pa.ListArray) -> SparseRows:
    words, offsets = texts.lower().split(WHITE_SPACE)
    hashes = (hash_lists(words.data, words.offsets) >> np.uint64(32)).view(np.int64)
    doc_word_keys = offsets_to_parent_indices(offsets) << 32 | hashes
    flat_indices, counts = np.unique(
        offsets_to_parent_indices(offsets) * _N_FEATURES
        + _WORD_FEATURE_OFFSET
        + hashes % WORD_BUCKETS,
        return_counts=True,
    )
    word_weights = np.sqrt(counts / np.diff(offsets)[flat_indices // _N_FEATURES])

    scaled_stats = _compute_text_statistics(texts, words, offsets, doc_word_keys).clip(
        0, 1
    ) * (_N_KNOTS - 1)
    lower_knot = np.minimum(scaled_stats.astype(np.int64), _N_KNOTS - 2)
    row_starts = np.arange(len(texts))[:, None] * _N_FEATURES
    lower_indices = (
        row_starts + np.arange(_N_STATISTICS) * _N_KNOTS + lower_knot
    ).ravel()
    upper_weights = (scaled_stats - lower_knot).ravel()

    metadata_buckets = metadata.flatten().to_numpy().reshape(len(texts), -1)
    metadata_indices = (
        row_starts + _METADATA_FEATURE_OFFSET + metadata_buckets
    ).ravel()

    flat_indices = np.concatenate(
        [flat_indices, lower_indices, lower_indices + 1, metadata_indices]
    )
    values = np.concatenate(
        [
            word_weights,
            1 - upper_weights,
            upper_weights,
            np.ones(len(metadata_indices)),
        ],
        dtype=np.float32,
    )
    order = np.argsort(flat_indices, kind="stable")
    row_indices, features = np.divmod(flat_indices[order], _N_FEATURES)
    return SparseRows(
        features, values[order], sizes_to_offsets(np.bincount(row_indices))
    )


def _compute_text_statistics(
    texts: Strings, words: Strings, offsets: np.ndarray, doc_word_keys: np.ndarray
) -> np.ndarray:
    """Return one row of statistics per text, each scaled to fall mostly between 0 and 1."""
    n_bytes = np.maximum(texts.lengths(), 1)
    n_words = np.maximum(np.diff(offsets), 1)
    n_lines, n_repeated_lines = count_lines(texts)
    n_lines = np.maximum(n_lines, 1)
    ratios = [
        *(texts.count(byte_class) / n_bytes for byte_class in _BYTE_CLASSES),
        texts.count(b".") / n_words,
        texts.count(b"!?") / n_words,
        texts.count(SYMBOLS) / n_words,
        n_repeated_lines / n_lines,
        count_per_list(~is_run_start(doc_word_keys), offsets) / n_words,
    ]
    return np.column_stack(
        [
            *np.sqrt(ratios),
            count_per_list(~is_run_start(np.sort(doc_word_keys)), offsets) / n_words,
            count_per_list(words.lengths() <= 3, offsets) / n_words,
            np.diff(words.offsets[offsets]) / n_words / 16,
            np.log2(n_words) / 16,
            np.log2(n_words / n_lines) / 10,
        ]
    )
