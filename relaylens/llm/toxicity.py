"""Toxicity scoring with a weighted lexicon, matched against normalized text using Aho-Corasick.

The lexicon is seeded with abusive English terms. Labelled documents are used to learn additional
words and stems in any language, and to calibrate the term density at which a text counts as toxic.
"""

import math
import re
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    arrow_udf,
    col,
    count_if,
    create_map,
    desc,
    exp,
    explode,
    greatest,
    inline,
    least,
    lit,
    ln,
    log2,
    split,
    when,
)

from relaylens.llm.blocks import Strings, limit_arrow_batch_size, map_text_blocks
from relaylens.llm.documents import doc_id, select_training_examples, to_utf8_bytes
from relaylens.llm.toxic_terms import EXCEPTIONS, HOMOGLYPHS, TERMS_BY_WEIGHT
from relaylens.plans.lineage import materialize, scratch_scope

# Smoothing added to the word count, so that one mild term does not flag a short text as toxic.
PIVOT_WORDS = 100
# Default density (weight per word) that scores 0.5, unless calibrated on labels.
HALF_SCORE_DENSITY = 0.005

# Priors: one term in a thousand is abusive, and abusive terms nearly always occur in toxic texts.
_TOXIC_TERM_PRIOR = 0.001
_TOXIC_USE_RATE = 0.97
_MIN_TERM_WEIGHT = 0.25
_STEM_LENGTHS = range(4, 9)
# Calibration compares densities on a log scale and penalizes examples within the threshold's margin.
_STEPS_PER_DOUBLING = 8
_MARGIN_STEPS = 3
_MAX_STEPS = 4 * _STEPS_PER_DOUBLING

_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
# Not treated as leetspeak: numbers, trailing exclamation marks and runs of three or more symbols.
_NON_LEETSPEAK_PATTERN = re.compile(
    r"[0-9!@$](?:(?<=[0-9])(?<![\w@$].)[0-9]*\b|(?<=!)!*(?!\w)|[!@$]{2,})"
)


class _NormalizationTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first use."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        if unicodedata.category(character) in ("Cf", "Mn"):
            self[code_point] = ""
        else:
            self[code_point] = _HOMOGLYPH_TO_LETTER.get(
                character, character if character.isalnum() else " "
            )
        return self[code_point]


_NORMALIZATION_TABLE = _NormalizationTable()


def normalize_words(text: str) -> list[str]:
    """Tokenize text after normalizing case, invisible marks, styled letters and homoglyphs."""
    cleaned = _NON_LEETSPEAK_PATTERN.sub(
        " ", unicodedata.normalize("NFKC", text).lower()
    )
    return cleaned.translate(_NORMALIZATION_TABLE).split()


@dataclass(frozen=True)
class Lexicon:
    """Weighted toxic terms, and the exception phrases in which they are ignored.

    Each entry is one or more whole words; a trailing ``*`` matches any suffix of the last word. A
    text whose weight per word equals ``half_score_density`` scores 0.5.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    half_score_density: float = HALF_SCORE_DENSITY

    @classmethod
    def english(cls) -> "Lexicon":
        weighted_terms = (
            (term, w)
            for w, terms in TERMS_BY_WEIGHT.items()
            for term in terms.split(",")
        )
        weights = {term.strip(): weight for term, weight in weighted_terms}
        return cls(weights, [phrase.strip() for phrase in EXCEPTIONS.split(",")])


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    start: Lexicon | None = None,
    max_examples: int = 30_000,
    max_terms: int = 20_000,
) -> Lexicon:
    """Extend the seed lexicon ``start`` with words and stems found almost only in toxic documents.

    Trains on at most ``max_examples`` labelled ids outside the holdout set and adds at most
    ``max_terms`` terms. Each weight is the posterior probability that the term is abusive;
    single-word terms in ``start`` use their existing weight as the prior. A word is counted once per
    distinct preceding word, and a stem once per distinct word it prefixes, so duplicates and
    boilerplate add no evidence. ``half_score_density`` is adjusted only as much as needed to
    separate the classes. Returns ``start`` unless the examples include both classes.
    """
    start = start or Lexicon.english()
    examples = select_training_examples(
        docs.select(doc_id(), "text"), labels, label, max_examples
    )
    normalized = map_text_blocks(
        examples.select("label", to_utf8_bytes().alias("text")),
        lambda texts: {
            "folded": [
                " ".join(normalize_words(text.decode(errors="replace")))
                for text in texts
            ]
        },
        "folded STRING",
    )
    with scratch_scope():
        train_df = materialize(normalized)
        return _calibrate_lexicon(_extend_lexicon(start, train_df, max_terms), train_df)


def toxicity(text: Column | str, lexicon: Lexicon) -> Column:
    """Return a struct column with the text's ``score`` (0 to 1), ``n_words`` and ``n_matches``.

    If several terms start at the same word, only the highest weight counts. Matches inside an
    exception phrase are ignored. The score increases with the weight per word, and is 0 when nothing
    matches, including for null or empty text.
    """

    @arrow_udf("score DOUBLE, n_words BIGINT, n_matches BIGINT")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_automaton(lexicon)
        half_score_density = lexicon.half_score_density
        for texts in batches:
            yield pa.array(
                [
                    _score_text(text.as_py(), automaton, half_score_density)
                    for text in texts
                ]
            )

    return score_batches(to_utf8_bytes(text))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``doc_id`` and the ``toxicity`` struct fields for each row."""
    scored = limit_arrow_batch_size(docs).select(
        doc_id(), toxicity("text", lexicon).alias("toxicity")
    )
    return scored.select("doc_id", "toxicity.*")


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return limit_arrow_batch_size(docs).filter(
        toxicity("text", lexicon)["score"] < threshold
    )


def _extend_lexicon(start: Lexicon, examples: DataFrame, max_terms: int) -> Lexicon:
    """Update the weights in ``start`` and add new terms, using the ``label`` and ``folded`` columns."""
    priors = {_normalize_term(term): weight for term, weight in start.weights.items()}
    bigrams = arrays_zip(
        col("words").alias("term"), array_prepend("words", "").alias("before")
    )
    word_counts = materialize(
        _count_by_label(
            examples.select("label", split("folded", " ").alias("words"))
            .select("label", inline(bigrams))
            .filter("term != before")
            .select("label", "term", F.hash("before"))
            .distinct()
        )
    )
    stem_counts = _count_by_label(
        word_counts.withColumn("length", explode(lit(list(_STEM_LENGTHS))))
        .filter("length <= length(term)")
        .selectExpr("left(term, length) || '*' AS term", "clean = 0 AS label")
    )
    learned_terms = (
        _compute_term_weights(word_counts, priors)
        .union(_compute_term_weights(stem_counts, priors))
        .filter(col("listed") | (col("weight") >= _MIN_TERM_WEIGHT))
        .orderBy(desc("listed"), desc("log_odds"), "term")
        .limit(len(priors) + max_terms)
        .collect()
    )
    return replace(
        start, weights=priors | {row.term: row.weight for row in learned_terms}
    )


def _calibrate_lexicon(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Set ``half_score_density`` to the nearest value that minimizes hinge loss on the examples."""

    def compute_densities(texts: Strings) -> dict:
        automaton = _build_automaton(lexicon)
        return {
            "density": [_match(text.decode().split(), automaton)[0] for text in texts]
        }

    rows = examples.select("label", to_utf8_bytes("folded").alias("text"))
    step = _STEPS_PER_DOUBLING * log2(col("density") / lexicon.half_score_density)
    # Texts with no matches get a null step: they score 0 regardless of the threshold.
    histogram = (
        map_text_blocks(rows, compute_densities, "density DOUBLE", 1 << 23)
        .groupBy("label", F.round(step).alias("step"))
        .count()
        .collect()
    )
    if len({row.label for row in histogram}) < 2:
        return lexicon
    thresholds = np.array(sorted(range(-_MAX_STEPS, _MAX_STEPS + 1), key=abs))
    loss = np.zeros(len(thresholds))
    for is_toxic, step, count in histogram:
        if step is not None:
            loss += count * np.maximum(
                _MARGIN_STEPS - (step - thresholds if is_toxic else thresholds - step),
                0,
            )
    factor = 2 ** (int(thresholds[loss.argmin()]) / _STEPS_PER_DOUBLING)
    return replace(lexicon, half_score_density=lexicon.half_score_density * factor)


def _count_by_label(occurrences: DataFrame) -> DataFrame:
    is_toxic = col("label")
    return occurrences.groupBy("term").agg(
        count_if(is_toxic).alias("toxic"), count_if(~is_toxic).alias("clean")
    )


def _compute_term_weights(counts: DataFrame, priors: Mapping[str, float]) -> DataFrame:
    """Compute each term's posterior probability of being abusive rather than toxic at the base rate."""
    [(base_rate,)] = counts.selectExpr(
        "try_divide(sum(toxic), sum(toxic + clean))"
    ).collect()
    if not base_rate or base_rate >= _TOXIC_USE_RATE:
        counts = counts.limit(0)
        base_rate = _TOXIC_USE_RATE
    prior_map = create_map(*map(lit, chain(*priors.items()))).cast("map<string,double>")
    is_seed_term = col("term").isin(list(priors))
    prior = when(is_seed_term, prior_map[col("term")]).otherwise(_TOXIC_TERM_PRIOR)
    prior = greatest(least(prior, lit(1 - _TOXIC_TERM_PRIOR)), lit(_TOXIC_TERM_PRIOR))
    log_odds = (
        ln(prior / (1 - prior))
        + col("toxic") * math.log(_TOXIC_USE_RATE / base_rate)
        + col("clean") * math.log((1 - _TOXIC_USE_RATE) / (1 - base_rate))
    )
    scored_terms = counts.select(
        "term", is_seed_term.alias("listed"), log_odds.alias("log_odds")
    )
    return scored_terms.withColumn("weight", 1 / (1 + exp(-col("log_odds"))))


def _normalize_term(term: str) -> str:
    return " ".join(normalize_words(term)) + "*" * term.endswith("*")


def _build_automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Build a matcher for space-delimited entries. Exceptions have no weight and override equal terms."""
    automaton = ahocorasick.Automaton()
    for entry, weight in [
        *lexicon.weights.items(),
        *dict.fromkeys(lexicon.exceptions).items(),
    ]:
        key = f" {_normalize_term(entry)} ".removesuffix("* ")
        automaton.add_word(key, (len(key), weight))
    automaton.make_automaton()
    return automaton


def _match(words: list[str], automaton: ahocorasick.Automaton) -> tuple[float, int]:
    """Return the density (smoothed weight per word) and count of term matches in normalized words."""
    max_weights, excluded_positions = {}, set()
    for end, (length, weight) in (
        automaton.iter(f" {' '.join(words)} ") if len(automaton) else ()
    ):
        start = end + 1 - length
        if weight is None:
            excluded_positions.update(range(start, end))
        else:
            max_weights[start] = max(weight, max_weights.get(start, 0))
    weights = [
        weight
        for start, weight in max_weights.items()
        if start not in excluded_positions
    ]
    return sum(weights) / (len(words) + PIVOT_WORDS), len(weights)


def _score_text(
    text: bytes, automaton: ahocorasick.Automaton, half_score_density: float
) -> dict:
    words = normalize_words(text.decode(errors="replace"))
    density, n_matches = _match(words, automaton)
    score = density / (density + half_score_density)
    return {"score": score, "n_words": len(words), "n_matches": n_matches}
