"""Heuristic document quality filters, and host-level filtering by failure rate.

The raw failure rate is unreliable for hosts with few documents. Each rate is therefore shrunk
towards a beta prior estimated from all hosts (empirical Bayes) before it is compared with the
threshold.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    regexp_replace,
    size,
    try_parse_url,
    when,
)

from relaylens.functions.columns import ColumnOrName, as_column
from relaylens.llm.blocks import WHITE_SPACE, Strings, map_text_blocks
from relaylens.llm.documents import IDENTITY_COLUMNS, doc_id, identity, to_utf8_bytes
from relaylens.llm.structure import (
    CONTINUATION_BYTES,
    SYMBOLS,
    count_lines,
    repeated_words,
)
from relaylens.operators.joins import lookup_join
from relaylens.plans.lineage import materialize

WINDOW_WORDS = 8
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]
# Failure conditions, as SQL predicates over the metric columns.
RULES = {
    "too_short": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "symbols": "100 * n_symbols > 10 * n_words",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
}

# Cap the prior strength so that larger hosts outweigh it even when all hosts have similar rates.
_MAX_PRIOR_DOCUMENTS = 1_000
_MIN_PRIOR_DOCUMENTS = 2


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on failure rates, given by its ``mean`` and a pseudo-count, ``strength``."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, host_counts: DataFrame) -> "BetaPrior":
        """Estimate the prior from ``host_docs`` and ``host_failures`` by the method of moments.

        The overdispersion of the rates gives the within-host correlation, which is
        ``1 / (strength + 1)`` for a beta-binomial distribution (Kleinman, 1973).
        """
        n_docs = col("host_docs").cast("double")
        failures = col("host_failures").cast("double")
        [(n_hosts, total_docs, total_failures, sum_sq_docs, weighted_sq_rates)] = (
            host_counts.agg(
                count("*"),
                F.sum(n_docs),
                F.sum(failures),
                F.sum(n_docs**2),
                F.sum(failures**2 / n_docs),
            ).collect()
        )
        if not n_hosts:
            return cls(0.0, _MAX_PRIOR_DOCUMENTS)
        mean = total_failures / total_docs
        excess_variation = (
            weighted_sq_rates
            - total_failures * mean
            - mean * (1 - mean) * (n_hosts - 1)
        )
        max_excess = (
            mean * (1 - mean) * (total_docs - sum_sq_docs / total_docs - (n_hosts - 1))
        )
        strength = (
            max_excess / excess_variation - 1
            if min(excess_variation, max_excess) > 1e-9
            else np.inf
        )
        return cls(
            mean, float(np.clip(strength, _MIN_PRIOR_DOCUMENTS, _MAX_PRIOR_DOCUMENTS))
        )

    def shrink(self, failures: Column, n_docs: Column) -> Column:
        return (failures + self.mean * self.strength) / (n_docs + self.strength)


def extract_domain(url: ColumnOrName) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def apply_rules(
    docs: DataFrame,
    host: ColumnOrName = "source",
    rules: Mapping[str, str] = RULES,
    max_host_rate: float = 0.5,
) -> DataFrame:
    """Return each row's ``METRIC_COLUMNS``, ``failed_rules``, host-level result and ``kept`` flag.

    Words are split on ASCII whitespace. ``n_repeat_words`` counts the words covered by any window
    of ``WINDOW_WORDS`` words that occurs at least twice in the text. A row is kept if it passes all
    rules and its host's smoothed failure rate is at most ``max_host_rate``. Null text has no words
    and therefore fails. Rows with a null host have no rate and are evaluated on the document rules
    alone. Duplicate rows are counted separately.
    """
    input_df = docs.select(
        doc_id(),
        *identity(),
        as_column(host).alias("host"),
        to_utf8_bytes().alias("text"),
    )
    metrics = materialize(
        map_text_blocks(
            input_df,
            _compute_text_metrics,
            ", ".join(f"{m} BIGINT" for m in METRIC_COLUMNS),
        )
    )
    violations = array(*(when(expr(rule), name) for name, rule in rules.items()))
    rule_results = metrics.withColumn(
        "failed_rules", array_compact(violations.cast("array<string>"))
    )
    failed = size("failed_rules") > 0
    host_results = evaluate_hosts(
        rule_results.select("host", failed.alias("failed")), max_host_rate
    )
    rejected = coalesce("host_rejected", lit(False))
    return lookup_join(rule_results, host_results, ["host"], IDENTITY_COLUMNS).select(
        "doc_id",
        *METRIC_COLUMNS,
        "failed_rules",
        "host",
        "host_rate",
        rejected.alias("host_rejected"),
        (~failed & ~rejected).alias("kept"),
    )


def evaluate_hosts(rule_results: DataFrame, max_host_rate: float = 0.5) -> DataFrame:
    """Aggregate ``failed`` by ``host`` into counts, a smoothed rate and a rejection flag."""
    host_counts = materialize(
        rule_results.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(count("*").alias("host_docs"), count_if("failed").alias("host_failures"))
    )
    rate = BetaPrior.fit(host_counts).shrink(col("host_failures"), col("host_docs"))
    return host_counts.withColumns(
        {"host_rate": rate, "host_rejected": rate > max_host_rate}
    )


def _compute_text_metrics(texts: Strings) -> dict:
    words, offsets = texts.split(WHITE_SPACE)
    n_lines, n_dup_lines = count_lines(texts)
    return {
        "n_words": np.diff(offsets),
        "word_chars": np.diff(words.offsets[offsets]) - texts.count(CONTINUATION_BYTES),
        "n_symbols": texts.count(SYMBOLS),
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": repeated_words(words, offsets, WINDOW_WORDS),
    }
