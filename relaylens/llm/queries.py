"""Queries that run each operator with production settings on a data directory's ``documents``.

Each query covers every document. Large outputs, such as text and token ids, are returned as digests.
"""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from relaylens.llm import bpe
from relaylens.llm.documents import held_out
from relaylens.llm.fingerprints import fingerprint_documents
from relaylens.llm.licenses import scan_licenses
from relaylens.llm.packing import pack_documents
from relaylens.llm.quality_model import fit_quality_model, score_quality
from relaylens.llm.quality_rules import apply_rules
from relaylens.llm.secret_rules import BASE_RULES
from relaylens.llm.secret_scan import scan_secrets
from relaylens.llm.simhash import find_near_duplicate_groups
from relaylens.llm.substring_dedup import find_repeats
from relaylens.llm.toxicity import learn_lexicon, score_toxicity
from relaylens.sources.tables import read_table

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
# Log-scale bucket of the recorded length. Language and source must not influence the score.
QUALITY_METADATA = ["floor(log2(n_chars))"]


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near duplicates."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes."""
    scanned = scan_licenses(_read_documents(spark, data_dir))
    return scanned.withColumns(
        {name: array_join(name, ",") for name in ("base_labels", "labels")}
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the training split."""
    docs = _read_documents(spark, data_dir)
    lexicon = learn_lexicon(docs, read_table(spark, data_dir, "labels"))
    return _with_prediction(score_toxicity(docs, lexicon), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split."""
    docs = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    model = fit_quality_model(docs, labels, metadata=QUALITY_METADATA)
    return _with_prediction(score_quality(docs, model), QUALITY_THRESHOLD)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's duplicate substrings (100+ bytes seen earlier) and retained text."""
    return find_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Locate credentials in each document. With ``ledger_dir``, later runs scan incrementally."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(spans, ",")

    return scan_secrets(_read_documents(spark, data_dir), ledger_dir=ledger_dir).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def packing_plan(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Return the placement of every document segment in 2,048-token training sequences."""
    return pack_documents(
        _read_documents(spark, data_dir), bpe.Vocabulary.from_file(ranks_file)
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint, for use with ``fingerprints.fingerprint_similarity``."""
    return fingerprint_documents(_read_documents(spark, data_dir))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document and its source pass the quality rules."""
    rule_results = apply_rules(_read_documents(spark, data_dir))
    base_failed = arrays_overlap("failed_rules", lit(["too_short", "repeated_words"]))
    return rule_results.select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        *["host", "host_rate", "host_rejected"],
    )


def token_digests(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.from_file(ranks_file)
    return bpe.decode(
        bpe.encode(_read_documents(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


ALL_QUERIES = [
    near_duplicate_components,
    license_labels,
    toxicity_scores,
    quality_scores,
    repeated_passages,
    secret_findings,
    packing_plan,
    document_fingerprints,
    rule_verdicts,
    token_digests,
]


def get_duckdb_sql(query: Callable[..., DataFrame]) -> str:
    """Return the DuckDB SQL for the query's columns that are simple counts and comparisons."""
    return (resources.files(__package__) / "sql" / f"{query.__name__}.sql").read_text(
        "utf-8"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _with_prediction(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        *scored.drop("doc_id", "score").columns,
    )
