"""Incremental secret scanning across all document versions, deduplicated by content hash.

Each distinct text is a *blob*, keyed by its SHA-256. A scan cache records which rule versions have
been applied to each blob and what they found. A run scans only the (blob, rule version) pairs
missing from the cache, appends the results, and joins the findings back to every row with that
blob. The cache stores offsets, never secret values. Each cache row is valid independently and each
run writes to its own directory, so interrupted or concurrent runs only affect how much is left to
scan.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    element_at,
    flatten,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from relaylens.llm.blocks import Strings, limit_arrow_batch_size, map_text_blocks
from relaylens.llm.documents import to_utf8_bytes, replace_text
from relaylens.llm.secret_rules import RULES, SecretRule
from relaylens.operators.joins import lookup_join
from relaylens.plans.lineage import materialize, release
from relaylens.plans.sizing import can_broadcast
from relaylens.sources.folders import Directory, OwnedDirectory, ScratchDirectory

PLACEHOLDER = "[REDACTED]"

_FINDINGS_TYPE = """ARRAY<STRUCT<
    rule: STRING, start: BIGINT, end: BIGINT, secret_start: BIGINT, secret_end: BIGINT>>"""
_SCAN_SCHEMA = f"rules ARRAY<STRING>, found {_FINDINGS_TYPE}"


class ScanCache:
    """Append-only cache of scan results, stored as Parquet files under ``cache_dir``."""

    def __init__(self, spark: SparkSession, cache_dir: str):
        root = Directory(spark, cache_dir.rstrip("/"))
        root.make("scans")
        self._spark = spark
        self._path = f"{root.path}/scans"

    def scans(self) -> DataFrame:
        """Return one row per scan: ``blob``, rule versions (``rules``) and matches (``found``)."""
        reader = self._spark.read.schema(f"blob BINARY, {_SCAN_SCHEMA}")
        return reader.parquet(self._path, recursiveFileLookup=True)

    def catch_up(self, docs: DataFrame, rules: Sequence[SecretRule]) -> None:
        """Scan each text in ``docs`` with the rules not yet applied to it and cache the results."""
        rules_by_version = {rule.version: rule for rule in rules}

        def scan_batch(texts: Strings, pending_versions: pa.Array) -> dict:
            decoded = (text.decode(errors="replace") for text in texts)
            matches = [
                [
                    (version, *span)
                    for version in versions
                    for span in rules_by_version[version].find(text)
                ]
                for text, versions in zip(decoded, pending_versions.to_pylist())
            ]
            return {"rules": pending_versions, "found": matches}

        blobs = docs.select(_content_hash(), to_utf8_bytes().alias("text"))
        scanned = (
            self.scans()
            .groupBy("blob")
            .agg(flatten(collect_set("rules")).alias("seen"))
        )
        current_versions = lit(list(rules_by_version)).cast("array<string>")
        pending = materialize(
            blobs.select("blob")
            .distinct()
            .join(scanned, "blob", "left")
            .select(
                "blob",
                coalesce(
                    array_except(current_versions, "seen"), current_versions
                ).alias("unseen"),
            )
            .filter(size("unseen") > 0)
        )
        if can_broadcast(pending):
            # With few pending blobs, a broadcast semi join avoids shuffling already scanned texts.
            blobs = blobs.join(broadcast(pending), "blob", "left_semi")
        to_scan = blobs.dropDuplicates(["blob"]).join(pending, "blob")
        if not pending.isEmpty():
            self._append(
                map_text_blocks(to_scan, scan_batch, _SCAN_SCHEMA, arguments=["unseen"])
            )
        release(pending)

    def findings(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return ``blob`` and ``findings`` for each blob that matches any of ``rules``."""
        versions = lit([rule.version for rule in rules]).cast("array<string>")
        kinds = lit([rule.kind for rule in rules]).cast("array<string>")
        span_fields = ["end", "secret_start", "secret_end"]

        def to_finding(match: Column) -> Column:
            kind = element_at(kinds, match["number"].cast("int")).alias("kind")
            return struct(
                kind, *(match[name].alias(name) for name in ["start", *span_fields])
            )

        sorted_matches = sort_array(
            collect_set(struct("start", "number", *span_fields))
        )
        return (
            self.scans()
            .select("blob", inline("found"))
            .withColumn("number", array_position(versions, col("rule")))
            .filter("number > 0")
            .groupBy("blob")
            .agg(transform(sorted_matches, to_finding).alias("findings"))
        )

    def _append(self, scans: DataFrame) -> None:
        """Write ``scans`` to a directory unique to this run.

        Concurrent appends to one directory share staging files, which the first job to finish deletes.
        """
        scans.write.mode("append").parquet(
            OwnedDirectory(self._spark, self._path, "run").path
        )


def scan_secrets(
    docs: DataFrame,
    id_columns: Sequence[str] = ("doc_id",),
    ledger_dir: str | None = None,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Return each row's ``id_columns``, passed through unchanged, and the ``findings`` in its text.

    A finding has a ``kind``, the ``start`` and ``end`` of the match, and the offsets of the secret
    within the text. Offsets are in code points and end-exclusive. Findings are sorted by start, then
    by rule order, and different kinds may overlap. Null or empty text has no findings.
    """
    hashed_df = docs.select(struct(*id_columns).alias("row"), _content_hash())
    return _with_findings(hashed_df, docs, ledger_dir, rules).select(
        "row.*", "findings"
    )


def redact_secrets(
    docs: DataFrame, ledger_dir: str | None = None, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Replace each contiguous secret span with ``PLACEHOLDER``, keeping all rows and columns."""

    @arrow_udf("string")
    def redact_udf(texts: pa.Array, findings: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact, texts.to_pylist(), findings.to_pylist()), pa.string()
        )

    hashed_df = docs.select(struct("*").alias("row"), _content_hash())
    scanned = limit_arrow_batch_size(_with_findings(hashed_df, docs, ledger_dir, rules))
    text_to_redact = when(size("findings") > 0, to_utf8_bytes("row.text"))
    return replace_text(
        "row",
        col("safe"),
        scanned.withColumn("safe", redact_udf(text_to_redact, "findings")),
    )


def _content_hash() -> Column:
    return unhex(sha2(to_utf8_bytes(), 256)).alias("blob")


def _with_findings(
    hashed_df: DataFrame,
    docs: DataFrame,
    ledger_dir: str | None,
    rules: Sequence[SecretRule],
) -> DataFrame:
    """Add ``findings``. Without ``ledger_dir``, use a temporary cache and delete it after reading."""
    scratch = ScratchDirectory(hashed_df.sparkSession)
    try:
        cache = ScanCache(hashed_df.sparkSession, ledger_dir or scratch.path)
        cache.catch_up(docs, rules)
        findings = materialize(cache.findings(rules))
    finally:
        scratch.remove()
    salted = hashed_df.withColumn("copy", xxhash64(col("row").cast("string")))
    joined = lookup_join(salted, findings, ["blob"], ["copy"])
    return joined.withColumn("findings", coalesce("findings", array()))


def _redact(raw: bytes | None, findings: list[dict]) -> str | None:
    if raw is None:
        return None
    text = raw.decode(errors="replace")
    parts = []
    cursor = 0
    for start, end in sorted(
        (finding["secret_start"], finding["secret_end"]) for finding in findings
    ):
        if start > cursor or not parts:
            parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return PLACEHOLDER.join([*parts, text[cursor:]])
