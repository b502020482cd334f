"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
# Column names that the operators also use for their own columns.
CONFLICTING_COLUMNS = """place variant row copy label blob findings fingerprint component spans kept ids host
    cluster score toxicity safe cuts offset metadata a.b""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random sentences from a fixed 3,000-word vocabulary, with 24 words per line."""
    rng = random.Random(seed)
    separators = [" "] * 11 + [". "] + [" "] * 11 + [".\n"]
    return "".join(
        rng.choice(_VOCABULARY) + separators[n % 24] for n in range(n_words)
    ).rstrip()


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)``."""
    full_rows = [
        (
            doc_id,
            text,
            "en",
            source[0] if source else f"s{(doc_id or 0) % 7}",
            text and len(text) or None,
        )
        for doc_id, text, *source in rows
    ]
    return spark.createDataFrame(full_rows, SCHEMA).repartition(3)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, empty and very long texts, duplicate rows and IDs, and extreme IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r"),
        (4, "One"),
        (5, "É🙂 \0   İ x\x1c KK"),
        (6, generate_text(1, 60), None),
        (6, generate_text(1, 60), None),
        (7, generate_text(2, 40)),
        (7, generate_text(3, 40)),
        (None, generate_text(2, 40)),
        (None, generate_text(4, 40)),
        (None, None, None),
        (-(2**63), generate_text(5, 30)),
        (2**63 - 2, generate_text(5, 30).encode().upper().decode()),
        (8, generate_text(6, 60_000)),
        (9, "z" * 3_000),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


_rng = random.Random(0)
_VOCABULARY = [
    "".join(_rng.choices(string.ascii_lowercase + "éß", k=_rng.randint(2, 9)))
    for _ in range(3_000)
]
