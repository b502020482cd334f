"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage consumes the full output of the previous one. Every stage except the last preserves its
input columns, including extra ones. A null or empty text is treated as non-toxic, counts as a near
duplicate of every other text with no words, is left unmodified, and is not assigned a bin.
Duplicate rows are reduced to one. An empty input table produces an empty plan.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from relaylens.llm.bpe import Vocabulary
from relaylens.llm.packing import pack_documents
from relaylens.llm.secret_scan import redact_secrets
from relaylens.llm.simhash import drop_near_duplicates
from relaylens.llm.substring_dedup import remove_repeats
from relaylens.llm.toxicity import drop_toxic, learn_lexicon
from relaylens.plans.lineage import scratch_scope
from relaylens.session import build_session
from relaylens.sources.folders import ScratchDirectory
from relaylens.sources.tables import read_table, write_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labeled documents in ``sf_dir``."""
    training_tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, learn_lexicon(*training_tables))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of at least 100 bytes that already occur earlier in the corpus."""
    return remove_repeats(docs, min_bytes=100)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder."""
    return redact_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into mixed-source training sequences."""
    return pack_documents(docs, Vocabulary.from_file())


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("secret_scan", without_secrets),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, passing data between them as Parquet.

    If ``out_dir`` is set, each stage's output is retained there under the stage name. Otherwise
    outputs go to the shared scratch directory, and each is deleted once the next is written. A
    stage's intermediate tables are deleted when the stage finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch = ScratchDirectory(spark)
    for name, stage in STAGES:
        previous_tables = scratch.names()
        with scratch_scope():
            docs = write_table(
                stage(spark, docs, sf_dir), f"{out_dir or scratch.path}/{name}"
            )
        for table in previous_tables:
            scratch.remove(table)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("out_dir", help="gets one table per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir)
