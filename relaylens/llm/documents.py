"""Document helpers shared by all operators: byte encoding, ordering and labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    inline,
    length,
    lit,
    when,
    xxhash64,
)

# These columns identify a document and define the sort order of the corpus.
IDENTITY_COLUMNS = ["place", "variant"]

_MAX_SORT_KEY = 2**63 - 1
_NUM_FOLDS = 5


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def identity() -> list[Column]:
    """Return the ``IDENTITY_COLUMNS`` expressions, which are never null and so safe as join keys."""
    return [
        coalesce(doc_id(), lit(_MAX_SORT_KEY)).alias("place"),
        xxhash64(to_utf8_bytes()).alias("variant"),
    ]


def replace_text(struct_col: str, new_text: Column, df: DataFrame) -> DataFrame:
    """Expand the documents in ``struct_col`` into columns, replacing their text with ``new_text``.

    Null text stays null. If there is an ``n_chars`` field, it is recomputed when the text changes.
    """
    document = col(struct_col)
    is_changed = document["text"] != new_text
    updated = document.withField("text", new_text)
    if "n_chars" in df.schema[struct_col].dataType.names:
        n_chars_type = df.schema[struct_col].dataType["n_chars"].dataType
        updated = updated.withField("n_chars", length(new_text).cast(n_chars_type))
    return df.select(inline(array(when(is_changed, updated).otherwise(document))))


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set. Null ids are always held out."""
    fold = crc32(doc_id().cast("string").cast("binary")) % _NUM_FOLDS
    return coalesce(fold == 0, lit(True))


def select_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return documents outside the holdout set, with ``labels[label_col]`` as a boolean ``label``.

    At most ``max_examples`` labeled ids are sampled by hash, which also bounds the broadcast size.
    Null labels are skipped, and an id with conflicting labels counts as positive.
    """
    sampled_labels = (
        labels.filter(col(label_col).isNotNull() & ~held_out())
        .groupBy(doc_id())
        .agg(F.max(col(label_col).cast("boolean")).alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return docs.drop("label").join(broadcast(sampled_labels), "doc_id")
