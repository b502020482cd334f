"""Tests for toxicity scoring. The insults and their obfuscated variants are synthetic."""

import random
import zlib

import pytest

from relaylens.llm.toxicity import (
    Lexicon,
    drop_toxic,
    normalize_words,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

SYNTHETIC_INSULTS = [
    f"grumpf{suffix}" for suffix in "a e o u an en on un ar er".split()
]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def collect_scores(spark, lexicon, *texts):
    return sorted(score_toxicity(documents(spark, enumerate(texts)), lexicon).collect())


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id BIGINT, toxic INT")


def generate_toxic_text(seed, insults):
    rng = random.Random(seed)
    words = generate_text(seed, 80).split(" ")
    for insult in rng.choices(insults, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.mark.parametrize(
    "disguised",
    [
        "STUPID, Loser!",
        "5tup1d 1o5er",
        "$tup!d l0s3r!!",
        "ѕtuрid lоsеr",
        "ｓｔｕｐｉｄ 𝐥𝐨𝐬𝐞𝐫",
        "stu​pid lo­ser",
        "stupid$$$ 1053 loser***",
    ],
)
def test_normalizes_obfuscated_words(disguised):
    assert normalize_words(disguised) == normalize_words("stupid loser")


def test_terms_match_whole_words_stems_and_phrases_but_not_inside_exceptions(spark):
    lexicon = Lexicon(
        {"scum": 0.5, "idiot*": 0.25, "idiots": 1.0, "shut up": 1.0}, ["pond scum"]
    )
    texts = [
        "scum scum",
        "scumble discum",
        "idiotic idiots",
        "shut\n up!",
        "Pond scum, you scum",
    ]
    scored = collect_scores(spark, lexicon, *texts)
    assert [row.n_matches for row in scored] == [2, 0, 2, 1, 1]
    assert scored[2].score == pytest.approx(1.25 / (1.25 + 0.005 * 102))


def test_score_is_length_normalized_and_counts_matches_at_end_of_text(spark):
    texts = ["you idiot, you moron", generate_text(1, 50_000) + " idiot moron"]
    short_doc, long_doc = collect_scores(spark, Lexicon.english(), *texts)
    assert short_doc.score > 0.5 > long_doc.score > 0


def test_learns_new_terms_and_stems_but_not_terms_from_duplicate_documents(spark):
    rows = [
        (
            n,
            (
                generate_toxic_text(n, SYNTHETIC_INSULTS)
                if n % 8 == 0
                else generate_text(n, 80)
            ),
        )
        for n in range(800)
    ]
    rows += [
        (n, generate_toxic_text(0, SYNTHETIC_INSULTS) + " zebra quagga okapi")
        for n in range(800, 2_400, 8)
    ]
    labels = make_labels_df(
        spark, ((doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows)
    )
    docs = documents(spark, rows)
    lexicon = learn_lexicon(docs, labels)
    held_out = [
        row
        for row in score_toxicity(docs, lexicon).collect()
        if is_held_out(row.doc_id)
    ]
    assert all((row.score >= 0.5) == (row.doc_id % 8 == 0) for row in held_out)
    unseen, duplicated = collect_scores(
        spark, lexicon, "grumpfish grumpfoid", "zebra quagga okapi"
    )
    assert unseen.score > 0.5 and duplicated.score == 0


@pytest.mark.parametrize(
    ("n_words", "in_clean", "in_toxic"),
    [(900, 0, 3), (100, 2, 8)],
    ids=["sparse", "coarse"],
)
def test_learned_threshold_separates_classes(spark, n_words, in_clean, in_toxic):
    def make_text(doc_id):
        return generate_text(1, n_words) + " shut up" * (
            in_clean if doc_id % 4 else in_toxic
        )

    docs = documents(spark, [(n, make_text(n)) for n in range(40)])
    labels = make_labels_df(spark, ((n, int(n % 4 == 0)) for n in range(40)))

    def collect_kept_ids(lexicon):
        return sorted(row.doc_id for row in drop_toxic(docs, lexicon).collect())

    clean_ids = [n for n in range(40) if n % 4]
    assert collect_kept_ids(Lexicon.english()) != clean_ids
    assert collect_kept_ids(learn_lexicon(docs, labels)) == clean_ids


def test_held_out_labels_do_not_leak_into_training(spark):
    rows = [
        (
            n,
            (
                generate_toxic_text(n, SYNTHETIC_INSULTS)
                if is_held_out(n)
                else generate_text(n, 80)
            ),
        )
        for n in range(300)
    ]
    labels = make_labels_df(
        spark, ((doc_id, int(is_held_out(doc_id))) for doc_id, _ in rows)
    )
    assert learn_lexicon(documents(spark, rows), labels, start=Lexicon({})) == Lexicon(
        {}
    )


def test_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    labels = make_labels_df(
        spark, [(1, 1), (2, None), (None, 1), (6, 0), (6, 1), (7, 0), (99, 1)]
    )
    lexicon = learn_lexicon(odd_docs, labels)
    scored = score_toxicity(odd_docs, lexicon).collect()
    assert [row.score for row in scored] == [0] * len(make_edge_case_rows())
    assert drop_toxic(odd_docs, lexicon).collect() == odd_docs.collect()
    assert (
        score_toxicity(no_docs, learn_lexicon(no_docs, labels.limit(0))).collect() == []
    )
