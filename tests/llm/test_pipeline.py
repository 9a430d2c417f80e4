"""Stages of the corpus pipeline on near copies and repeated rows."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, texts):
    rows = [(i, text, "en", "x", len(text or "")) for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _words(rng, count):
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(count))


def test_copies_with_a_fifth_more_text_go(spark):
    rng = random.Random(1)
    text = _words(rng, 200)
    docs = _docs(spark, [(1, text), (2, f"{text} {_words(rng, 40)}"), (3, f"{text} {_words(rng, 80)}")])
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()) == [1, 3]


def test_repeated_rows_stay_once(spark):
    rng = random.Random(2)
    first, second = _words(rng, 100), _words(rng, 100)
    docs = _docs(spark, [(1, first)] * 5 + [(2, second), (3, None), (3, None), (None, first), (None, first)])
    found = [(r["doc_id"], r["text"]) for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()]
    assert sorted(found, key=str) == sorted([(1, first), (2, second), (3, None), (None, first), (None, first)], key=str)


def test_repeated_rows_are_cut_one_by_one(spark):
    rng = random.Random(3)
    passage, own, other = _words(rng, 30), _words(rng, 20), _words(rng, 20)
    docs = _docs(spark, [(1, passage)] + [(2, own + "\n" + passage)] * 4 + [(2, other + "\n" + passage)])
    found = sorted(r["text"] for r in corpus_pipeline.cut_repeats(spark, docs, "").collect())
    assert found == sorted([passage, *[own + "\n"] * 4, other + "\n"])
