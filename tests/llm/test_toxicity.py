"""Toxicity on held-out documents, with insults the machine has not seen in that form."""

import random

import pytest
from pyspark.sql import functions as F

from linetally.llm.toxicity import score_toxicity

# Made-up words stand in for insults.
INSULTS = ["zorgwit", "blaxnoid", "quompkin"]


def _garbled(word, rng):
    at = rng.randrange(1, len(word))
    return rng.choice([word[:at] + "." + word[at:], word.upper(), word + "s!", word])


def test_held_out_accuracy(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(1500):
        words = ["".join(rng.choices(["ta", "re", "mi", "no", "sel", "du"], k=rng.randint(1, 4))) for _ in range(60)]
        toxic = i % 4 == 0
        if toxic:
            words[rng.randrange(60)] = _garbled(rng.choice(INSULTS), rng)
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(toxic)))
    rows += [(2000, None, "x"), (2001, "", "x"), (2002, " \n", "x"), (2003, "mino " * 5000 + "blax-noid", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    table = spark.createDataFrame([*labels, (None, 1), (5000, None)], "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in score_toxicity(docs, table, F.col("doc_id") % 5 == 0).collect()}
    held = [(found[i]["predicted"], toxic) for i, toxic in labels if i % 5 == 0]
    assert sum(a == b for a, b in held) >= 0.95 * len(held)
    assert [found[i]["score"] for i in (2000, 2001, 2002)] == [0.0] * 3
    assert found[2003]["predicted"] == 1


def test_held_out_labels_change_nothing(spark):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(600):
        words = ["".join(rng.choices(["ta", "re", "mi", "no", "sel", "du"], k=3)) for _ in range(20)]
        toxic = i % 4 == 0
        # Eight documents to learn from share the first insult: just enough among their own labels.
        insult = INSULTS[0] if i < 38 else rng.choice(INSULTS[1:])
        rows.append((i, " ".join([*words, insult] if toxic else words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held = F.col("doc_id") % 5 == 0
    found = []
    for other in (0, 1):
        table = spark.createDataFrame([(i, other if i % 5 == 0 else x) for i, x in labels], "doc_id long, toxic int")
        found.append({r["doc_id"]: r["score"] for r in score_toxicity(docs, table, held).collect()})
    assert found[0] == pytest.approx(found[1])


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r["predicted"] for r in score_toxicity(docs, labels, F.lit(False)).collect()] == [0]
