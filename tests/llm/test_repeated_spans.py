"""Repeats removal against a dictionary of all 50-byte strings."""

import random

from linetally.llm.repeated_spans import remove_repeats


def _expected(rows):
    first = {}
    for key, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            own = data[i : i + 50]
            first[own] = min(key, first.get(own, key))
    out = {}
    for key, text in rows:
        data = (text or "").encode()
        gone = [False] * (len(data) + 1)
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < key:
                gone[i : i + 50] = [True] * 50
        runs = sum(a and not b for a, b in zip(gone, [False, *gone], strict=False))
        out[key] = (len(data), sum(gone), runs, bytes(c for c, g in zip(data, gone, strict=False) if not g))
    return out


def test_matches_dictionary(spark):
    rng = random.Random(11)
    passages = ["".join(rng.choices("ab cdé\n", k=rng.randint(40, 200))) for _ in range(12)]
    rows = [(0, None), (1, ""), (2, "x" * 49), (3, "x" * 50), (4, "x" * 51), (5, "ab" * 200), (6, "ba" * 100), (7, "é" * 60)]
    for i in range(8, 90):
        parts = []
        for _ in range(rng.randint(1, 4)):
            passage = rng.choice(passages)
            cut = rng.randint(0, len(passage))
            parts += [passage, passage[cut:], "".join(rng.choices("xyz w", k=rng.randint(0, 80)))]
        rows.append((i, "".join(parts)))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string").repartition(5)
    found = {r[0]: (*tuple(r)[1:4], bytes(r["kept"])) for r in remove_repeats(docs).collect()}
    assert found == _expected(rows)


def test_repeated_and_null_ids(spark):
    text = "".join(random.Random(1).choices("abcdef ", k=120))
    rows = [(5, text), (5, text), (None, text), (None, text + "tail"), (4, "other")]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["n_removed"]) for r in found) == [
        ("4", 0), ("5", 0), ("5", 0), ("None", 120), ("None", 120),
    ]
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
