"""The backoff automaton against a plain recursive model over dictionaries."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linetally.llm.language_model import _total, score_texts
from linetally.llm.shared_codes import squeezed, unsqueezed


def _expected(rows, order, prior):
    texts = {i: ["<s>", *re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "</s>"] for i, t, _ in rows}
    counts = Counter()
    for i, _, held in rows:
        for end in range(len(texts[i])):
            for size in range(1, order + 1):
                if end - size + 1 >= 0:
                    counts[tuple(texts[i][end - size + 1 : end + 1])] += not held
    single = {k: c for k, c in counts.items() if len(k) == 1 and k != ("<s>",) and c}
    total, distinct = sum(single.values()), len(single)

    def chance(history, word):
        if not history:
            return (single.get((word,), 0) + 1) / (total + distinct + 1)
        lower = chance(history[1:], word)
        return (counts[(*history, word)] + prior * lower) / (counts[history] + prior)

    out = {}
    for i, _, held in rows:
        words = texts[i]
        score = sum(math.log10(chance(tuple(words[max(0, k - order + 1) : k]), words[k])) for k in range(1, len(words)))
        base = sum(math.log10(chance((), w)) for w in words[1:])
        out[i] = (held, len(words) - 1, sum((w,) in single for w in words[1:]), total, base, score)
    return out


@pytest.mark.parametrize("order", [1, 2, 3])
def test_matches_recursion(spark, order):
    rng = random.Random(order)
    rows = [(0, None, False), (1, "", True), (2, " \n ", False), (3, "A a A\tb", True), (4, "never seen", True)]
    rows += [(i, " ".join(rng.choices("a b c d e f".split(), k=rng.randint(1, 40))), i % 5 == 0) for i in range(5, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean").withColumn("block", F.lit("x"))
    found = {r[0]: tuple(r)[1:] for r in score_texts(docs, F.col("held"), order=order, prior=2.0).collect()}
    wanted = _expected(rows, order, 2.0)
    assert found.keys() == wanted.keys()
    for key, values in wanted.items():
        assert found[key][:4] == values[:4]
        assert found[key][4:] == pytest.approx(values[4:])


def test_totals_beyond_32_bits():
    keys, counts = np.array([5, 4], np.uint64), np.array([3_000_000_000, 1], np.uint32)
    asked = {"block": [0, 1], "size": [1, 1], "part": [0, 0], "keys": [squeezed(keys)] * 2, "counts": [squeezed(counts)] * 2}
    found = _total(pa.table(asked))
    assert [unsqueezed(x, np.int64).tolist() for x in found["counts"].to_pylist()] == [[6_000_000_000, 2]] * 2
    assert found["tokens"].to_pylist() == [6_000_000_002, None]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(docs, F.lit(False)).count() == 0
