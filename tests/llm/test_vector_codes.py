"""Vector codes against the same steps in plain Python with unlimited whole numbers."""

import math
import random

import numpy as np

from linetally.llm.vector_codes import compress_vectors, exact_products


def _plain_codes(vectors, parts=16, entries=64, rounds=2):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, p):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(books[p]))

    for _ in range(rounds):
        moved = []
        for p in range(parts):
            near = [[] for _ in books[p]]
            for v in cut.values():
                near[nearest(v[p], p)[1]].append(v[p])
            moved.append([[sum(c) // len(own) for c in zip(*own)] if own else old for own, old in zip(near, books[p])])
        books = moved
    found = {i: [nearest(v[p], p) for p in range(parts)] for i, v in cut.items()}
    return {i: (bytes(k for _, k in x), sum(d for d, _ in x)) for i, x in found.items()}, books


def _compare(spark, vectors, others=()):
    rows = [(i, v, i % 3 or None, "x") for i, v in vectors.items()] + list(others)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, error string").repartition(3)
    codes, books = compress_vectors(table)
    found = codes.collect()
    expected, plain_books = _plain_codes(vectors)
    assert books.tolist() == plain_books
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in found} == expected and len(found) == len(expected)
    for r in found:
        assert r["label_error"] == sum(e for i, (_, e) in expected.items() if i % 3 == r["vec_id"] % 3)


def test_codes_with_odd_rows(spark):
    rng = random.Random(1)
    vectors = {i: [rng.gauss(0, 0.2) for _ in range(32)] for i in range(150)}
    vectors |= {200 + i: vectors[i] for i in range(20)}
    odd = [None, [], [0.5] * 31, [None] + [0.1] * 31, [float("nan")] * 32, [float("inf")] + [0.0] * 31, [0.5] * 48]
    _compare(spark, vectors, [(1000 + i, v, 1, "x") for i, v in enumerate(odd)])


def test_large_components_and_few_vectors(spark):
    rng = random.Random(2)
    _compare(spark, {i: [rng.uniform(-3e5, 3e5) for _ in range(16)] for i in range(9)})


def test_empty_table(spark):
    assert compress_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))[0].count() == 0


def test_limbs_are_exact():
    rng = random.Random(3)
    for size in (5, 20, 29):
        a, b = ([[rng.randint(-(2**size), 2**size) for _ in range(7)] for _ in range(n)] for n in (11, 6))
        expected = [[sum(x * y for x, y in zip(r, s)) for s in b] for r in a]
        assert exact_products(np.array(a), np.array(b)).tolist() == expected
