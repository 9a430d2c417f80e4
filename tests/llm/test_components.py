"""Components against union-find, on chains, stars and random links."""

import random

from linetally.llm.components import components


def test_matches_union_find(spark):
    rng = random.Random(6)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3), (149, 148)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)]
    label = {}

    def find(x):
        while label.setdefault(x, x) != x:
            x = label[x]
        return x

    for a, b in links:
        if a is not None and a != b:
            low, high = sorted((find(a), find(b)))
            label[high] = low
    found = [tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect()]
    assert sorted(found) == sorted((x, find(x)) for x in label)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
