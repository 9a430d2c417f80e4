"""Bounded-memory estimates checked against exact answers."""

from __future__ import annotations

import collections
import random

from linetally.operators.sketches import approx_distinct, frequent_words


def skewed_words(n: int, seed: int = 11) -> list[str]:
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(20000)]
    weights = [1.0 / (i + 1) ** 1.1 for i in range(len(vocabulary))]
    return rng.choices(vocabulary, weights=weights, k=n)


def test_frequent_words_guarantees(spark):
    words = skewed_words(200_000)
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(8)
    n = len(words)
    exact = collections.Counter(words)
    got = {r["word"]: r["cnt"] for r in frequent_words(df, support=0.001, tolerance=0.00025).collect()}
    for word, count in exact.items():
        if count >= 0.001 * n:
            assert word in got, word
    for word, cnt in got.items():
        assert exact[word] >= 0.0005 * n, word
        assert abs(cnt - exact[word]) <= 0.00025 * n, word


def test_frequent_words_with_few_distinct_words_is_exact(spark):
    df = spark.createDataFrame([("a",)] * 30 + [("b",)] * 10 + [("",)] * 5, "word string")
    got = {r["word"]: r["cnt"] for r in frequent_words(df, support=0.001).collect()}
    assert got == {"a": 30, "b": 10, "": 5}


def test_approx_distinct_within_two_percent(spark):
    words = [f"v{i}" for i in range(150_000)] + ["v1"] * 1000 + [""]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(8)
    estimate = approx_distinct(df).first()["distinct_words"]
    assert abs(estimate - 150_001) <= 0.02 * 150_001


def test_frequent_words_when_the_sketch_must_evict(spark):
    from pyspark.sql import functions as F

    # Two million skewed words over ~300K distinct values, more than the sketch holds.
    words = spark.range(2_000_000).select(
        F.concat(F.lit("w"), F.floor(F.pow(F.rand(seed=5), F.lit(4)) * 300_000).cast("string")).alias("word")
    ).repartition(8).cache()
    n = words.count()
    exact = {r["word"]: r["count"] for r in words.groupBy("word").count().collect()}
    assert len(exact) > 100_000
    got = {r["word"]: r["cnt"] for r in frequent_words(words, support=0.001, tolerance=0.00025).collect()}
    for word, count in exact.items():
        if count >= 0.001 * n:
            assert word in got, word
    for word, cnt in got.items():
        assert exact[word] >= 0.0005 * n and abs(cnt - exact[word]) <= 0.00025 * n, word
    words.unpersist()
