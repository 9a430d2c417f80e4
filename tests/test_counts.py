"""Totals, expansion into per-token counts, and ordered running counts."""

from __future__ import annotations

import collections
import random

from pyspark.sql import functions as F

from linetally.operators.counts import expand_counts, expand_totals, running_counts, word_totals


def test_expand_counts_in_chunks(spark):
    ranges = spark.createDataFrame(
        [("a", 1, 10), ("b", 4, 6), ("c", 3, 2), ("", 1, 1)], "word string, lo bigint, hi bigint"
    )
    got = collections.Counter((r["word"], r["cnt"]) for r in expand_counts(ranges, chunk=3).collect())
    want = collections.Counter([("a", i) for i in range(1, 11)] + [("b", 4), ("b", 5), ("b", 6), ("", 1)])
    assert got == want


def test_expand_totals_gives_one_to_n(spark):
    totals = spark.createDataFrame([("x", 5), ("y", 1)], "word string, cnt bigint")
    got = sorted((r["word"], r["cnt"]) for r in expand_totals(totals, chunk=2).collect())
    assert got == [("x", 1), ("x", 2), ("x", 3), ("x", 4), ("x", 5), ("y", 1)]


def test_word_totals(spark):
    words = spark.createDataFrame([("a",), ("b",), ("a",), ("",)], "word string")
    assert sorted(tuple(r) for r in word_totals(words).collect()) == [("", 1), ("a", 2), ("b", 1)]


def test_running_counts_match_brute_force_across_buckets(spark):
    rng = random.Random(3)
    rows = []
    for partition in range(3):
        offset = 0
        for _ in range(60):
            offset += rng.randint(1, 4)
            for pos in range(rng.randint(0, 5)):
                rows.append((partition, offset, pos, rng.choice(["a", "b", "c", "", "hot", "hot", "hot"])))
    rng.shuffle(rows)
    tokens = spark.createDataFrame(rows, "partition int, offset bigint, pos bigint, word string")
    got = {(r["partition"], r["offset"], r["pos"]): r["cnt"] for r in running_counts(tokens, bucket_size=7).collect()}
    seen = collections.Counter()
    for partition, offset, pos, word in sorted(rows):
        seen[word] += 1
        assert got[(partition, offset, pos)] == seen[word]
    assert len(got) == len(rows)


def test_running_counts_leave_out_tokens_without_a_place(spark):
    rows = [(0, 1, 0, "a"), (0, 1, 1, None), (None, 1, 0, "a"), (0, None, 0, "a"), (1, 0, 0, "a"), (0, 9, 0, "")]
    tokens = spark.createDataFrame(rows, "partition int, offset bigint, pos bigint, word string").withColumn("n", F.lit(1))
    found = running_counts(tokens, bucket_size=4)
    assert set(found.columns) == {*tokens.columns, "cnt"}
    found = found.select("partition", "offset", "word", "n", "cnt").collect()
    assert sorted(map(tuple, found)) == [(0, 1, "a", 1, 1), (0, 9, "", 1, 1), (1, 0, "a", 1, 2)]
    assert running_counts(tokens.limit(0)).count() == 0


def test_expand_counts_across_blocks_and_chunks(spark):
    ranges = spark.createDataFrame([("hot", 1, 1000), ("w", 995, 1003)], "word string, lo bigint, hi bigint")
    got = collections.Counter((r["word"], r["cnt"]) for r in expand_counts(ranges, chunk=7, fanout=3).collect())
    want = collections.Counter([("hot", i) for i in range(1, 1001)] + [("w", i) for i in range(995, 1004)])
    assert got == want
