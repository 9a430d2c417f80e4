"""Bitmaps of numbers against plain sets, and what they save."""

import random

from linetally.operators.bitmaps import bitmaps, merged, without_seen


def test_bitmaps_are_sets(spark):
    rng = random.Random(1)
    numbers = {(p, rng.choice([0, 7, 32767, 32768, rng.randint(0, 200_000)])) for p in (0, 1) for _ in range(300)}
    seen = {x for x in numbers if rng.random() < 0.5}
    table = spark.createDataFrame(sorted(seen) * 2, "partition int, offset long")
    halves = [bitmaps(part, "offset", ("partition",)) for part in table.randomSplit([0.5, 0.5], 3)]
    known = merged(halves[0].union(halves[1]), ("partition",))
    rows = spark.createDataFrame(sorted(numbers), "partition int, offset long")
    left = without_seen(rows, known, "offset", ("partition",)).collect()
    assert sorted(map(tuple, left)) == sorted(numbers - seen)


def test_a_message_costs_few_bytes(spark, tmp_path):
    offsets = spark.range(200_000).selectExpr("0 as partition", "id + 5 as offset")
    bitmaps(offsets, "offset", ("partition",)).coalesce(1).write.parquet(str(tmp_path / "bitmaps"))
    files = (tmp_path / "bitmaps").glob("*.parquet")
    assert sum(file.stat().st_size for file in files) < 200_000 / 8
