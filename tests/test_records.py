"""One copy of each message, with and without a shuffle of all of them."""

from __future__ import annotations

import re

from linetally.operators.records import one_copy, one_copy_in_place

ROWS = [
    (0, 1, "a b"),
    (0, 1, "a b"),
    (0, 1, "a b"),
    (0, 2, "single"),
    (0, 3, "first"),
    (0, 3, "other text"),
    (1, 1, "a b"),
    (None, 1, "no partition"),
    (None, 1, "no partition"),
    (None, None, ""),
    (2, None, ""),
    (2, None, ""),
]


def test_one_copy_in_place_keeps_the_same_rows(spark, monkeypatch):
    lines = spark.createDataFrame(ROWS, "partition int, offset bigint, line string").repartition(3)
    expected = sorted(map(str, set(ROWS)))
    assert sorted(str(tuple(r)) for r in one_copy(lines).collect()) == expected
    assert sorted(str(tuple(r)) for r in one_copy_in_place(lines, lines).collect()) == expected
    assert one_copy_in_place(lines.limit(0), lines.limit(0)).count() == 0
    monkeypatch.setattr("linetally.operators.records.fits_broadcast", lambda df, columns: False)
    assert sorted(str(tuple(r)) for r in one_copy_in_place(lines, lines).collect()) == expected


def test_only_repeated_messages_are_shuffled(spark):
    lines = spark.createDataFrame(ROWS, "partition int, offset bigint, line string")
    text = one_copy_in_place(lines, lines)._jdf.queryExecution().executedPlan().toString()
    single, repeated = re.split(r"LeftSemi", text)[0], text[text.index("Exchange hashpartitioning(partition") :]
    assert "LeftAnti" in single and "LeftAnti" not in repeated and "LeftSemi" in repeated, text
