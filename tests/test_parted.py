"""Tables of which a merge rewrites only the touched parts."""

import collections

from linetally.operators.allowlist import allowed_keys
from linetally.sources.parted import PartedTable
from linetally.sources.tables import DIM_SNAPSHOT_SCHEMA
from linetally.streaming.jobs import TopicSource, current_totals_query, run_until_idle
from test_streaming import pairs, write_lines


def test_merges_replace_rows_in_their_parts(spark, tmp_path):
    table = PartedTable(spark, str(tmp_path), "word string, cnt bigint", ("word",), parts=32)
    assert table.read().isEmpty()
    expected = {f"w{i}": i for i in range(500)} | {None: 1, "": 2}
    table.merge(spark.createDataFrame(list(expected.items()), "word string, cnt bigint"), 0, None)
    small = {"w3": -3, "new": 7, None: 5}
    for _ in range(2):  # a merge that is repeated replaces itself
        table.merge(spark.createDataFrame(list(small.items()), "word string, cnt bigint"), 1, 0)
    assert {row["word"]: row["cnt"] for row in table.read().collect()} == expected | small
    assert {row["word"]: row["cnt"] for row in table.read(0).collect()} == expected
    assert table.versions(1).count(1) <= 3 and table.versions(1).count(0) >= 29


def test_totals_stay_current_across_restarts(spark, tmp_path):
    source, checkpoint = str(tmp_path / "in"), str(tmp_path / "checkpoint")
    keys = allowed_keys(spark.createDataFrame([("a b", "string", "1"), ("b", "string", "1")], DIM_SNAPSHOT_SCHEMA))
    table = PartedTable(spark, str(tmp_path / "table"), "word string, cnt bigint", ("word",))
    for first, lines, expected in [(0, ["a b", "b", "c"], {"a": 1, "b": 2}), (3, ["b", "b"], {"a": 1, "b": 4})]:
        write_lines(spark, source, lines, first)
        run_until_idle(current_totals_query(spark, TopicSource(source), keys, table, checkpoint))
        assert pairs(table.read()) == collections.Counter(expected.items())
