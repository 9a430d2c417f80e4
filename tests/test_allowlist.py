"""The allow-list: whole-line keys, non-empty string values, table and live forms."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from linetally.operators.allowlist import allowed_keys, hit_counts, keep_allowed, live_lookup, possibly_allowed, rejected_lines
from linetally.streaming.jobs import run_until_idle

# A small store: which lines it allows and why the others fail.
DIMENSION = [
    ("a b a", "string", "1"),
    ("b  c", "string", "0"),
    ("a", "string", " "),
    ("b", "string", "1"),
    ("c", "string", ""),
    ("h", "hash", None),
    ("n", "string", None),
]
LINES = ["a b a", "c", "a b", "b  c", "a", "A", "a b a", "b", "h", "n", "a ", None]


def lines_df(spark):
    rows = [(0, i, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "partition int, offset bigint, line string")


def dim_df(spark, rows=DIMENSION):
    return spark.createDataFrame(rows, "dim_key string, key_type string, dim_value string")


def test_keeps_only_whole_lines_with_non_empty_string_values(spark):
    for limit in (64 << 20, 0):
        kept = keep_allowed(lines_df(spark), allowed_keys(dim_df(spark)), broadcast_limit=limit)
        got = sorted(r["line"] for r in kept.collect())
        assert got == sorted(["a b a", "b  c", "a", "a b a", "b"])


def test_repeated_key_does_not_repeat_a_line(spark):
    doubled = dim_df(spark, DIMENSION + [("b", "string", "1")])
    kept = keep_allowed(lines_df(spark), allowed_keys(doubled))
    assert sorted(r["line"] for r in kept.collect()).count("b") == 1


def test_hit_counts_include_unused_keys(spark):
    got = {r["dim_key"]: r["records"] for r in hit_counts(lines_df(spark), dim_df(spark)).collect()}
    assert got == {"a b a": 2, "b  c": 1, "a": 1, "b": 1}


def test_rejected_lines_give_reasons(spark):
    got = {r["line"]: (r["records"], r["reason"]) for r in rejected_lines(lines_df(spark), dim_df(spark)).collect()}
    assert got == {
        "c": (1, "empty_value"),
        "a b": (1, "missing"),
        "A": (1, "missing"),
        "h": (1, "not_string"),
        "n": (1, "empty_value"),
        "a ": (1, "missing"),
    }


class DictStore:
    """A store client over a dict, counting the clients opened and closed."""

    def __init__(self, content, log_dir):
        self.content, self.log_dir = content, log_dir
        open(os.path.join(log_dir, f"open-{os.getpid()}-{id(self)}"), "w").close()

    def mget(self, keys):
        return [self.content.get(k, (None, None))[1] if self.content.get(k, ("", None))[0] == "string" else None for k in keys]

    def close(self):
        open(os.path.join(self.log_dir, f"close-{os.getpid()}-{id(self)}"), "w").close()


class DictStoreFactory:
    def __init__(self, content, log_dir):
        self.content, self.log_dir = content, log_dir

    def __call__(self):
        return DictStore(self.content, self.log_dir)


def test_live_lookup_matches_the_table_join_and_closes_clients(spark, tmp_path):
    content = {k: (t, v) for k, t, v in DIMENSION}
    lines = lines_df(spark).where(F.col("line").isNotNull()).repartition(3)
    looked = live_lookup(lines, DictStoreFactory(content, str(tmp_path)), keys_per_call=2)
    got = sorted((r["offset"], r["dim_value"]) for r in looked.collect())
    want = sorted(
        (i, content[line][1] if line in content and content[line][0] == "string" else None)
        for i, line in enumerate(LINES)
        if line is not None
    )
    assert got == want
    opened = [f for f in os.listdir(tmp_path) if f.startswith("open-")]
    closed = [f for f in os.listdir(tmp_path) if f.startswith("close-")]
    assert opened and len(opened) == len(closed)


def test_filter_drops_lines_without_a_key(spark):
    keys = spark.range(0, 3000, 3).selectExpr("'line ' || id as dim_key")
    lines = spark.range(3000).selectExpr("id", "'line ' || id as line", "id as bits")
    left = possibly_allowed(lines, keys)
    assert left.columns == lines.columns
    found = {row["id"] for row in left.collect()}
    assert found >= set(range(0, 3000, 3)) and len(found) < 1020


def test_hot_line_on_a_stream_is_spread(spark, tmp_path):
    rows = [(0, i, "hot" if i % 3 == 0 else f"line {i}") for i in range(900)]
    spark.createDataFrame(rows, "partition int, offset bigint, line string").write.parquet(str(tmp_path / "in"))
    keys = spark.createDataFrame([("hot",), ("line 1",), ("hot",)], "dim_key string")
    lines = spark.readStream.schema("partition int, offset bigint, line string").parquet(str(tmp_path / "in"))
    kept = keep_allowed(lines, keys, broadcast_limit=0).withColumn("task", F.spark_partition_id())
    writer = kept.writeStream.format("parquet").option("path", str(tmp_path / "out"))
    # Adaptive execution would put these few rows into one task; streams with state run without it.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        run_until_idle(writer.option("checkpointLocation", str(tmp_path / "checkpoint")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    out = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(row["offset"] for row in out.collect()) == [0, 1, *range(3, 900, 3)]
    tasks = out.where("line = 'hot'").groupBy("task").count().collect()
    assert len(tasks) > 1 and max(row["count"] for row in tasks) < 200
