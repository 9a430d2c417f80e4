"""Streams: restarts, dimension changes, and equality with the batch answers."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os

from pyspark.sql import functions as F

from linetally.operators.allowlist import allowed_keys
from linetally.operators.dimension import dimension_at
from linetally.plans.common import kept_lines
from linetally.plans.wordcount import word_count_records
from linetally.sources.tables import DIM_CHANGES_SCHEMA, DIM_SNAPSHOT_SCHEMA, topic_records
from linetally.sources.topic import RECORD_SCHEMA
from linetally.sources.versioned import VersionedTable
from linetally.streaming.jobs import (
    TopicSource,
    dimension_upsert_query,
    latest_totals,
    live_word_count_query,
    run_until_idle,
    running_counts_query,
    topic_sink_query,
    word_totals_query,
)

T0 = dt.datetime(2026, 3, 2)
DIMENSION = [("a b a", "string", "1"), ("b  c", "string", "0"), ("a", "string", " "), ("b", "string", "1"), ("c", "string", "")]


def write_lines(spark, folder, lines, first_offset, partition=0, copies=1):
    rows = []
    for i, line in enumerate(lines):
        row = (None, None if line is None else line.encode(), "lines.raw", partition, first_offset + i, T0, 0)
        rows.extend([row] * copies)
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def pairs(df):
    return collections.Counter((r["word"], r["cnt"]) for r in df.collect())


def test_running_counts_continue_across_a_restart(spark, tmp_path):
    source, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    keys = allowed_keys(spark.createDataFrame(DIMENSION, DIM_SNAPSHOT_SCHEMA))
    updates, totals_ckpt = str(tmp_path / "updates"), str(tmp_path / "totals_ckpt")

    def run():
        run_until_idle(running_counts_query(spark, TopicSource(source), keys, out, ckpt, as_records=False))
        run_until_idle(word_totals_query(spark, TopicSource(source), keys, updates, totals_ckpt))

    write_lines(spark, source, ["a b a", "c", "a b"], 0, copies=2)
    run()
    first = pairs(spark.read.parquet(out))
    assert first == collections.Counter({("a", 1): 1, ("a", 2): 1, ("b", 1): 1})
    write_lines(spark, source, ["b  c", "a", "A", "a b a"], 3)
    run()
    want = collections.Counter(
        {("a", 1): 1, ("a", 2): 1, ("b", 1): 1, ("", 1): 1, ("a", 3): 1, ("a", 4): 1, ("a", 5): 1, ("b", 2): 1, ("b", 3): 1, ("c", 1): 1}
    )
    assert pairs(spark.read.parquet(out)) == want
    per_batch = collections.Counter((r["batch"], r["word"], r["cnt"]) for r in spark.read.parquet(updates).collect())
    assert per_batch == collections.Counter(
        {(0, "a", 2): 1, (0, "b", 1): 1, (1, "", 1): 1, (1, "a", 5): 1, (1, "b", 3): 1, (1, "c", 1): 1}
    )
    assert pairs(latest_totals(spark, updates)) == collections.Counter({("a", 5): 1, ("b", 3): 1, ("", 1): 1, ("c", 1): 1})


def test_stream_equals_batch_however_batched(spark, smallest, tmp_path):
    source = str(tmp_path / "in")
    topic_records(spark, smallest).repartition(6).write.parquet(source)
    keys = allowed_keys(spark.read.parquet(os.path.join(smallest, "dim_snapshot.parquet")))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run_until_idle(running_counts_query(spark, TopicSource(source, max_files_per_trigger=2), keys, out, ckpt))
    streamed = collections.Counter(bytes(r["value"]) for r in spark.read.parquet(out).collect())
    batch = collections.Counter(bytes(r["value"]) for r in word_count_records(kept_lines(spark, smallest)).collect())
    assert streamed == batch and sum(batch.values()) > 0


class JsonStore:
    """A store client over a JSON file of {key: value}; strings only."""

    def __init__(self, path):
        self.path = path

    def mget(self, keys):
        with open(self.path) as handle:
            content = json.load(handle)
        return [content.get(k) for k in keys]

    def close(self):
        pass


class JsonStoreFactory:
    def __init__(self, path):
        self.path = path

    def __call__(self):
        return JsonStore(self.path)


def test_live_lookup_sees_store_changes_between_batches(spark, tmp_path):
    store = tmp_path / "store.json"
    store.write_text(json.dumps({"a": "1"}))
    source, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    factory = JsonStoreFactory(str(store))
    write_lines(spark, source, ["a", "b"], 0)
    run_until_idle(live_word_count_query(spark, TopicSource(source), factory, out, ckpt))
    store.write_text(json.dumps({"a": "1", "b": "1"}))
    write_lines(spark, source, ["a", "b"], 2)
    run_until_idle(live_word_count_query(spark, TopicSource(source), factory, out, ckpt))
    got = collections.Counter(bytes(r["value"]).decode() for r in spark.read.parquet(out).collect())
    assert got == collections.Counter(["(a,1)", "(a,2)", "(b,1)"])


def test_topic_sink_round_trip(spark, tmp_path):
    source, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    keys = allowed_keys(spark.createDataFrame(DIMENSION, DIM_SNAPSHOT_SCHEMA))
    write_lines(spark, source, ["a b a", "c", "a", None, "a"], 0, copies=2)
    run_until_idle(topic_sink_query(spark, TopicSource(source), keys, out, ckpt))
    got = collections.Counter((bytes(r["key"]), bytes(r["value"])) for r in spark.read.parquet(out).collect())
    assert got == collections.Counter({(b"a b a", b"a b a"): 1, (b"a", b"a"): 2})


def test_dimension_stream_ignores_late_and_repeated_events(spark, tmp_path):
    snapshot = [("a", "string", "1"), ("b", "string", "1"), ("c", "hash", None)]
    events = [
        (1, T0 + dt.timedelta(hours=5), T0 + dt.timedelta(hours=5), "a", "set", "string", "2"),
        (2, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=6), "a", "set", "string", "late"),
        (3, T0 + dt.timedelta(hours=2), T0 + dt.timedelta(hours=6), "b", "del", None, None),
        (3, T0 + dt.timedelta(hours=2), T0 + dt.timedelta(hours=6), "b", "del", None, None),
        (4, T0 + dt.timedelta(hours=3), T0 + dt.timedelta(hours=7), "d", "set", "string", ""),
        (5, T0 + dt.timedelta(hours=3), T0 + dt.timedelta(hours=8), "d", "set", "list", None),
        (6, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=9), "b", "set", "string", "old"),
    ]
    changes_dir, ckpt = str(tmp_path / "changes"), str(tmp_path / "ckpt")
    table = VersionedTable(spark, str(tmp_path / "table"))
    snap_df = spark.createDataFrame(snapshot, DIM_SNAPSHOT_SCHEMA)
    for start in range(0, len(events), 3):
        chunk = events[start : start + 3]
        spark.createDataFrame(chunk, DIM_CHANGES_SCHEMA).coalesce(1).write.mode("append").parquet(changes_dir)
        run_until_idle(dimension_upsert_query(spark, changes_dir, snap_df, table, ckpt))
    got = {r["dim_key"]: (r["key_type"], r["dim_value"]) for r in table.read().collect()}
    assert got == {"a": ("string", "2"), "c": ("hash", None), "d": ("list", None)}
    batch = dimension_at(snap_df, spark.createDataFrame(events, DIM_CHANGES_SCHEMA))
    assert {r["dim_key"]: (r["key_type"], r["dim_value"]) for r in batch.collect()} == got


def test_frequent_words_stream_merges_batches(spark, tmp_path):
    import random

    from linetally.streaming.jobs import frequent_words_query

    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(3000)]
    weights = [1.0 / (i + 1) for i in range(len(vocabulary))]
    source = str(tmp_path / "in")
    words = rng.choices(vocabulary, weights=weights, k=30_000)
    for part in range(3):
        chunk = words[part * 10_000 : (part + 1) * 10_000]
        write_lines(spark, source, chunk, part * 10_000, partition=part)
    keys = spark.createDataFrame([(w,) for w in vocabulary], "dim_key string")
    reports = VersionedTable(spark, str(tmp_path / "reports"))
    writer = frequent_words_query(spark, TopicSource(source, max_files_per_trigger=1), keys, reports, str(tmp_path / "ckpt"))
    run_until_idle(writer)
    assert reports.latest_version() == 2
    got = {r["word"]: r["cnt"] for r in reports.read().collect()}
    exact = collections.Counter(words)
    n = len(words)
    assert {w for w, c in exact.items() if c >= 0.001 * n} <= set(got)
    for word, cnt in got.items():
        assert exact[word] >= 0.0005 * n and abs(cnt - exact[word]) <= 0.00025 * n


def test_streams_read_a_dump_stored_as_a_folder(spark, smallest, tmp_path):
    from linetally.streaming.jobs import topic_scan

    folder = tmp_path / "data"
    topic_records(spark, smallest).repartition(3).write.parquet(str(folder / "topic_records.parquet"))
    as_folder = collections.Counter((r["partition"], r["offset"]) for r in topic_scan(spark, str(folder)).collect())
    as_file = collections.Counter((r["partition"], r["offset"]) for r in topic_scan(spark, smallest).collect())
    assert as_folder == as_file and sum(as_file.values()) > 0


def test_lines_are_counted_without_a_row_for_each_token(spark):
    from linetally.functions.text import split_words
    from linetally.streaming.state import partial_line_counts

    texts = ["a b a", "a b a", "", " ", "\t\n", " a", "a  b ", "a\tb\nc\x0bd\x0ce\rf", "x\u00a0y\u3000 z\x1c", "é  \r\n", None, "a b c"]
    lines = spark.createDataFrame([(t,) for t in texts], "line string").coalesce(1)
    counted = partial_line_counts(lines, limit=3)
    found = collections.Counter()
    for r in counted.collect():
        found[r["word"]] += r["n"]
    assert found == collections.Counter(r[0] for r in lines.select(F.explode(split_words(F.col("line")))).collect())
    assert "Generate" not in counted._jdf.queryExecution().toString()


def test_state_bucket_count_is_pinned_by_the_checkpoint(spark, tmp_path):
    from linetally.streaming.state import state_buckets

    checkpoint = str(tmp_path / "ckpt")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert state_buckets(spark, checkpoint) == 16 * partitions
    assert state_buckets(spark, checkpoint, requested=7) == 16 * partitions
    assert state_buckets(spark, str(tmp_path / "other"), requested=7) == 7
