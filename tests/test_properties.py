"""Properties over generated topics: however a stream is cut into micro-batches,
its output equals the batch job's, and each word's counts are exactly 1..n."""

from __future__ import annotations

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linetally.operators.allowlist import allowed_keys, keep_allowed
from linetally.operators.records import one_copy, records_to_lines
from linetally.plans.wordcount import word_count_records
from linetally.sources.tables import DIM_SNAPSHOT_SCHEMA
from linetally.sources.topic import RECORD_SCHEMA, read_records
from linetally.streaming.jobs import TopicSource, run_until_idle, running_counts_query

T0 = dt.datetime(2026, 3, 2)
ALPHABET = ["a", "b", "A", " ", "  ", "\t", "\r\n", " ", ",", "é"]
line_text = st.lists(st.sampled_from(ALPHABET), max_size=6).map("".join)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    lines=st.lists(line_text, min_size=1, max_size=25),
    allowed_share=st.integers(min_value=0, max_value=3),
    cuts=st.integers(min_value=1, max_value=4),
)
def test_stream_output_equals_batch_output(spark, tmp_path_factory, lines, allowed_share, cuts):
    folder = tmp_path_factory.mktemp("prop")
    source = str(folder / "in")
    distinct = sorted(set(lines))
    dimension = [(line, "string", "1") for i, line in enumerate(distinct) if i % 4 >= allowed_share]
    keys = allowed_keys(spark.createDataFrame(dimension, DIM_SNAPSHOT_SCHEMA))
    rows = [(None, line.encode(), "lines.raw", i % 2, i, T0, 0) for i, line in enumerate(lines)]
    size = max(1, len(rows) // cuts)
    for start in range(0, len(rows), size):
        spark.createDataFrame(rows[start : start + size], RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    out, ckpt = str(folder / "out"), str(folder / "ckpt")
    run_until_idle(running_counts_query(spark, TopicSource(source, max_files_per_trigger=1), keys, out, ckpt))
    streamed = collections.Counter(bytes(r["value"]) for r in spark.read.parquet(out).collect())
    kept = one_copy(keep_allowed(records_to_lines(read_records(spark, source)), keys))
    batch = collections.Counter(bytes(r["value"]) for r in word_count_records(kept).collect())
    assert streamed == batch
    seen = collections.defaultdict(list)
    for value, times in streamed.items():
        word, _, count = value.decode()[1:-1].rpartition(",")
        seen[word].extend([int(count)] * times)
    for word, counts in seen.items():
        assert sorted(counts) == list(range(1, len(counts) + 1)), word
