"""Physical plans: filters reach the scan, the allow-list is broadcast only after
measuring it, and batch word counting runs without Python on the executors."""

from __future__ import annotations

import re

from linetally.operators.allowlist import allowed_keys, keep_allowed
from linetally.operators.counts import running_counts
from linetally.operators.offsets import offset_gaps, partition_summary
from linetally.operators.records import records_to_lines
from linetally.operators.tokenize import tokenize
from linetally.plans import wordcount
from linetally.plans.common import kept_lines, present_lines
from linetally.plans.dimension import kept_at_message_time
from linetally.plans.wordcount import running_counts as running_word_counts
from linetally.plans.wordcount import word_count_records
from linetally.sources.tables import dim_snapshot, topic_records
from linetally.sources.topic import of_topic

PYTHON_NODES = re.compile(r"MapInPandas|ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_jobs_run_without_python(spark, smallest):
    frames = [
        word_count_records(kept_lines(spark, smallest)),
        word_count_records(present_lines(spark, smallest)),
        running_counts(tokenize(kept_lines(spark, smallest))),
        partition_summary(topic_records(spark, smallest)),
        offset_gaps(topic_records(spark, smallest)),
        word_count_records(kept_at_message_time(spark, smallest)),
    ]
    for df in frames:
        text = plan(df)
        assert not PYTHON_NODES.search(text), text


def test_topic_filter_and_columns_reach_the_scan(spark, smallest):
    text = plan(word_count_records(kept_lines(spark, smallest)))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,lines.raw)]" in text
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in text


def test_allow_list_broadcast_follows_the_measured_size(spark, smallest):
    lines = records_to_lines(of_topic(topic_records(spark, smallest), "lines.raw"))
    keys = allowed_keys(dim_snapshot(spark, smallest))
    assert "BroadcastHashJoin" in plan(keep_allowed(lines, keys))
    over = plan(keep_allowed(lines, keys, broadcast_limit=1))
    assert "SortMergeJoin" in over and "BroadcastHashJoin" not in over


def test_running_counts_read_the_topic_once_and_shuffle_no_tokens(spark, smallest):
    df = running_word_counts(spark, smallest)
    df.collect()
    text = plan(df).split("== Initial Plan ==")[0]
    assert text.count("FileScan parquet [value") == 1, text
    assert not re.search(r"Exchange hashpartitioning\([^)]*\boffset#", text), text
    assert not re.search(r"Exchange hashpartitioning\(word#\d+, partition#\d+, _bucket#", text), text


def test_the_unfiltered_count_shuffles_no_single_messages(spark, smallest, monkeypatch):
    published = []
    monkeypatch.setattr(wordcount, "publish", lambda spark, records, *rest: published.append(records))
    wordcount.unfiltered_word_count(spark, smallest)
    assert "LeftAnti" in plan(published[0])
