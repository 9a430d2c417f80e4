"""Resuming from commits: slices merge once, new positions are committed."""

from __future__ import annotations

import collections
import os

from pyspark.sql import functions as F

from linetally.plans.resume import filtered_word_count_resume, word_totals_upsert
from linetally.plans.wordcount import word_totals
from linetally.sources.versioned import VersionedTable


def test_merging_the_same_slice_twice_changes_nothing(spark, smallest, tmp_path):
    table = str(tmp_path / "totals")
    first = collections.Counter({r["word"]: r["cnt"] for r in word_totals_upsert(spark, smallest, table).collect()})
    second = collections.Counter({r["word"]: r["cnt"] for r in word_totals_upsert(spark, smallest, table).collect()})
    exact = collections.Counter({r["word"]: r["cnt"] for r in word_totals(spark, smallest).collect()})
    assert first == second == exact
    log = VersionedTable(spark, table).log().collect()
    assert sorted(r["version"] for r in log) == [0, 1]


def test_resume_commits_the_positions_it_read_to(spark, smallest, tmp_path):
    commits = str(tmp_path / "commits")
    out = filtered_word_count_resume(spark, smallest, output=str(tmp_path / "out"), commits=commits)
    assert out.count() > 0
    written = spark.read.parquet(commits)
    records = spark.read.parquet(os.path.join(smallest, "topic_records.parquet")).where(F.col("topic") == "lines.raw")
    ends = {r["partition"]: r["end"] for r in records.groupBy("partition").agg((F.max("offset") + 1).alias("end")).collect()}
    got = {r["partition"]: r["committed_offset"] for r in written.collect()}
    assert got == ends
    assert {r["group_id"] for r in written.collect()} == {"wordcount-main"}
