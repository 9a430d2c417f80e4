"""Upserts and restarts on a topic that grows between and during runs."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from linetally.operators.sketches import approx_distinct
from linetally.plans import dimension, resume, wordcount


def _half(spark, source, target):
    """The tables of ``source`` with the topic up to its median offset; returns the rest."""
    target.mkdir()
    for table in ("dim_snapshot.parquet", "group_offsets.parquet"):
        shutil.copyfile(f"{source}/{table}", target / table)
    records = spark.read.parquet(f"{source}/topic_records.parquet")
    middle = records.approxQuantile("offset", [0.5], 0.0)[0]
    records.where(F.col("offset") <= middle).write.parquet(f"{target}/topic_records.parquet")
    return records.where(F.col("offset") > middle)


def test_upsert_merges_each_message_once(spark, smallest, tmp_path):
    rest = _half(spark, smallest, tmp_path / "tables")
    data, table = str(tmp_path / "tables"), str(tmp_path / "totals")
    resume.word_totals_upsert(spark, data, table)
    rest.write.mode("append").parquet(f"{data}/topic_records.parquet")
    for _ in range(2):
        found = {tuple(r) for r in resume.word_totals_upsert(spark, data, table).collect()}
        assert found == {tuple(r) for r in wordcount.word_totals(spark, data).collect()}


def test_commits_end_where_counting_ended(spark, smallest, tmp_path, monkeypatch):
    rest = _half(spark, smallest, tmp_path / "tables")
    data, commits = str(tmp_path / "tables"), str(tmp_path / "commits")
    ends = dict(
        spark.read.parquet(f"{data}/topic_records.parquet").where("topic = 'lines.raw'")
        .groupBy("partition").agg(F.max("offset")).collect()
    )
    publish = resume.publish

    def grow(*args, **kwargs):
        out = publish(*args, **kwargs)
        rest.write.mode("append").parquet(f"{data}/topic_records.parquet")
        return out

    monkeypatch.setattr(resume, "publish", grow)
    resume.filtered_word_count_resume(spark, data, str(tmp_path / "out"), commits)
    for row in spark.read.parquet(commits).collect():
        assert row["committed_offset"] <= ends[row["partition"]] + 1


def test_empty_word_counts_as_distinct(spark):
    words = spark.createDataFrame([("",), ("a",), ("",)], "word string")
    assert approx_distinct(words).first()[0] == 2


def test_as_of_ignores_the_time_zone(spark, smallest):
    rows = []
    for zone in ("America/New_York", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows.append(sorted(map(str, dimension.dimension_as_of(spark, smallest).select("dim_key").collect())))
    assert rows[0] == rows[1]


def test_a_later_dump_taken_twice_adds_nothing(spark, smallest, tmp_path):
    from linetally.plans.continuation import filtered_word_count_next_dump

    state = str(tmp_path / "state")
    assert filtered_word_count_next_dump(spark, smallest, state).count() > 0
    assert filtered_word_count_next_dump(spark, smallest, state).count() == 0
