"""Archive, restated totals and history beyond what the SQL comparison covers."""

import datetime as dt

from linetally.operators.dimension import content_periods
from linetally.plans.archive import read_archive, topic_archive
from linetally.plans.restatement import word_totals_restatement
from linetally.plans.wordcount import word_totals
from linetally.sources.versioned import VersionedTable
from test_dimension import T0, frames, make_store, replay


def test_archiving_again_adds_nothing(spark, smallest, tmp_path):
    archive = str(tmp_path / "archive")
    count = topic_archive(spark, smallest, archive).count()
    files = sorted((tmp_path / "archive").rglob("*.parquet"))
    assert topic_archive(spark, smallest, archive).count() == count == read_archive(spark, archive).count()
    assert sum(spark.read.parquet(str(f)).count() for f in set((tmp_path / "archive").rglob("*.parquet")) - set(files)) == 0
    assert {f.parent.parent.name for f in files} == {"topic=lines.raw", "topic=lines.audit"}


def test_restated_table_is_right(spark, smallest, tmp_path):
    changed = {r["word"]: r["new_cnt"] for r in word_totals_restatement(spark, smallest, str(tmp_path / "t")).collect()}
    stored = {r["word"]: r["cnt"] for r in VersionedTable(spark, str(tmp_path / "t")).read().collect()}
    old = {r["word"]: r["cnt"] for r in word_totals(spark, smallest).collect()}
    assert changed and stored == {word: count for word, count in (old | changed).items() if count}


def test_periods_match_the_store_at_each_instant(spark):
    snapshot, changes = make_store(4)
    periods = content_periods(*frames(spark, snapshot, changes)).collect()
    for hour in range(-1, 62):
        at = T0 + dt.timedelta(hours=hour)
        held = {
            (p["dim_key"], p["key_type"], p["dim_value"])
            for p in periods
            if (p["valid_from"] is None or p["valid_from"] <= at) and (p["valid_to"] is None or at < p["valid_to"])
        }
        assert held == {(key, kind, value) for key, (kind, value, _) in replay(snapshot, changes, at).items()}
    for a in periods:
        assert a["valid_to"] is None or not any(
            (b["dim_key"], b["key_type"], b["dim_value"], b["valid_from"]) == (a["dim_key"], a["key_type"], a["dim_value"], a["valid_to"])
            for b in periods
        )
