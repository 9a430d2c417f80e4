"""Every batch and stream job against the SQL that states its result.

The SQL runs on DuckDB over the same tables.  The odd tables hold nulls,
repeated rows, repeated keys and malformed text.
"""

from __future__ import annotations

import collections
import os

import duckdb
import pytest

from linetally.plans import allowlist, archive, continuation, dimension, restatement, resume, topic, wordcount
from linetally.streaming import jobs as streams
from linetally.streaming import progress

TABLES = ["topic_records", "topic_records_later", "output_records", "dim_snapshot", "dim_changes", "group_offsets"]

JOBS = [
    (wordcount.records_to_lines, wordcount.RECORDS_TO_LINES_SQL),
    (wordcount.lines_to_records, wordcount.LINES_TO_RECORDS_SQL),
    (wordcount.tokenize, wordcount.TOKENIZE_SQL),
    (wordcount.allowlist_filter, wordcount.ALLOWLIST_FILTER_SQL),
    (wordcount.word_totals, wordcount.WORD_TOTALS_SQL),
    (wordcount.format_counts, wordcount.FORMAT_COUNTS_SQL),
    (wordcount.top_words, wordcount.TOP_WORDS_SQL),
    (wordcount.running_counts, wordcount.RUNNING_COUNTS_SQL),
    (wordcount.filtered_word_count, wordcount.FILTERED_WORD_COUNT_SQL),
    (wordcount.unfiltered_word_count, wordcount.UNFILTERED_WORD_COUNT_SQL),
    (wordcount.final_counts_from_output, wordcount.FINAL_COUNTS_FROM_OUTPUT_SQL),
    (wordcount.allowlist_hit_counts, wordcount.ALLOWLIST_HIT_COUNTS_SQL),
    (wordcount.unmatched_lines, wordcount.UNMATCHED_LINES_SQL),
    (wordcount.hot_lines, wordcount.HOT_LINES_SQL),
    (wordcount.output_audit, wordcount.OUTPUT_AUDIT_SQL),
    (topic.partition_summary, topic.PARTITION_SUMMARY_SQL),
    (topic.offset_gaps, topic.OFFSET_GAPS_SQL),
    (topic.record_validation, topic.RECORD_VALIDATION_SQL),
    (topic.resume_positions, topic.RESUME_POSITIONS_SQL),
    (topic.consumer_lag, topic.CONSUMER_LAG_SQL),
    (dimension.dimension_load, dimension.DIMENSION_LOAD_SQL),
    (dimension.dimension_upsert, dimension.DIMENSION_UPSERT_SQL),
    (dimension.dimension_as_of, dimension.DIMENSION_AS_OF_SQL),
    (dimension.filtered_word_count_replay, dimension.FILTERED_WORD_COUNT_REPLAY_SQL),
    (resume.filtered_word_count_resume, resume.FILTERED_WORD_COUNT_RESUME_SQL),
    (resume.word_totals_upsert, resume.WORD_TOTALS_UPSERT_SQL),
    (wordcount.trending_words, wordcount.TRENDING_WORDS_SQL),
    (continuation.filtered_word_count_next_dump, continuation.FILTERED_WORD_COUNT_NEXT_DUMP_SQL),
    (continuation.filtered_word_count_recovery, continuation.FILTERED_WORD_COUNT_RECOVERY_SQL),
    (dimension.dimension_history, dimension.DIMENSION_HISTORY_SQL),
    (archive.topic_archive, archive.TOPIC_ARCHIVE_SQL),
    (restatement.word_totals_restatement, restatement.WORD_TOTALS_RESTATEMENT_SQL),
    (continuation.output_repair, continuation.OUTPUT_REPAIR_SQL),
    (streams.filtered_word_count_rescale, streams.FILTERED_WORD_COUNT_RESCALE_SQL),
    (progress.word_count_progress_stream, progress.WORD_COUNT_PROGRESS_STREAM_SQL),
    (allowlist.allowlist_change_impact, allowlist.ALLOWLIST_CHANGE_IMPACT_SQL),
    (streams.hourly_word_count_stream, streams.HOURLY_WORD_COUNT_STREAM_SQL),
    (streams.topic_scan, streams.TOPIC_SCAN_SQL),
    (streams.topic_sink, streams.TOPIC_SINK_SQL),
    (streams.filtered_word_count_stream, streams.FILTERED_WORD_COUNT_STREAM_SQL),
    (streams.running_counts_stream, streams.RUNNING_COUNTS_STREAM_SQL),
    (streams.word_totals_stream, streams.WORD_TOTALS_STREAM_SQL),
    (streams.dimension_upsert_stream, streams.DIMENSION_UPSERT_STREAM_SQL),
]


def normal(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def oracle(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, collections.Counter(tuple(normal(v) for v in row) for row in result.fetchall())


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_its_sql(spark, data_root, folder_name, job, sql):
    folder = os.path.join(data_root, folder_name)
    df = job(spark, folder)
    got = collections.Counter(tuple(normal(v) for v in row) for row in df.collect())
    columns, want = oracle(folder, sql)
    assert df.columns == columns
    assert got == want


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_estimates_on_the_tables(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    exact = {r["word"]: r["cnt"] for r in wordcount.word_totals(spark, folder).collect()}
    n = sum(exact.values())
    estimate = wordcount.approx_distinct_words(spark, folder).first()["distinct_words"]
    assert abs(estimate - len(exact)) <= 0.02 * len(exact)
    for report in (wordcount.approx_top_words, streams.approx_top_words_stream):
        top = {r["word"]: r["cnt"] for r in report(spark, folder).collect()}
        assert {w for w, c in exact.items() if c >= 0.001 * n} <= set(top)
        for word, cnt in top.items():
            assert exact[word] >= 0.0005 * n and abs(cnt - exact[word]) <= 0.0005 * n


def test_record_validation_writes_clean_and_quarantine(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    out = str(tmp_path / "validation")
    classes = {(r["topic"], r["partition"], r["offset"]): (r["copies"], r["status"]) for r in topic.record_validation(spark, folder, out).collect()}
    clean = spark.read.parquet(f"{out}/outcome=clean").collect()
    quarantine = spark.read.parquet(f"{out}/outcome=quarantine").collect()
    clean_keys = [(r["topic"], r["partition"], r["offset"]) for r in clean]
    assert len(clean_keys) == len(set(clean_keys))
    assert set(clean_keys) == {k for k, (_, status) in classes.items() if status == "ok"}
    held = {(r["topic"], r["partition"], r["offset"]) for r in quarantine}
    assert held == {k for k, (copies, status) in classes.items() if status != "ok" or copies > 1}
    assert all(r["value"] is not None and r["status"] == "ok" for r in clean)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_late_message_lag_agrees_with_the_summary(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    summary = {(r["topic"], r["partition"]): r["late"] for r in topic.partition_summary(spark, folder).collect()}
    lag = {(r["topic"], r["partition"]): r for r in topic.late_message_lag(spark, folder).collect()}
    assert {k: r["late"] for k, r in lag.items()} == {k: v for k, v in summary.items() if v}
    for r in lag.values():
        assert 0 < r["p50_lag_ms"] <= r["p90_lag_ms"] <= r["p99_lag_ms"] <= r["max_lag_ms"]
