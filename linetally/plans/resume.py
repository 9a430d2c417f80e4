"""Restarting from a consumer group's commits.

After a stop, the job resumes in each partition at the offset its group last
committed.  Counts continue: a word's first new record carries its count from
before the stop plus one.  The same split into "before" and "from" the resume
offsets drives an incremental totals table that merges each new slice once.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.text import split_words
from linetally.operators.counts import count_records, expand_counts
from linetally.operators.counts import word_totals as count_words
from linetally.operators.joins import broadcast_if_small
from linetally.operators.offsets import resume_positions
from linetally.plans.common import LINES_SQL_PREFIX, kept_lines, tokens_sql
from linetally.plans.wordcount import publish
from linetally.session import new_run_dir
from linetally.sources.tables import INPUT_TOPIC, JOB_GROUP, group_offsets, topic_records
from linetally.sources.topic import of_topic
from linetally.sources.versioned import VersionedTable


def job_positions(spark: SparkSession, data_dir: str, group_id: str = JOB_GROUP) -> DataFrame:
    """``partition, resume_offset`` of the job's group; one row per topic partition."""
    positions = resume_positions(topic_records(spark, data_dir), group_offsets(spark, data_dir), group_id, INPUT_TOPIC)
    return positions.select("partition", "resume_offset")


def split_at_positions(kept: DataFrame, positions: DataFrame) -> DataFrame:
    """Kept lines with ``resumed``: whether the message lies at or after its
    partition's resume offset.  The positions hold one row per topic partition,
    a size bounded by the topic's partition count, and are broadcast when they
    measure small."""
    positions = broadcast_if_small(positions, ["partition", "resume_offset"])
    return kept.join(positions, "partition").withColumn(
        "resumed", F.col("offset") >= F.col("resume_offset")
    )


def new_commits(records: DataFrame, positions: DataFrame, group_id: str) -> DataFrame:
    """The offsets to commit once the resumed messages are published: per
    partition, one past the last offset read, or the resume offset if none."""
    read = (
        records.join(positions, "partition")
        .where(F.col("offset") >= F.col("resume_offset"))
        .groupBy("partition")
        .agg((F.max("offset") + 1).alias("_next"))
    )
    return positions.join(read, "partition", "left").select(
        F.lit(group_id).alias("group_id"),
        F.lit(INPUT_TOPIC).alias("topic"),
        "partition",
        F.coalesce(F.col("_next"), F.col("resume_offset")).alias("committed_offset"),
        F.current_timestamp().alias("committed_at"),
        F.lit(None).cast("string").alias("metadata"),
    )


def up_to(lines: DataFrame, ends: DataFrame) -> DataFrame:
    """``lines`` up to each partition's ``end`` offset; ``ends`` has one row per topic partition."""
    return lines.join(F.broadcast(ends.withColumnRenamed("partition", "_partition")), F.col("partition") == F.col("_partition")).where(
        F.col("offset") <= F.col("end")
    ).drop("_partition", "end")


def filtered_word_count_resume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    commits: str | None = None,
    group_id: str = JOB_GROUP,
) -> DataFrame:
    """Restart the job at its group's committed positions.

    Counts before the positions are restored from the messages below them
    (one partial aggregation), only messages at or after them are published,
    and the new positions are committed after the records are written.
    """
    positions = job_positions(spark, data_dir, group_id)
    # The end is fixed before anything is counted: later messages wait for the next start.
    records = of_topic(topic_records(spark, data_dir), INPUT_TOPIC).select("partition", "offset")
    commits_made = new_commits(records, positions, group_id).checkpoint()
    lines = up_to(kept_lines(spark, data_dir), commits_made.select("partition", (F.col("committed_offset") - 1).alias("end")))
    flagged = split_at_positions(lines, positions)
    words = flagged.select("resumed", F.explode(split_words(F.col("line"))).alias("word"))
    counts = words.groupBy("word").agg(
        F.count_if(~F.col("resumed")).alias("_before"), F.count_if(F.col("resumed")).alias("_new")
    )
    ranges = counts.select(
        "word", (F.col("_before") + 1).alias("lo"), (F.col("_before") + F.col("_new")).alias("hi")
    )
    published = publish(spark, count_records(expand_counts(ranges)), "filtered_word_count_resume", output)
    commit_path = commits or new_run_dir(spark, "group_commits")
    commits_made.write.mode("append").parquet(commit_path)
    return published


_POSITIONS_SQL = """,
parts AS (
  SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset
  FROM topic_records WHERE topic = 'lines.raw' GROUP BY "partition"),
commits AS (
  SELECT "partition", committed_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM group_offsets WHERE group_id = 'wordcount-main' AND topic = 'lines.raw') WHERE rn = 1),
positions AS (
  SELECT p."partition", CASE WHEN c.committed_offset BETWEEN p.first_offset AND p.last_offset + 1
    THEN c.committed_offset ELSE p.first_offset END AS resume_offset
  FROM parts p LEFT JOIN commits c ON p."partition" = c."partition")"""

FILTERED_WORD_COUNT_RESUME_SQL = (
    LINES_SQL_PREFIX
    + tokens_sql("kept", "tokens")
    + _POSITIONS_SQL
    + """,
counts AS (
  SELECT t.word, count(*) FILTER (WHERE t."offset" < p.resume_offset) AS before_cnt,
    count(*) FILTER (WHERE t."offset" >= p.resume_offset) AS new_cnt
  FROM tokens t JOIN positions p ON t."partition" = p."partition" GROUP BY t.word),
expanded AS (SELECT word, unnest(generate_series(before_cnt + 1, before_cnt + new_cnt)) AS cnt FROM counts)
SELECT encode('(' || word || ',' || cnt || ')') AS key, encode('(' || word || ',' || cnt || ')') AS value
FROM expanded"""
)


def slice_id(positions: DataFrame, records: DataFrame) -> str:
    """The offsets a slice covers: per partition, from the resume offset to the
    last offset present, as ``topic:partition@first-last;...``.

    The positions hold one row per topic partition, so collecting them is bounded.
    """
    ends = records.groupBy("partition").agg(F.max("offset").alias("end"))
    rows = positions.join(ends, "partition", "left").orderBy("partition").collect()
    return ";".join(f"{INPUT_TOPIC}:{r['partition']}@{r['resume_offset']}-{r['end']}" for r in rows)


def merged_ends(slices: list[str]) -> dict[int, int]:
    """The last offset merged in each partition, from slice ids."""
    ends: dict[int, int] = {}
    for partition, last in re.findall(r"(\d+)@\d+-(\d+)", ";".join(slices)):
        ends[int(partition)] = max(ends.get(int(partition), -1), int(last))
    return ends


def merge_totals(table: VersionedTable, increments: DataFrame, slice_name: str) -> int:
    """Add ``word, cnt`` increments into the latest version of a totals table.

    Existing words gain the increment, new words are inserted.  Returns the
    latest version; a slice merged before changes nothing.  The log holds one
    row per version, so collecting it is cheap.
    """
    log = {row["slice_id"]: row["version"] for row in table.log().collect()}
    current_version = max(log.values())
    if slice_name in log:
        return current_version
    current = table.read(current_version).withColumnRenamed("cnt", "_old")
    merged = current.join(increments.withColumnRenamed("cnt", "_add"), "word", "full_outer").select(
        "word", (F.coalesce(F.col("_old"), F.lit(0)) + F.coalesce(F.col("_add"), F.lit(0))).alias("cnt")
    )
    table.commit(merged, current_version + 1, slice_name)
    return current_version + 1


def word_totals_upsert(
    spark: SparkSession, data_dir: str, table: str | None = None, group_id: str = JOB_GROUP
) -> DataFrame:
    """Keep a word totals table current by merging the topic's new slice.

    The table starts with the totals of kept messages below the group's resume
    offsets; the messages at or after them are then merged in by word.  The log
    holds the offset merged through per partition, so later runs on the same table
    merge only messages beyond it.
    """
    target = VersionedTable(spark, table or new_run_dir(spark, "word_totals"))
    positions = job_positions(spark, data_dir, group_id)
    merged = merged_ends([row["slice_id"] for row in target.log().collect()]) if target.latest_version() is not None else {}
    if merged:
        known = [(r["partition"], merged.get(r["partition"], -1) + 1) for r in positions.collect()]
        positions = spark.createDataFrame(known, "partition int, resume_offset long")
    # One reading of the topic fixes where the slice ends; later messages are the next slice's.
    records = of_topic(topic_records(spark, data_dir), INPUT_TOPIC).select("partition", "offset")
    slice_name = slice_id(positions, records)
    ends = merged_ends([slice_name])
    if merged and all(merged.get(partition, -1) >= end for partition, end in ends.items()):
        return target.read(target.latest_version())
    lines = up_to(kept_lines(spark, data_dir), spark.createDataFrame(list(ends.items()), "partition int, end long"))
    flagged = split_at_positions(lines, positions)
    words = flagged.select("resumed", F.explode(split_words(F.col("line"))).alias("word"))
    # One pass over the topic counts both sides of the resume offsets; the
    # counts (one row per word) are written once and read for both steps.
    counts = words.groupBy("word").agg(
        F.count_if(~F.col("resumed")).alias("_before"), F.count_if(F.col("resumed")).alias("_after")
    ).checkpoint()

    if target.latest_version() is None:
        initial = counts.where(F.col("_before") > 0).select("word", F.col("_before").alias("cnt"))
        target.commit(initial, 0, "initial")
    increments = counts.where(F.col("_after") > 0).select("word", F.col("_after").alias("cnt"))
    version = merge_totals(target, increments, slice_name)
    return target.read(version)


WORD_TOTALS_UPSERT_SQL = (
    LINES_SQL_PREFIX + tokens_sql("kept", "tokens") + "\nSELECT word, count(*) AS cnt FROM tokens GROUP BY word"
)
