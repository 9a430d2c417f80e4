"""Topic bookkeeping jobs: partition summaries, gaps, validation, positions, lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import offsets
from linetally.operators.records import STATUS_OK, classify_messages
from linetally.session import new_run_dir
from linetally.sources.tables import INPUT_TOPIC, JOB_GROUP, group_offsets, topic_records


def partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (topic, partition): messages, rows, offset and time ranges,
    tombstones and late messages, to size and check a run."""
    return offsets.partition_summary(topic_records(spark, data_dir))


PARTITION_SUMMARY_SQL = """WITH msgs AS (
  SELECT topic, "partition", "offset", count(*) AS copies, max("timestamp") AS ts,
    max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS tomb
  FROM topic_records GROUP BY topic, "partition", "offset"),
marked AS (
  SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_max
  FROM msgs)
SELECT topic, "partition", count(*) AS messages, sum(copies)::BIGINT AS row_count,
  min("offset") AS first_offset, max("offset") AS last_offset,
  min(ts)::TIMESTAMP AS min_timestamp, max(ts)::TIMESTAMP AS max_timestamp, sum(tomb)::BIGINT AS tombstones,
  sum(CASE WHEN ts < earlier_max THEN 1 ELSE 0 END)::BIGINT AS late
FROM marked GROUP BY topic, "partition\""""


def late_message_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition, how many messages arrive late and by how much, to choose
    a watermark delay before adding event-time windows."""
    return offsets.late_message_lag(topic_records(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offset ranges per (topic, partition), both ends inclusive."""
    return offsets.offset_gaps(topic_records(spark, data_dir))


OFFSET_GAPS_SQL = """WITH present AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
nexts AS (
  SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS next_offset
  FROM present)
SELECT topic, "partition", "offset" + 1 AS gap_start, next_offset - 1 AS gap_end
FROM nexts WHERE next_offset > "offset" + 1"""


def record_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify every message of the dump as 'tombstone', 'empty', 'malformed'
    or 'ok', with its number of copies.

    One copy of each message is written below ``output`` with ``copies`` and
    ``status``: ``outcome=clean`` holds one copy of every ok message, to pass on;
    ``outcome=quarantine`` holds the tombstones, empty and malformed messages and
    the ok messages that arrived in repeated copies.  Both outcomes come from one
    pass.  The result is the classification, read back.
    """
    path = output or new_run_dir(spark, "record_validation")
    classified = classify_messages(topic_records(spark, data_dir))
    ok = F.col("status") == F.lit(STATUS_OK)
    outcomes = (
        F.when(ok & (F.col("copies") > 1), F.array(F.lit("clean"), F.lit("quarantine")))
        .when(ok, F.array(F.lit("clean")))
        .otherwise(F.array(F.lit("quarantine")))
    )
    classified.withColumn("outcome", F.explode(outcomes)).write.partitionBy("outcome").parquet(path)
    written = spark.read.parquet(path)
    once = (F.col("outcome") == F.lit("clean")) | (F.col("status") != F.lit(STATUS_OK))
    return written.where(once).select("topic", "partition", "offset", "copies", "status")


RECORD_VALIDATION_SQL = """WITH rows AS (
  SELECT topic, "partition", "offset",
    CASE WHEN value IS NULL THEN 'tombstone'
         WHEN octet_length(value) = 0 THEN 'empty'
         WHEN try(decode(value)) IS NULL THEN 'malformed'
         ELSE 'ok' END AS status
  FROM topic_records)
SELECT topic, "partition", "offset", count(*) AS copies, any_value(status) AS status
FROM rows GROUP BY topic, "partition", "offset\""""


def resume_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the word-count job's group resumes in each partition of its topic."""
    return offsets.resume_positions(
        topic_records(spark, data_dir), group_offsets(spark, data_dir), JOB_GROUP, INPUT_TOPIC
    )


RESUME_POSITIONS_SQL = """WITH parts AS (
  SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset
  FROM topic_records WHERE topic = 'lines.raw' GROUP BY "partition"),
commits AS (
  SELECT "partition", committed_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM group_offsets WHERE group_id = 'wordcount-main' AND topic = 'lines.raw') WHERE rn = 1)
SELECT p."partition",
  CASE WHEN c.committed_offset BETWEEN p.first_offset AND p.last_offset + 1
       THEN c.committed_offset ELSE p.first_offset END AS resume_offset,
  CASE WHEN c.committed_offset BETWEEN p.first_offset AND p.last_offset + 1
       THEN 'commit' ELSE 'earliest' END AS source
FROM parts p LEFT JOIN commits c ON p."partition" = c."partition\""""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each group's latest commit trails the end of each partition."""
    return offsets.consumer_lag(topic_records(spark, data_dir), group_offsets(spark, data_dir))


CONSUMER_LAG_SQL = """WITH ends AS (
  SELECT topic, "partition", max("offset") + 1 AS end_offset FROM topic_records GROUP BY topic, "partition"),
commits AS (
  SELECT group_id, topic, "partition", committed_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
      ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM group_offsets) WHERE rn = 1)
SELECT c.group_id, c.topic, c."partition", c.committed_offset, e.end_offset,
  e.end_offset - c.committed_offset AS lag
FROM commits c LEFT JOIN ends e ON c.topic = e.topic AND c."partition" = e."partition\""""
