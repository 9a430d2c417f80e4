"""Topic bookkeeping: per-partition summaries, offset gaps, commits and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.ordered import bucket_of, next_in_order, previous_max

# Offsets per bucket for order-dependent checks within a partition.
OFFSET_BUCKET = 1 << 16


def messages_once(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): ``timestamp``, ``is_tombstone`` and
    ``copies`` (rows holding it).  Only narrow columns are shuffled."""
    return records.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("timestamp").alias("timestamp"),
        F.max(F.col("value").isNull().cast("int")).alias("is_tombstone"),
    )


def with_earlier_max(records: DataFrame, bucket_width: int = OFFSET_BUCKET) -> DataFrame:
    """Messages once each, with ``_earlier_max``: the latest timestamp among
    messages with a smaller offset in the same partition (null for the first)."""
    bucket = bucket_of("offset", bucket_width)
    msgs = messages_once(records).withColumn("_bucket", bucket)
    raw = records.withColumn("_bucket", bucket)
    return previous_max(msgs, ["topic", "partition"], "offset", "timestamp", "_bucket", "_earlier_max", raw)


def late_message_lag(
    records: DataFrame, bucket_width: int = OFFSET_BUCKET, accuracy: int = 10_000
) -> DataFrame:
    """Per (topic, partition): ``late`` messages (timestamp earlier than some
    message with a smaller offset), and how far they trail the latest earlier
    timestamp in milliseconds: ``max_lag_ms`` exactly, ``p50_lag_ms``,
    ``p90_lag_ms`` and ``p99_lag_ms`` from fixed-size quantile sketches (rank
    error about 1 / ``accuracy``).  A watermark delay of at least the lag kept
    by a stream keeps that share of late messages.  Partitions without late
    messages have no row."""
    msgs = with_earlier_max(records, bucket_width)
    lag_ms = (F.unix_micros(F.col("_earlier_max")) - F.unix_micros(F.col("timestamp"))) / F.lit(1000.0)
    late = msgs.where(F.col("timestamp") < F.col("_earlier_max")).select("topic", "partition", lag_ms.alias("lag"))
    quantiles = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return late.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("late"), F.max("lag").alias("max_lag_ms"), quantiles.alias("_q")
    ).select(
        "topic",
        "partition",
        "late",
        "max_lag_ms",
        F.col("_q")[0].alias("p50_lag_ms"),
        F.col("_q")[1].alias("p90_lag_ms"),
        F.col("_q")[2].alias("p99_lag_ms"),
    )


def partition_summary(records: DataFrame, bucket_width: int = OFFSET_BUCKET) -> DataFrame:
    """One row per (topic, partition): message and row counts, offset and time
    ranges, tombstones and late messages.

    A message is late when some message with a smaller offset in its partition
    has a later timestamp.
    """
    msgs = with_earlier_max(records, bucket_width)
    late = F.coalesce(F.col("timestamp") < F.col("_earlier_max"), F.lit(False))
    return msgs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("copies").cast("bigint").alias("row_count"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
        F.sum("is_tombstone").cast("bigint").alias("tombstones"),
        F.sum(late.cast("int")).cast("bigint").alias("late"),
    )


def offset_gaps(records: DataFrame, bucket_width: int = OFFSET_BUCKET) -> DataFrame:
    """Every maximal range of missing offsets between the first and last offset
    of each (topic, partition): ``gap_start`` and ``gap_end``, both inclusive."""
    bucket = bucket_of("offset", bucket_width)
    raw = records.select("topic", "partition", "offset").withColumn("_bucket", bucket)
    present = records.select("topic", "partition", "offset").distinct().withColumn("_bucket", bucket)
    present = next_in_order(present, ["topic", "partition"], "offset", "_bucket", "_next", raw)
    return present.where(F.col("_next") > F.col("offset") + 1).select(
        "topic",
        "partition",
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
    )


def latest_commits(offsets: DataFrame) -> DataFrame:
    """Each (group_id, topic, partition)'s latest commit by time, ties to the
    larger offset: ``committed_offset`` and ``committed_at``."""
    latest = F.max(F.struct("committed_at", "committed_offset")).alias("_latest")
    return offsets.groupBy("group_id", "topic", "partition").agg(latest).select(
        "group_id",
        "topic",
        "partition",
        F.col("_latest.committed_offset").alias("committed_offset"),
        F.col("_latest.committed_at").alias("committed_at"),
    )


def offset_ranges(records: DataFrame) -> DataFrame:
    """Each (topic, partition)'s first and last offset present."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )


def resume_positions(records: DataFrame, offsets: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Where ``group_id`` resumes reading ``topic`` in each partition present.

    The latest commit counts when it lies within [first, last + 1] of the
    offsets present (source 'commit'); otherwise reading starts at the first
    offset present (source 'earliest').
    """
    ranges = offset_ranges(records.where(F.col("topic") == F.lit(topic)))
    commits = latest_commits(
        offsets.where((F.col("group_id") == F.lit(group_id)) & (F.col("topic") == F.lit(topic)))
    ).select("partition", "committed_offset")
    joined = ranges.join(commits, "partition", "left")
    usable = F.col("committed_offset").between(F.col("first_offset"), F.col("last_offset") + 1)
    return joined.select(
        "partition",
        F.when(usable, F.col("committed_offset")).otherwise(F.col("first_offset")).alias("resume_offset"),
        F.when(usable, F.lit("commit")).otherwise(F.lit("earliest")).alias("source"),
    )


def consumer_lag(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Each group's latest commit per (topic, partition), the partition's end
    (last offset + 1, null if no records) and the lag between them."""
    ends = offset_ranges(records).select(
        "topic", "partition", (F.col("last_offset") + 1).alias("end_offset")
    )
    commits = latest_commits(offsets)
    return commits.join(ends, ["topic", "partition"], "left").select(
        "group_id",
        "topic",
        "partition",
        "committed_offset",
        "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
    )
