"""A lasting archive of topics, fed by dumps that overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.time import utc_day
from linetally.operators.bitmaps import bitmaps, range_of, without_seen
from linetally.operators.joins import broadcast_if_small
from linetally.session import new_run_dir, path_exists
from linetally.sources.tables import topic_records, topic_records_later
from linetally.sources.topic import RECORD_SCHEMA

ARCHIVE_COLUMNS = ("topic", "partition", "offset", "key", "value", "timestamp", "timestampType", "day")
_PARTITION = ("topic", "partition")


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """All archived messages, with the UTC ``day`` they were sent."""
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in RECORD_SCHEMA)}, day date"
    return spark.read.schema(schema).parquet(archive).select(*ARCHIVE_COLUMNS)


def archive_records(spark: SparkSession, records: DataFrame, archive: str) -> None:
    """Add the messages of a dump that the archive lacks.

    The archive is divided by topic and day.  What it holds is known from bitmaps of its
    offsets, so messages are compared without a shuffle while those stay small.  A run that
    fails half way is made good by repeating it.
    """
    if path_exists(spark, archive):
        held = bitmaps(read_archive(spark, archive).select(*_PARTITION, "offset"), "offset", _PARTITION)
        records = without_seen(records, broadcast_if_small(held.checkpoint(), ["bits"]), "offset", _PARTITION)
    # Neighbouring offsets stay together, so that a task writes few days.
    near = records.withColumn("_near", range_of(F.col("offset"))).repartition(*_PARTITION, "_near")
    once = near.dropDuplicates([*_PARTITION, "_near", "offset"]).drop("_near")
    dated = once.withColumn("day", utc_day(F.col("timestamp")))
    dated.write.mode("append").partitionBy("topic", "day").parquet(archive)


def topic_archive(spark: SparkSession, data_dir: str, archive: str | None = None) -> DataFrame:
    """Archive a dump of the topics and then a later one that overlaps it; the archive after both."""
    archive = archive or new_run_dir(spark, "topic_archive")
    for dump in (topic_records, topic_records_later):
        archive_records(spark, dump(spark, data_dir), archive)
    return read_archive(spark, archive)


TOPIC_ARCHIVE_SQL = """SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp"::TIMESTAMP AS "timestamp",
  "timestampType", ("timestamp" AT TIME ZONE 'UTC')::DATE AS day
FROM (FROM topic_records UNION ALL FROM topic_records_later)"""
