"""The word count as an endless job that can be watched: what it read, kept and counted.

Messages are counted the way words are.  Each one adds an entry to the stream of words that no
line can hold, since it has a space in it, so the numbers come from the same pass and the same
state as the records, and a stop or a retried micro-batch neither loses nor repeats any.
"""

from __future__ import annotations

import signal
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from linetally.functions.text import split_words
from linetally.operators.allowlist import allowed_keys, matching_keys
from linetally.operators.counts import count_records, expand_counts
from linetally.operators.joins import fits_broadcast
from linetally.operators.records import records_to_lines
from linetally.plans.common import KEPT_TOKENS_SQL_PREFIX
from linetally.session import new_run_dir
from linetally.sources.tables import dim_snapshot
from linetally.sources.topic import OUTPUT_SCHEMA
from linetally.streaming.jobs import TopicSource, dump_source, run_until_idle
from linetally.streaming.state import RANGE_SCHEMA, count_ranges, partial_counts, state_buckets

READ, KEPT = "messages read", "messages kept"
PROGRESS_COLUMNS = ("messages", "kept", "rejected", "tokens")
_PROGRESS = ", ".join(f"{name} long" for name in PROGRESS_COLUMNS)


def _progress(ranges: DataFrame) -> dict[str, int]:
    """What a micro-batch read, kept, rejected and counted."""
    new = F.col("hi") - F.col("lo") + 1
    row = ranges.agg(
        *(F.coalesce(F.sum(F.when(F.col("word") == name, new)), F.lit(0)).alias(name) for name in (READ, KEPT)),
        F.coalesce(F.sum(F.when(~F.col("word").isin(READ, KEPT), new)), F.lit(0)).alias("tokens"),
    ).first()
    return {"messages": row[READ], "kept": row[KEPT], "rejected": row[READ] - row[KEPT], "tokens": row["tokens"]}


def watched_word_count_query(
    spark: SparkSession,
    source: TopicSource,
    keys: DataFrame,
    output: str,
    checkpoint: str,
    kafka: dict[str, str] | None = None,
    report: Callable[[int, dict[str, int]], None] | None = None,
) -> DataStreamWriter:
    """The job as a stream that tells after every micro-batch how far it got.

    Below ``output`` each micro-batch writes its records (``records``, or a Kafka topic with the
    options in ``kafka``) and then one row of numbers (``progress``); a retried one replaces its
    own.  ``report`` is called with the micro-batch's number and its numbers.
    """
    lines = source.once_each(records_to_lines(source.read(spark)))
    dealt, keys_dealt, same = matching_keys(lines, keys.distinct(), small=fits_broadcast(keys, ["dim_key"]))
    looked_up = dealt.join(keys_dealt, same, "left")
    kept = F.concat(F.array(F.lit(READ), F.lit(KEPT)), split_words(F.col("line")))
    entries = F.when(F.col("dim_key").isNotNull(), kept).otherwise(F.array(F.lit(READ)))
    words = partial_counts(looked_up.select(F.explode(entries).alias("word")))
    ranges = count_ranges(words, weight="n", buckets=state_buckets(spark, checkpoint))

    def write_batch(batch: DataFrame, number: int) -> None:
        # Written first, one row for each distinct word, so that the micro-batch runs only once.
        folder = f"{output}/ranges/batch={number}"
        batch.write.mode("overwrite").parquet(folder)
        written = batch.sparkSession.read.schema(RANGE_SCHEMA).parquet(folder)
        records = count_records(expand_counts(written.where(~F.col("word").isin(READ, KEPT))))
        if kafka:
            records.write.format("kafka").options(**kafka).save()
        else:
            records.write.mode("overwrite").parquet(f"{output}/records/batch={number}")
        numbers = _progress(written)
        row = [tuple(numbers[name] for name in PROGRESS_COLUMNS)]
        table = batch.sparkSession.createDataFrame(row, _PROGRESS).coalesce(1)
        table.write.mode("overwrite").parquet(f"{output}/progress/batch={number}")
        if report:
            report(number, numbers)

    return ranges.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)


def run_until_stopped(writer: DataStreamWriter, stop: threading.Event, every: str = "10 seconds") -> None:
    """Run a query without end, a micro-batch ``every`` so often, until ``stop`` is set.

    A failure of the query is raised.  The next start with the same checkpoint goes on where
    this one stopped.
    """
    query = writer.trigger(processingTime=every).start()
    try:
        while not stop.is_set() and not query.awaitTermination(1):
            pass
    finally:
        query.stop()


def stop_on_signals() -> threading.Event:
    """An event that is set when the process is asked to end."""
    stop = threading.Event()
    for number in (signal.SIGTERM, signal.SIGINT):
        signal.signal(number, lambda *_: stop.set())
    return stop


def total_progress(spark: SparkSession, output: str) -> DataFrame:
    """The sums of all micro-batches that ended so far."""
    written = spark.read.schema(_PROGRESS).option("recursiveFileLookup", "true").parquet(f"{output}/progress")
    return written.agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in PROGRESS_COLUMNS))


def word_count_progress_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole job as a watched stream; how many messages it read, kept and rejected, and tokens."""
    run = new_run_dir(spark, "word_count_progress_stream")
    spark.createDataFrame([], _PROGRESS).write.parquet(f"{run}/progress/none")
    keys = allowed_keys(dim_snapshot(spark, data_dir))
    run_until_idle(watched_word_count_query(spark, dump_source(spark, data_dir), keys, run, f"{run}/checkpoint"))
    return total_progress(spark, run)


def read_records(spark: SparkSession, output: str) -> DataFrame:
    """The records that a watched word count wrote to ``output``."""
    return spark.read.schema(OUTPUT_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{output}/records")


WORD_COUNT_PROGRESS_STREAM_SQL = KEPT_TOKENS_SQL_PREFIX + """
SELECT (SELECT count(*) FROM lines) AS messages, (SELECT count(*) FROM kept) AS kept,
  (SELECT count(*) FROM lines) - (SELECT count(*) FROM kept) AS rejected, (SELECT count(*) FROM tokens) AS tokens"""
