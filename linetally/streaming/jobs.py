"""The jobs as Structured Streaming queries.

Each query reads the topic from its earliest offset, keeps its progress and
state in a checkpoint folder, and appends its results to a folder (or topic).
Stopping and restarting with the same checkpoint continues where it stopped,
with no message lost or counted twice.  The ``*_query`` functions build the
writer for a long-running deployment; the functions named after a job run it
with ``run_until_idle`` until the input present now is consumed
(``availableNow``) and return its output read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linetally.functions.text import split_words
from linetally.functions.time import utc_hour
from linetally.operators.allowlist import allowed_keys, keep_allowed, live_lookup
from linetally.operators.counts import count_records
from linetally.operators.dimension import apply_latest, latest_changes, snapshot_table
from linetally.operators.records import lines_to_records, records_to_lines
from linetally.operators.sketches import SKETCH_ERROR_FACTOR, report_size, tracked_items
from linetally.plans.common import KEPT_TOKENS_SQL_PREFIX, LINES_SQL_PREFIX
from linetally.plans.dimension import DIMENSION_UPSERT_SQL
from linetally.plans.wordcount import FILTERED_WORD_COUNT_SQL, WORD_TOTALS_SQL
from linetally.session import new_run_dir
from linetally.sources.parted import PartedTable
from linetally.sources.store import StoreClientFactory
from linetally.sources.tables import DIM_CHANGES_SCHEMA, INPUT_TOPIC, dim_snapshot, stream_location
from linetally.sources.topic import OUTPUT_SCHEMA, RECORD_SCHEMA, of_topic, stream_records
from linetally.sources.versioned import VersionedTable
from linetally.streaming.state import running_counts as running_counts_of
from linetally.streaming.move import carried_state, move_state
from linetally.streaming.state import first_copies, state_buckets


@dataclass
class TopicSource:
    """Where a stream reads the topic: a folder of record files (optionally only
    names matching ``file_glob``), or Kafka when ``fmt`` is 'kafka'.

    ``repeats`` says whether the source may deliver a (partition, offset) twice.
    Dumps of a topic may, so streams keep bitmaps of the offsets they have read
    to drop repeats; Kafka never does, so its streams keep no such state.
    """

    path: str | None
    file_glob: str | None = None
    fmt: str = "parquet"
    options: dict[str, str] | None = None
    max_files_per_trigger: int | None = None
    repeats: bool | None = None
    topic: str = INPUT_TOPIC

    def read(self, spark: SparkSession) -> DataFrame:
        """Records of ``topic``."""
        records = stream_records(spark, self.path, self.fmt, self.options, self.file_glob, self.max_files_per_trigger)
        return of_topic(records, self.topic)

    def once_each(self, messages: DataFrame, seen: DataFrame | None = None) -> DataFrame:
        """``messages`` with repeated (partition, offset) rows dropped, when the
        source can repeat them.  ``seen`` tells what another stream has read."""
        repeats = self.fmt != "kafka" if self.repeats is None else self.repeats
        return first_copies(messages, seen) if repeats else messages


def dump_source(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None, table: str = "topic_records"
) -> TopicSource:
    """A topic dump in a data folder as a stream source."""
    path, file_glob = stream_location(spark, data_dir, table)
    return TopicSource(path, file_glob, max_files_per_trigger=max_files_per_trigger)


def run_until_idle(writer: DataStreamWriter, timeout_s: float | None = None) -> StreamingQuery:
    """Start a query that consumes what is available now, and wait until it is done.

    With ``timeout_s``, stop it after so many seconds and raise.
    """
    query = writer.trigger(availableNow=True).start()
    try:
        if timeout_s is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_s):
            raise TimeoutError(f"streaming query did not finish within {timeout_s}s")
    finally:
        if query.isActive:
            query.stop()
    return query


# --- the stream's stages ------------------------------------------------------


def kept_stream(
    spark: SparkSession,
    source: TopicSource,
    keys: DataFrame,
    keep: tuple[str, ...] = ("partition", "offset"),
    seen: DataFrame | None = None,
) -> DataFrame:
    """Messages of the input topic whose line the store snapshot allows, once each.

    The allow-list join (stream-static) runs first so the repeat check only
    remembers kept messages.
    """
    lines = records_to_lines(source.read(spark), keep)
    return source.once_each(keep_allowed(lines, keys), seen)


def words_stream(lines: DataFrame) -> DataFrame:
    return lines.select(F.explode(split_words(F.col("line"))).alias("word"))


# --- queries --------------------------------------------------------------------


def topic_scan_query(spark: SparkSession, source: TopicSource, output: str, checkpoint: str) -> DataStreamWriter:
    """Copy the input topic's records, once per message, to ``output``."""
    records = source.once_each(source.read(spark))
    return records.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)


def topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The input topic read as a stream from its earliest offset to its end, one
    row per message with the record columns as stored."""
    run = new_run_dir(spark, "topic_scan")
    run_until_idle(topic_scan_query(spark, dump_source(spark, data_dir), f"{run}/output", f"{run}/checkpoint"))
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{run}/output")


def topic_sink_query(
    spark: SparkSession,
    source: TopicSource,
    keys: DataFrame,
    output: str | None,
    checkpoint: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataStreamWriter:
    """Publish each kept message as a record whose key and value are its line."""
    records = lines_to_records(kept_stream(spark, source, keys))
    writer = records.writeStream.format(fmt).option("checkpointLocation", checkpoint)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    return writer.option("path", output) if output else writer


def topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept lines published to a folder as records, read back."""
    run = new_run_dir(spark, "topic_sink")
    keys = allowed_keys(dim_snapshot(spark, data_dir))
    run_until_idle(topic_sink_query(spark, dump_source(spark, data_dir), keys, f"{run}/output", f"{run}/checkpoint"))
    return spark.read.schema(OUTPUT_SCHEMA).parquet(f"{run}/output")


def running_counts_query(
    spark: SparkSession,
    source: TopicSource,
    keys: DataFrame,
    output: str | None,
    checkpoint: str,
    as_records: bool = True,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataStreamWriter:
    """The job as a stream: kept lines, words, per-word running state, and one
    appended output row per token (``key, value`` records, or ``word, cnt``).

    A new checkpoint may start from another query's state (see ``move_state``)."""
    buckets = state_buckets(spark, checkpoint)
    known, seen = carried_state(spark, checkpoint)
    counts = running_counts_of(kept_stream(spark, source, keys, seen=seen), buckets=buckets, carried=known)
    out = count_records(counts) if as_records else counts
    writer = out.writeStream.format(fmt).option("checkpointLocation", checkpoint)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    return writer.option("path", output) if output else writer


def filtered_word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job as a stream from the earliest offset; its output records read back."""
    run = new_run_dir(spark, "filtered_word_count_stream")
    keys = allowed_keys(dim_snapshot(spark, data_dir))
    writer = running_counts_query(spark, dump_source(spark, data_dir), keys, f"{run}/output", f"{run}/checkpoint")
    run_until_idle(writer)
    return spark.read.schema(OUTPUT_SCHEMA).parquet(f"{run}/output")


def filtered_word_count_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job on one dump of the topic, then with twice as many state partitions on a later one.

    Counts and read positions go on, so a message in both dumps counts once.  Returns the
    records of both runs.
    """
    run = new_run_dir(spark, "filtered_word_count_rescale")
    keys = allowed_keys(dim_snapshot(spark, data_dir))
    first, second = f"{run}/checkpoint-1", f"{run}/checkpoint-2"
    run_until_idle(running_counts_query(spark, dump_source(spark, data_dir), keys, f"{run}/output/run=1", first))
    move_state(spark, first, second)
    later = dump_source(spark, data_dir, table="topic_records_later")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    # A stream keeps the number of state partitions that it first starts with.
    spark.conf.set("spark.sql.shuffle.partitions", str(2 * int(partitions)))
    try:
        run_until_idle(running_counts_query(spark, later, keys, f"{run}/output/run=2", second))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    runs = [spark.read.schema(OUTPUT_SCHEMA).parquet(f"{run}/output/run={number}") for number in (1, 2)]
    return runs[0].union(runs[1])


def running_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream's running counts as ``word, cnt``, one row per kept token."""
    run = new_run_dir(spark, "running_counts_stream")
    keys = allowed_keys(dim_snapshot(spark, data_dir))
    writer = running_counts_query(
        spark, dump_source(spark, data_dir), keys, f"{run}/output", f"{run}/checkpoint", as_records=False
    )
    run_until_idle(writer)
    return spark.read.schema("word string, cnt bigint").parquet(f"{run}/output")


def live_word_count_query(
    spark: SparkSession,
    source: TopicSource,
    client_factory: StoreClientFactory,
    output: str | None,
    checkpoint: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataStreamWriter:
    """The job with the allow-list read live from the store.

    Every micro-batch looks its lines up in the store as it is at that moment
    (one client per task, one ``mget`` per batch of distinct lines), so changes
    to the store apply mid-stream.  A retried micro-batch may see newer values
    than its first attempt did.
    """
    lines = records_to_lines(source.read(spark)).where(F.col("line").isNotNull())
    looked_up = live_lookup(source.once_each(lines), client_factory)
    kept = looked_up.where(F.coalesce(F.length("dim_value") > 0, F.lit(False)))
    out = count_records(running_counts_of(kept, buckets=state_buckets(spark, checkpoint)))
    writer = out.writeStream.format(fmt).option("checkpointLocation", checkpoint)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    return writer.option("path", output) if output else writer


def write_updates(totals: DataFrame, updates: str, checkpoint: str) -> DataStreamWriter:
    """Write the totals that each micro-batch changed to ``updates/batch=<id>``
    (rewritten whole if the batch is retried)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/batch={batch_id}")

    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )


def word_totals_query(
    spark: SparkSession, source: TopicSource, keys: DataFrame, updates: str, checkpoint: str
) -> DataStreamWriter:
    """Keyed totals on a stream, written as updates per micro-batch."""
    words = words_stream(kept_stream(spark, source, keys))
    return write_updates(words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt")), updates, checkpoint)


def current_totals_query(
    spark: SparkSession, source: TopicSource, keys: DataFrame, table: PartedTable, checkpoint: str
) -> DataStreamWriter:
    """Keyed totals on a stream, kept current in ``table``.

    A micro-batch rewrites only the parts of the table that hold its words, and readers
    need nothing but the table, however long the stream has run.
    """
    words = words_stream(kept_stream(spark, source, keys))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id, batch_id - 1 if batch_id else None)

    totals = words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    return totals.writeStream.outputMode("update").foreachBatch(merge_batch).option("checkpointLocation", checkpoint)


def latest_totals(spark: SparkSession, updates: str, by: tuple[str, ...] = ("word",)) -> DataFrame:
    """The last update of each total among the written micro-batches."""
    written = spark.read.parquet(updates)
    return written.groupBy(*by).agg(F.max_by("cnt", "batch").alias("cnt"))


def hourly_word_count_query(
    spark: SparkSession, source: TopicSource, keys: DataFrame, updates: str, checkpoint: str
) -> DataStreamWriter:
    """Word counts per UTC hour of message time.  There is no watermark: a message
    corrects its hour's counts however late it arrives, so the state keeps a count
    for each word of each hour."""
    lines = kept_stream(spark, source, keys, ("partition", "offset", "timestamp"))
    words = lines.select(utc_hour(F.col("timestamp")).alias("hour"), F.explode(split_words(F.col("line"))).alias("word"))
    return write_updates(words.groupBy("hour", "word").agg(F.count(F.lit(1)).alias("cnt")), updates, checkpoint)


def hourly_word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """``hour, word, cnt`` after the whole topic has been consumed."""
    run = new_run_dir(spark, "hourly_word_count_stream")
    keys = allowed_keys(dim_snapshot(spark, data_dir))
    source = dump_source(spark, data_dir)
    run_until_idle(hourly_word_count_query(spark, source, keys, f"{run}/updates", f"{run}/checkpoint"))
    return latest_totals(spark, f"{run}/updates", ("hour", "word"))


def word_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word's latest total after the whole topic has been consumed."""
    run = new_run_dir(spark, "word_totals_stream")
    keys = allowed_keys(dim_snapshot(spark, data_dir))
    table = PartedTable(spark, f"{run}/totals", "word string, cnt bigint", ("word",))
    run_until_idle(current_totals_query(spark, dump_source(spark, data_dir), keys, table, f"{run}/checkpoint"))
    return table.read()


def frequent_words_query(
    spark: SparkSession,
    source: TopicSource,
    keys: DataFrame,
    reports: VersionedTable,
    checkpoint: str,
    support: float = 0.001,
    tolerance: float = 0.00025,
) -> DataStreamWriter:
    """Frequent kept words on a stream, in bounded memory.

    The stream's state is one frequent-items sketch of fixed size and the token
    count; each micro-batch merges its tasks' sketches into it.  After every
    micro-batch the words estimated at ``support`` of all tokens or more are
    committed as version ``batch id`` of ``reports``, with the guarantees of
    ``operators.sketches.frequent_words``.
    """
    tracked = tracked_items(tolerance)
    slack = SKETCH_ERROR_FACTOR / tracked
    k = report_size(support, slack)
    words = words_stream(kept_stream(spark, source, keys))
    summary = words.agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("sketch")
    )

    def report_batch(batch: DataFrame, batch_id: int) -> None:
        items = batch.select("n", F.explode(F.expr(f"approx_top_k_estimate(sketch, {k})")).alias("t"))
        report = items.where(F.col("t.count") >= F.lit(support - slack) * F.col("n")).select(
            F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("cnt")
        )
        reports.commit(report, batch_id, f"batch-{batch_id}")

    return (
        summary.writeStream.outputMode("update")
        .foreachBatch(report_batch)
        .option("checkpointLocation", checkpoint)
    )


def approx_top_words_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent kept words after the stream has consumed the whole topic."""
    run = new_run_dir(spark, "approx_top_words_stream")
    keys = allowed_keys(dim_snapshot(spark, data_dir))
    reports = VersionedTable(spark, f"{run}/reports")
    run_until_idle(frequent_words_query(spark, dump_source(spark, data_dir), keys, reports, f"{run}/checkpoint"))
    return reports.read()


def dimension_upsert_query(
    spark: SparkSession,
    changes_dir: str,
    snapshot: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataStreamWriter:
    """Keep a dimension table current from a stream of change events.

    The stream keeps each key's last event by (changed_at, change_id) in its
    state, so a late or repeated event never replaces a later one.  Each
    micro-batch merges the keys it changed into the table as version
    ``batch id + 1``; version 0 is the snapshot.
    """
    if table.latest_version() is None:
        table.commit(snapshot_table(snapshot), 0, "snapshot")
    reader = spark.readStream.schema(DIM_CHANGES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    latest = latest_changes(reader.parquet(changes_dir))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.commit(apply_latest(table.read(batch_id), batch), batch_id + 1, f"batch-{batch_id}")

    return (
        latest.writeStream.outputMode("update")
        .foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
    )


def dimension_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension table after the change events were read as a stream."""
    run = new_run_dir(spark, "dimension_upsert_stream")
    table = VersionedTable(spark, f"{run}/table")
    changes_dir, changes_glob = stream_location(spark, data_dir, "dim_changes")
    writer = dimension_upsert_query(
        spark, changes_dir, dim_snapshot(spark, data_dir), table, f"{run}/checkpoint", changes_glob
    )
    run_until_idle(writer)
    return table.read()


# The streams' final results equal the batch answers; the same SQL states them.
TOPIC_SCAN_SQL = """SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp"::TIMESTAMP AS "timestamp",
  "timestampType"
FROM topic_records WHERE topic = 'lines.raw'"""
TOPIC_SINK_SQL = LINES_SQL_PREFIX + "\nSELECT encode(line) AS key, encode(line) AS value FROM kept"
FILTERED_WORD_COUNT_STREAM_SQL = FILTERED_WORD_COUNT_SQL
RUNNING_COUNTS_STREAM_SQL = KEPT_TOKENS_SQL_PREFIX + """
SELECT word, row_number() OVER (PARTITION BY word ORDER BY "partition", "offset", pos) AS cnt FROM tokens"""
WORD_TOTALS_STREAM_SQL = WORD_TOTALS_SQL
DIMENSION_UPSERT_STREAM_SQL = DIMENSION_UPSERT_SQL
# Both dumps as one topic.
FILTERED_WORD_COUNT_RESCALE_SQL = FILTERED_WORD_COUNT_SQL.replace(
    "FROM topic_records WHERE", "FROM (FROM topic_records UNION ALL FROM topic_records_later) WHERE"
)
HOURLY_WORD_COUNT_STREAM_SQL = KEPT_TOKENS_SQL_PREFIX + """,
times AS (SELECT DISTINCT "partition", "offset", "timestamp" AS ts FROM topic_records WHERE topic = 'lines.raw')
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, word, count(*) AS cnt
FROM tokens JOIN times USING ("partition", "offset") GROUP BY ALL"""
