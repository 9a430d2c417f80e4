"""Carrying word counts on: into a later dump of the topic, or after the state was lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.text import is_valid_utf8
from linetally.operators.allowlist import allowed_keys, keep_allowed
from linetally.operators.bitmaps import bitmaps, merged, without_seen
from linetally.operators.counts import count_records, expand_counts
from linetally.operators.counts import word_totals as count_words
from linetally.operators.joins import broadcast_if_small
from linetally.operators.records import one_copy, records_to_lines
from linetally.operators.tokenize import words_of
from linetally.plans.common import KEPT_TOKENS_SQL_PREFIX, REPAIRED_LINE_SQL, kept_lines, tokens_sql
from linetally.plans.wordcount import publish
from linetally.session import new_run_dir
from linetally.sources.tables import INPUT_TOPIC, dim_snapshot, output_records, topic_records, topic_records_later
from linetally.sources.topic import of_topic
from linetally.sources.versioned import VersionedTable

# Counts of a word that are put in order together.
COUNT_CHUNK = 1 << 16
# A published record: any word, then a count of 1 to 18 digits after the last comma.
PUBLISHED_PATTERN = r"(?s)\A\((.*),([1-9][0-9]{0,17})\)\z"


def _ranges(counts: DataFrame, known: DataFrame) -> DataFrame:
    """Per word the counts it gets next: ``counts`` more than the ``cnt`` in ``known``."""
    before = F.coalesce("_before", F.lit(0).cast("bigint"))
    known = known.select("word", F.col("cnt").alias("_before"))
    return counts.join(known, "word", "left").select("word", (before + 1).alias("lo"), (before + F.col("cnt")).alias("hi"))


def count_dump(spark: SparkSession, records: DataFrame, keys: DataFrame, state: str, output: str | None = None) -> DataFrame:
    """Count the messages of a dump that no earlier dump had, and publish their records.

    ``state`` holds the totals so far, one version for each dump, and beside each version
    bitmaps of the offsets in its dump.  The totals' log decides which versions count, so a
    run that fails before its end is repeated whole, as with any at-least-once sink.
    """
    totals = VersionedTable(spark, f"{state}/totals")
    latest = totals.latest_version()
    records = of_topic(records, INPUT_TOPIC)
    lines = keep_allowed(records_to_lines(records), keys)
    if latest is None:
        known = spark.createDataFrame([], "word string, cnt bigint")
    else:
        known = totals.read(latest)
        seen = merged(spark.read.parquet(f"{state}/seen").where(F.col("version") <= latest), ("partition",))
        lines = without_seen(lines, broadcast_if_small(seen, ["bits"]), "offset", ("partition",))
    version = 0 if latest is None else latest + 1
    offsets = bitmaps(records.select("partition", "offset"), "offset", ("partition",))
    offsets.write.mode("overwrite").parquet(f"{state}/seen/version={version}")
    counts = count_words(words_of(one_copy(lines))).checkpoint()
    published = publish(spark, count_records(expand_counts(_ranges(counts, known))), "counted_dump", output)
    totals.commit(known.unionByName(counts).groupBy("word").agg(F.sum("cnt").alias("cnt")), version, f"dump-{version}")
    return published


def filtered_word_count_next_dump(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Count a dump of the topic, then a later one that overlaps it.

    Returns the records that the later dump adds: each word's count goes on where the
    first run left it.  With a ``state`` folder of an earlier call, only messages new
    since then count.
    """
    folder = state or new_run_dir(spark, "dump_counts")
    keys = allowed_keys(dim_snapshot(spark, data_dir))
    if VersionedTable(spark, f"{folder}/totals").latest_version() is None:
        count_dump(spark, topic_records(spark, data_dir), keys, folder)
    return count_dump(spark, topic_records_later(spark, data_dir), keys, folder)


FILTERED_WORD_COUNT_NEXT_DUMP_SQL = (
    KEPT_TOKENS_SQL_PREFIX
    + f""",
later AS (
  SELECT DISTINCT "partition", "offset", value FROM topic_records_later l WHERE topic = 'lines.raw' AND NOT EXISTS (
    SELECT 1 FROM raw r WHERE r."partition" = l."partition" AND r."offset" = l."offset")),
later_lines AS (SELECT "partition", "offset", {REPAIRED_LINE_SQL} AS line FROM later),
later_kept AS (SELECT * FROM later_lines WHERE line IN (SELECT dim_key FROM allowed))"""
    + tokens_sql("later_kept", "later_tokens")
    + """,
known AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word),
running AS (
  SELECT l.word, coalesce(k.cnt, 0) + row_number() OVER (PARTITION BY l.word) AS cnt
  FROM later_tokens l LEFT JOIN known k ON k.word = l.word)
SELECT encode('(' || word || ',' || cnt || ')') AS key, encode('(' || word || ',' || cnt || ')') AS value
FROM running"""
)


def published_counts(records: DataFrame) -> DataFrame:
    """``records`` with the ``word`` and ``cnt`` they state; both null where the value is no valid count."""
    text = F.when(is_valid_utf8(F.col("value")), F.col("value").cast("string"))
    valid = F.coalesce(F.rlike(text, F.lit(PUBLISHED_PATTERN)), F.lit(False))
    word, count = (F.when(valid, F.regexp_extract(text, PUBLISHED_PATTERN, i)) for i in (1, 2))
    return records.withColumn("word", word).withColumn("cnt", count.cast("bigint"))


def filtered_word_count_recovery(
    spark: SparkSession, data_dir: str, output: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Restart the job without its state, from the output it had published.

    A word goes on from the largest count found for it, so repeated or lost records do not
    matter.  Records that state no count are written to ``quarantine`` for inspection.
    """
    read = published_counts(output_records(spark, data_dir))
    invalid = read.where(F.col("cnt").isNull()).drop("word", "cnt")
    invalid.write.parquet(quarantine or new_run_dir(spark, "invalid_output"))
    known = read.where(F.col("cnt").isNotNull()).groupBy("word").agg(F.max("cnt").alias("cnt"))
    counts = count_words(words_of(kept_lines(spark, data_dir)))
    records = count_records(expand_counts(_ranges(counts, known)))
    return publish(spark, records, "filtered_word_count_recovery", output)


FILTERED_WORD_COUNT_RECOVERY_SQL = KEPT_TOKENS_SQL_PREFIX + r""",
texts AS (SELECT try(decode(value)) AS text FROM output_records),
known AS (
  SELECT regexp_extract(text, '(?s)^\((.*),([1-9][0-9]{0,17})\)$', 1) AS word,
    max(regexp_extract(text, '(?s)^\((.*),([1-9][0-9]{0,17})\)$', 2)::BIGINT) AS cnt
  FROM texts WHERE regexp_matches(text, '(?s)^\((.*),([1-9][0-9]{0,17})\)$') GROUP BY 1),
running AS (
  SELECT t.word, coalesce(k.cnt, 0) + row_number() OVER (PARTITION BY t.word) AS cnt
  FROM tokens t LEFT JOIN known k ON k.word = t.word)
SELECT encode('(' || word || ',' || cnt || ')') AS key, encode('(' || word || ',' || cnt || ')') AS value
FROM running"""


def missing_ranges(records: DataFrame, chunk: int = COUNT_CHUNK) -> DataFrame:
    """``word, lo, hi``: the counts below each word's highest that no record in ``records`` has.

    Counts are looked at in chunks of ``chunk``, so a word with most of the records is
    spread over many tasks; only each chunk's first and last count are put in order by word.
    """
    counts = published_counts(records).where(F.col("cnt").isNotNull())
    counts = counts.select("word", "cnt", F.floor(F.col("cnt") / chunk).alias("_chunk")).distinct()
    within = Window.partitionBy("word", "_chunk").orderBy("cnt")
    inner = counts.select("word", (F.lag("cnt").over(within) + 1).alias("lo"), (F.col("cnt") - 1).alias("hi"))
    ends = counts.groupBy("word", "_chunk").agg(F.min("cnt").alias("_first"), F.max("cnt").alias("_last"))
    before = F.coalesce(F.lag("_last").over(Window.partitionBy("word").orderBy("_chunk")), F.lit(0))
    between = ends.select("word", (before + 1).alias("lo"), (F.col("_first") - 1).alias("hi"))
    return inner.union(between).where(F.col("lo") <= F.col("hi"))


def output_repair(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Publish just the records that an earlier run of the job lost.

    Adding them to what it published leaves no count up to a word's highest missing; records
    lost after a word's highest count can't be told from the output.
    """
    lost = count_records(expand_counts(missing_ranges(output_records(spark, data_dir))))
    return publish(spark, lost, "output_repair", output)


OUTPUT_REPAIR_SQL = r"""WITH texts AS (SELECT try(decode(value)) AS text FROM output_records),
known AS (
  SELECT DISTINCT regexp_extract(text, '(?s)^\((.*),([1-9][0-9]{0,17})\)$', 1) AS word,
    regexp_extract(text, '(?s)^\((.*),([1-9][0-9]{0,17})\)$', 2)::BIGINT AS cnt
  FROM texts WHERE regexp_matches(text, '(?s)^\((.*),([1-9][0-9]{0,17})\)$')),
due AS (SELECT word, unnest(generate_series(1, max(cnt))) AS cnt FROM known GROUP BY word),
lost AS (SELECT '(' || word || ',' || cnt || ')' AS record FROM (FROM due EXCEPT FROM known))
SELECT encode(record) AS key, encode(record) AS value FROM lost"""
