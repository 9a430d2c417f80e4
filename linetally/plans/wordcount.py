"""The filtered running word count and the reports built on the same tokens.

Each job takes the folder holding the tables and returns a DataFrame.  Jobs that
publish records write them to a folder below the shared folder (or to Kafka) and
return what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.text import format_count, parse_count, split_words
from linetally.functions.time import utc_day
from linetally.operators.allowlist import hit_counts, rejected_lines
from linetally.operators.counts import count_records, expand_totals, offset_bucket, running_counts as attach_running_counts
from linetally.operators.counts import word_totals as count_words
from linetally.operators.joins import broadcast_if_small
from linetally.operators.records import lines_to_records as to_records
from linetally.operators.sketches import approx_distinct, frequent_words
from linetally.operators.tokenize import tokenize as split_tokens
from linetally.operators.tokenize import words_of
from linetally.plans.common import (
    ALL_TOKENS_SQL_PREFIX,
    KEPT_TOKENS_SQL_PREFIX,
    LINES_SQL_PREFIX,
    kept_lines,
    present_lines,
    topic_lines,
)
from linetally.session import new_run_dir
from linetally.sources.tables import dim_snapshot
from linetally.sources.topic import read_output, read_records, write_records


def publish(
    spark: SparkSession,
    records: DataFrame,
    name: str,
    output: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Write ``key``/``value`` records and return them as read back.

    Without ``output`` the records go to a new folder below the shared folder.
    For Kafka, ``options`` name the servers and the topic.
    """
    if fmt == "kafka":
        write_records(records, None, "kafka", options)
        read_options = {"kafka.bootstrap.servers": options["kafka.bootstrap.servers"], "subscribe": options["topic"]}
        return read_records(spark, None, "kafka", read_options).select("key", "value")
    path = output or new_run_dir(spark, name)
    write_records(records, path, fmt, options)
    return read_output(spark, path, fmt)


# --- lines and tokens -------------------------------------------------------


def records_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the input topic as ``partition, offset, line``, malformed
    UTF-8 repaired; a tombstone gives a null line."""
    return topic_lines(spark, data_dir)


RECORDS_TO_LINES_SQL = LINES_SQL_PREFIX + '\nSELECT "partition", "offset", line FROM lines'


def lines_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message as an output record whose key and value are the line's bytes."""
    return to_records(topic_lines(spark, data_dir), keep=("partition", "offset"))


LINES_TO_RECORDS_SQL = (
    LINES_SQL_PREFIX + '\nSELECT "partition", "offset", encode(line) AS key, encode(line) AS value FROM lines'
)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of every line: ``partition, offset, pos, word, n``."""
    return split_tokens(present_lines(spark, data_dir))


TOKENIZE_SQL = (
    ALL_TOKENS_SQL_PREFIX
    + '\nSELECT "partition", "offset", pos::BIGINT AS pos, word, 1::BIGINT AS n FROM all_tokens'
)


def allowlist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages whose whole line the store snapshot allows."""
    return kept_lines(spark, data_dir)


ALLOWLIST_FILTER_SQL = LINES_SQL_PREFIX + '\nSELECT "partition", "offset", line FROM kept'


# --- totals -----------------------------------------------------------------


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word of the kept lines with its number of tokens."""
    return count_words(words_of(kept_lines(spark, data_dir)))


WORD_TOTALS_SQL = KEPT_TOKENS_SQL_PREFIX + "\nSELECT word, count(*) AS cnt FROM tokens GROUP BY word"


def format_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word's total rendered as ``(word,count)``."""
    return word_totals(spark, data_dir).select(format_count(F.col("word"), F.col("cnt")).alias("line"))


FORMAT_COUNTS_SQL = (
    KEPT_TOKENS_SQL_PREFIX + "\nSELECT '(' || word || ',' || count(*) || ')' AS line FROM tokens GROUP BY word"
)


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words of the kept lines: ``rank, word, cnt``.

    Ties go to the smaller word in UTF-8 byte order.  Each task keeps only its
    own top ``k`` before the final merge.
    """
    top = word_totals(spark, data_dir).orderBy(F.desc("cnt"), F.asc("word")).limit(k)
    # The ranking window sees only the k rows left after the limit.
    ranking = Window.orderBy(F.desc("cnt"), F.asc("word"))
    return top.select(F.row_number().over(ranking).cast("int").alias("rank"), "word", "cnt")


TOP_WORDS_SQL = KEPT_TOKENS_SQL_PREFIX + """,
totals AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt FROM totals)
SELECT rank, word, cnt FROM ranked WHERE rank <= 100"""


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words of the kept lines, from HyperLogLog
    sketches (fixed memory per task)."""
    return approx_distinct(words_of(kept_lines(spark, data_dir)))


def approx_top_words(spark: SparkSession, data_dir: str, support: float = 0.001) -> DataFrame:
    """Words holding at least ``support`` of the kept tokens, from mergeable
    frequent-items sketches of fixed size (one pass, no Python)."""
    return frequent_words(words_of(kept_lines(spark, data_dir)), support=support)


def trending_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per UTC day, the ``k`` words whose share of the kept tokens rose most since
    the day before: ``day, rank, word, cnt, rise``.

    Shares are compared exactly, as whole numbers over the common denominator; ties go
    to the smaller word in byte order.  The first day has nothing to rise from.
    """
    lines = kept_lines(spark, data_dir, keep=("partition", "offset", "timestamp"))
    words = lines.select(utc_day(F.col("timestamp")).alias("day"), F.explode(split_words(F.col("line"))).alias("word"))
    # Written once: the totals and both sides of the comparison read it.
    counts = words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("cnt")).checkpoint()
    totals = counts.groupBy("day").agg(F.sum("cnt").alias("total")).checkpoint()
    earlier = totals.select(F.date_add("day", 1).alias("day"), F.col("total").alias("total_before"))
    first = totals.agg(F.min("day")).first()[0]
    days = totals.join(earlier, "day", "left").where(F.col("day") > F.lit(first))
    days = days.select("day", "total", F.coalesce("total_before", F.lit(1)).alias("total_before"))

    # Each count serves its own day and, as the count before, the next one.
    none = F.lit(0).cast("bigint")
    sides = F.array(
        F.struct("day", "cnt", none.alias("before")),
        F.struct(F.date_add("day", 1).alias("day"), none.alias("cnt"), F.col("cnt").alias("before")),
    )
    both = counts.select("word", F.explode(sides).alias("side")).select("word", "side.*")
    both = both.groupBy("day", "word").agg(F.sum("cnt").alias("cnt"), F.sum("before").alias("before"))

    def exact(name: str) -> Column:
        return F.col(name).cast("decimal(18,0)")

    risen = both.join(broadcast_if_small(days, ["day", "total", "total_before"]), "day").withColumn(
        "_rise", exact("cnt") * exact("total_before") - exact("before") * exact("total")
    )
    ranking = Window.partitionBy("day").orderBy(F.desc("_rise"), F.asc("word"))
    top = risen.where("_rise > 0").withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k)
    scale = (exact("total") * exact("total_before")).cast("double")
    return top.select("day", "rank", "word", "cnt", (F.col("_rise").cast("double") / scale).alias("rise"))


TRENDING_WORDS_SQL = KEPT_TOKENS_SQL_PREFIX + """,
times AS (
  SELECT DISTINCT "partition", "offset", CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day
  FROM topic_records WHERE topic = 'lines.raw'),
counts AS (SELECT day, word, count(*) AS cnt FROM tokens JOIN times USING ("partition", "offset") GROUP BY ALL),
totals AS (SELECT day, sum(cnt)::HUGEINT AS total FROM counts GROUP BY day),
risen AS (
  SELECT c.day, c.word, c.cnt, t.total * coalesce(b.total, 1) AS scale,
    c.cnt * coalesce(b.total, 1) - coalesce(p.cnt, 0) * t.total AS rise
  FROM counts c JOIN totals t ON t.day = c.day LEFT JOIN totals b ON b.day = c.day - 1
    LEFT JOIN counts p ON p.day = c.day - 1 AND p.word = c.word
  WHERE c.day > (SELECT min(day) FROM totals)),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY rise DESC, word) AS INTEGER) AS rank
  FROM risen WHERE rise > 0)
SELECT day, rank, word, cnt, rise::DOUBLE / scale::DOUBLE AS rise FROM ranked WHERE rank <= 20"""


# --- running counts and the published job ------------------------------------


def running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each token of the kept lines with its word's count so far in
    (partition, offset, pos) order."""
    # Messages of an offset range are shuffled to one task, so that their many tokens need not be.
    keep = ("partition", "offset", offset_bucket().alias("bucket"))
    lines = kept_lines(spark, data_dir, keep=keep, together=("partition", "bucket"))
    tokens = split_tokens(lines, keep=("partition", "offset", "bucket"))
    return attach_running_counts(tokens, bucket="bucket").select("partition", "offset", "pos", "word", "cnt")


RUNNING_COUNTS_SQL = KEPT_TOKENS_SQL_PREFIX + """
SELECT "partition", "offset", pos::BIGINT AS pos, word,
  row_number() OVER (PARTITION BY word ORDER BY "partition", "offset", pos) AS cnt
FROM tokens"""


def word_count_records(lines: DataFrame) -> DataFrame:
    """One output record ``(word,count)`` per token of ``lines``; a word with n
    tokens gets the counts 1..n."""
    return count_records(expand_totals(count_words(words_of(lines))))


def filtered_word_count(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The job as a batch: allowed lines, split into words, every running count
    published as a record whose key and value are ``(word,count)``."""
    records = word_count_records(kept_lines(spark, data_dir))
    return publish(spark, records, "filtered_word_count", output, fmt, options)


FILTERED_WORD_COUNT_SQL = KEPT_TOKENS_SQL_PREFIX + """,
running AS (SELECT word, row_number() OVER (PARTITION BY word ORDER BY "partition", "offset", pos) AS cnt FROM tokens)
SELECT encode('(' || word || ',' || cnt || ')') AS key, encode('(' || word || ',' || cnt || ')') AS value
FROM running"""


def unfiltered_word_count(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The job without the allow-list: running counts over every line."""
    records = word_count_records(present_lines(spark, data_dir, in_place=True))
    return publish(spark, records, "unfiltered_word_count", output, fmt, options)


UNFILTERED_WORD_COUNT_SQL = ALL_TOKENS_SQL_PREFIX + """,
running AS (SELECT word, row_number() OVER (PARTITION BY word ORDER BY "partition", "offset", pos) AS cnt FROM all_tokens)
SELECT encode('(' || word || ',' || cnt || ')') AS key, encode('(' || word || ',' || cnt || ')') AS value
FROM running"""


def final_counts(output_records: DataFrame) -> DataFrame:
    """Consumer side: each word's current total from published records read in
    any order, the largest count seen for it."""
    word, count = parse_count(F.col("value").cast("string"))
    parsed = output_records.select(word.alias("word"), count.alias("cnt"))
    return parsed.groupBy("word").agg(F.max("cnt").alias("cnt"))


def final_counts_from_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the job's records, read them back in no particular order and
    reduce them to each word's total."""
    published = filtered_word_count(spark, data_dir)
    return final_counts(published)


FINAL_COUNTS_FROM_OUTPUT_SQL = WORD_TOTALS_SQL


# --- store maintenance reports -------------------------------------------------


def allowlist_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each allowing key, how many messages matched it (0 if none)."""
    return hit_counts(topic_lines(spark, data_dir), dim_snapshot(spark, data_dir))


ALLOWLIST_HIT_COUNTS_SQL = LINES_SQL_PREFIX + """
SELECT a.dim_key, count(k.line) AS records
FROM allowed a LEFT JOIN kept k ON k.line = a.dim_key GROUP BY a.dim_key"""


def unmatched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines the allow-list rejects, how often each occurs and why."""
    return rejected_lines(present_lines(spark, data_dir), dim_snapshot(spark, data_dir))


UNMATCHED_LINES_SQL = LINES_SQL_PREFIX + """,
counts AS (SELECT line, count(*) AS records FROM lines WHERE line IS NOT NULL GROUP BY line)
SELECT c.line, c.records,
  CASE WHEN d.dim_key IS NULL THEN 'missing' WHEN d.key_type <> 'string' THEN 'not_string' ELSE 'empty_value' END
    AS reason
FROM counts c LEFT JOIN dim_snapshot d ON c.line = d.dim_key
WHERE d.dim_key IS NULL OR NOT (d.key_type = 'string' AND coalesce(length(d.dim_value), 0) > 0)"""


# --- operating the job -----------------------------------------------------------


def hot_lines(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` kept lines repeated in most messages: ``rank, line, messages,
    tokens`` (their words over all those messages) and ``token_share`` of all kept
    tokens.  These lines decide how skewed the allow-list join and the counts
    are.  Lines are counted with map-side combining and split once per distinct
    line; ties go to the smaller line in byte order."""
    per_line = kept_lines(spark, data_dir).groupBy("line").agg(F.count(F.lit(1)).alias("messages"))
    # Written once: the total and the ranking both read it, the topic is read once.
    sized = per_line.withColumn("tokens", F.col("messages") * F.size(split_words(F.col("line")))).checkpoint()
    total = sized.agg(F.sum("tokens").alias("total")).first()["total"] or 0
    top = sized.orderBy(F.desc("messages"), F.asc("line")).limit(k)
    # The ranking window sees only the k rows left after the limit.
    ranking = Window.orderBy(F.desc("messages"), F.asc("line"))
    return top.select(
        F.row_number().over(ranking).cast("int").alias("rank"),
        "line",
        "messages",
        F.col("tokens").cast("bigint").alias("tokens"),
        F.try_divide(F.col("tokens").cast("double"), F.lit(float(total))).alias("token_share"),
    )


HOT_LINES_SQL = KEPT_TOKENS_SQL_PREFIX + """,
per_line AS (
  SELECT k.line, count(DISTINCT (k."partition", k."offset")) AS messages, count(t.word) AS tokens
  FROM kept k LEFT JOIN tokens t ON k."partition" = t."partition" AND k."offset" = t."offset"
  GROUP BY k.line),
total AS (SELECT sum(tokens) AS total FROM per_line),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY messages DESC, line) AS INTEGER) AS rank, line, messages, tokens
  FROM per_line)
SELECT rank, line, messages, tokens,
  CASE WHEN total.total = 0 THEN NULL ELSE tokens::DOUBLE / total.total::DOUBLE END AS token_share
FROM ranked, total WHERE rank <= 100"""


def audit_output(output_records: DataFrame) -> DataFrame:
    """Check published records: per word, ``records`` read, the highest count
    ``max_cnt``, ``duplicates`` (records beyond one per count) and ``missing``
    (counts below the highest that never arrived).  A complete output has
    neither; an at-least-once sink may repeat records after a failure."""
    word, count = parse_count(F.col("value").cast("string"))
    parsed = output_records.select(word.alias("word"), count.alias("cnt"))
    per_word = parsed.groupBy("word").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("cnt").alias("max_cnt"),
        F.count_distinct("cnt").alias("_distinct"),
    )
    return per_word.select(
        "word",
        "records",
        "max_cnt",
        (F.col("records") - F.col("_distinct")).alias("duplicates"),
        (F.col("max_cnt") - F.col("_distinct")).alias("missing"),
    )


def output_audit(spark: SparkSession, data_dir: str, published: str | None = None) -> DataFrame:
    """Audit the records in folder ``published``; without one, publish the job's
    records first and audit what was written."""
    return audit_output(read_output(spark, published) if published else filtered_word_count(spark, data_dir))


OUTPUT_AUDIT_SQL = KEPT_TOKENS_SQL_PREFIX + """
SELECT word, count(*) AS records, count(*) AS max_cnt, 0::BIGINT AS duplicates, 0::BIGINT AS missing
FROM tokens GROUP BY word"""
