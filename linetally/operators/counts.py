"""Word counts: totals, running counts and their expansion into one row per token.

The job's output has one row per token, carrying its word's count so far.  The
rows of a word with n tokens carry 1..n once each, so as a multiset the output
depends only on each word's total.  Batch jobs therefore count with a partial
(map-side combined) aggregation and expand each total afterwards, instead of
sorting every token of a word in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.text import format_count, to_bytes

# Counts of one word are generated in chunks of this many rows; the chunks of a
# hot word are spread over tasks before they are expanded.
EXPAND_CHUNK = 1 << 16
EXPAND_FANOUT = 1 << 12

# Offsets per bucket when running counts are ordered by (partition, offset, pos).
OFFSET_BUCKET = 4096


def word_totals(tokens: DataFrame, word: str = "word") -> DataFrame:
    """``word`` and ``cnt``, its number of tokens."""
    return tokens.groupBy(word).agg(F.count(F.lit(1)).alias("cnt"))


def expand_counts(
    ranges: DataFrame,
    word: str = "word",
    lo: str = "lo",
    hi: str = "hi",
    chunk: int = EXPAND_CHUNK,
    fanout: int = EXPAND_FANOUT,
) -> DataFrame:
    """One row ``(word, cnt)`` for every count in ``lo..hi`` of each row.

    Empty ranges (lo > hi) give nothing.  Each range is cut into blocks of
    ``chunk * fanout`` counts and blocks into chunks of ``chunk``, so no array
    holds more than ``fanout`` or ``chunk`` elements however large a count is.
    Only chunk rows are shuffled, hash-distributed by (word, start).  In batch
    jobs full chunks go to a fixed number of partitions, since adaptive execution
    would merge the tiny rows before they are expanded; so a word with a huge
    count is generated by many tasks, while small outputs stay in few files.
    """
    step = F.lit(chunk).cast("bigint")
    block = F.lit(chunk * fanout).cast("bigint")
    last = F.col(hi).cast("bigint")
    blocks = ranges.where(F.col(lo) <= F.col(hi)).select(
        F.col(word).alias("word"),
        last.alias("_hi"),
        F.explode(F.sequence(F.col(lo).cast("bigint"), last, block)).alias("_block"),
    )
    block_end = F.least(F.col("_block") + block - F.lit(1), F.col("_hi"))
    starts = blocks.select(
        "word", block_end.alias("_hi"), F.explode(F.sequence(F.col("_block"), block_end, step)).alias("_start")
    )
    if starts.isStreaming:
        spread = starts.repartition("word", "_start")
    else:
        full = F.col("_hi") - F.col("_start") >= F.lit(chunk - 1)
        tasks = int(starts.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        spread = starts.where(full).repartition(tasks, "word", "_start").union(starts.where(~full))
    chunk_end = F.least(F.col("_start") + step - F.lit(1), F.col("_hi"))
    return spread.select("word", F.explode(F.sequence(F.col("_start"), chunk_end)).alias("cnt"))


def expand_totals(
    totals: DataFrame, word: str = "word", cnt: str = "cnt", chunk: int = EXPAND_CHUNK, fanout: int = EXPAND_FANOUT
) -> DataFrame:
    """Counts 1..cnt for each word."""
    ranges = totals.select(F.col(word).alias("word"), F.lit(1).cast("bigint").alias("lo"), F.col(cnt).alias("hi"))
    return expand_counts(ranges, chunk=chunk, fanout=fanout)


def count_records(counts: DataFrame, word: str = "word", cnt: str = "cnt") -> DataFrame:
    """Output records: key and value both the UTF-8 bytes of ``(word,count)``."""
    text = format_count(F.col(word), F.col(cnt))
    return counts.select(to_bytes(text).alias("key"), to_bytes(text).alias("value"))


def shuffle_tasks(spark: SparkSession) -> int:
    """How many tasks a shuffle has if adaptive execution doesn't merge them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def offset_bucket(bucket_size: int = OFFSET_BUCKET) -> Column:
    """The range of ``bucket_size`` offsets that a message is in."""
    return F.floor(F.col("offset") / F.lit(bucket_size))


def running_counts(
    tokens: DataFrame,
    word: str = "word",
    bucket_size: int = OFFSET_BUCKET,
    bucket: str | None = None,
) -> DataFrame:
    """Attach ``cnt`` to each token: the number of tokens of its word at or before
    it in (partition, offset, pos) order.

    A plain window over each word would sort all tokens of a hot word in one
    task.  Instead tokens are grouped into cells (word, partition, offset
    bucket) and cells are counted; a cell's base is the number of the word's
    tokens in earlier partitions plus in earlier buckets of its partition (two
    small windows over cell counts); and only the tokens of a single cell are
    sorted together, behind a row that brings the cell's base.

    ``bucket`` names a column of ``tokens`` that already holds :func:`offset_bucket`, for
    tokens of messages that were shuffled on (partition, ``bucket``) to :func:`shuffle_tasks`
    tasks: only cell counts are shuffled then.  Tokens without a word, partition or offset are left out.
    """
    cell_keys, tasks = [word, "partition", "_bucket"], shuffle_tasks(tokens.sparkSession)
    if bucket:
        cells_in = tokens.withColumnRenamed(bucket, "_bucket")
    else:
        cells_in = tokens.withColumn("_bucket", offset_bucket(bucket_size)).repartition(tasks, "partition", "_bucket")
    for key in cell_keys:
        cells_in = cells_in.where(F.col(key).isNotNull())
    cells = cells_in.groupBy(*cell_keys).agg(F.count(F.lit(1)).alias("_cell"))
    by_bucket = Window.partitionBy(word, "partition").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cells = cells.withColumn("_through", F.sum("_cell").over(by_bucket))

    # The last running total is the partition's; taken from there, cells are counted and shuffled once.
    per_partition = cells.groupBy(word, "partition").agg(F.max("_through").alias("_part"))
    earlier_partitions = Window.partitionBy(word).orderBy("partition").rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_partition = per_partition.select(
        word, "partition", F.coalesce(F.sum("_part").over(earlier_partitions), F.lit(0)).alias("_before_part")
    )
    bases = (
        cells.join(per_partition, [word, "partition"])
        .select(*cell_keys, (F.col("_before_part") + F.col("_through") - F.col("_cell")).alias("cnt"))
        .repartition(tasks, "partition", "_bucket")
    )

    # A base has no offset, so it comes first in its cell.  A join would shuffle all tokens again.
    rows = cells_in.withColumn("cnt", F.lit(1).cast("bigint")).unionByName(bases, allowMissingColumns=True)
    so_far = Window.partitionBy(*cell_keys).orderBy(F.asc_nulls_first("offset"), "pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return rows.withColumn("cnt", F.sum("cnt").over(so_far)).where("offset is not null").drop("_bucket")
