"""Bounded-memory summaries of a word stream.

- ``approx_distinct``: HyperLogLog sketches (Spark's ``hll_sketch_agg``); each
  task keeps a fixed register array and sketches merge by register maximum.
- ``frequent_words``: frequent-items sketches (Spark's ``approx_top_k``); each
  task keeps a map of fixed size, maps merge, and every count is off by at most
  3.5 N / (map size).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(words: DataFrame, word: str = "word", lg_registers: int = 16) -> DataFrame:
    """One row ``distinct_words``: the estimated number of distinct values.

    With 2^16 registers the relative standard error is about 1.04 / 256 = 0.41%,
    so the estimate is within 2% of the truth far beyond 99% of the time.  The
    sketch is a compact binary buffer, merged across tasks by register maximum.
    """
    # The sketch skips empty strings, so every word gets a character in front.
    sketch = F.hll_sketch_agg(F.concat(F.lit("w"), F.col(word)), lg_registers)
    return words.agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("distinct_words"))


# The frequent-items sketch behind ``approx_top_k`` tracks up to this many items
# per task (a power of two), and Spark allows at most 1,000,000.
MIN_TRACKED = 1 << 16
MAX_TRACKED = 1_000_000

# A frequent-items sketch with map size M misses no count by more than 3.5 N / M.
SKETCH_ERROR_FACTOR = 3.5


def tracked_items(tolerance: float) -> int:
    """Map size whose error bound, 3.5 N / size, is at most ``tolerance`` * N."""
    needed = SKETCH_ERROR_FACTOR / tolerance
    size = MIN_TRACKED
    while size < needed:
        size *= 2
    if size > MAX_TRACKED:
        raise ValueError(f"tolerance {tolerance} needs more than {MAX_TRACKED} tracked items")
    return size


def report_size(support: float, slack: float) -> int:
    """No more words than this can reach the report threshold (support - slack) * N."""
    return int(math.ceil(1.0 / (support - slack))) + 1


def frequent_words(
    words: DataFrame,
    word: str = "word",
    support: float = 0.001,
    tolerance: float = 0.00025,
) -> DataFrame:
    """Words with an estimated share of at least ``support`` of all N words.

    One pass with Spark's ``approx_top_k``: each task keeps a frequent-items
    sketch of fixed size, sketches merge map-side and across tasks, and no
    Python runs.  With map size M every estimate is within 3.5 N / M of the
    true count (at most ``tolerance`` * N).  Every word with at least
    ``support`` * N occurrences is reported, none with fewer than
    (``support`` - 2 * ``tolerance``) * N, and each ``cnt`` is within
    ``tolerance`` * N of the true count.
    """
    tracked = tracked_items(tolerance)
    slack = SKETCH_ERROR_FACTOR / tracked
    k = report_size(support, slack)
    sketch = F.expr(f"approx_top_k(`{word}`, {k}, {tracked})")
    summary = words.agg(F.count(F.lit(1)).alias("n"), sketch.alias("top"))
    items = summary.select("n", F.explode("top").alias("t"))
    threshold = F.lit(support - slack) * F.col("n")
    return items.where(F.col("t.count") >= threshold).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("cnt")
    )
