"""The allow-list: keep a message when the store holds a non-empty string under
its whole line.

The key is the whole line, compared byte for byte, so allowing ``a`` and ``b``
does not allow ``a b``.  Any non-empty string passes, including ``"0"`` and
``" "``; a missing key, an empty value and a key of another type fail.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linetally.operators.bitmaps import BITMAP_BITS, bitmaps, holds, range_of
from linetally.operators.joins import BROADCAST_LIMIT_BYTES, broadcast_if_small, fits_broadcast
from linetally.sources.store import StoreClientFactory

# Bitmaps of 4 KB in the filter for large allow-lists: 16 MB, enough for some ten million keys.
FILTER_RANGES = 4096
# Tasks that share the messages of one line on a stream, when the keys are not broadcast.
HOT_LINE_TASKS = 16

REASON_MISSING = "missing"
REASON_EMPTY = "empty_value"
REASON_NOT_STRING = "not_string"


def allows(key_type: Column, value: Column) -> Column:
    """True when a store entry allows its line: a string holding at least one character."""
    return (key_type == F.lit("string")) & F.coalesce(F.length(value) > 0, F.lit(False))


def allowed_keys(dim: DataFrame) -> DataFrame:
    """The keys that allow their line (``dim_key`` only)."""
    return dim.where(allows(F.col("key_type"), F.col("dim_value"))).select("dim_key")


def possibly_allowed(lines: DataFrame, keys: DataFrame, line: str = "line") -> DataFrame:
    """``lines`` without most of those that equal no key, before anything is shuffled.

    The keys set bits of a filter of fixed size, which is broadcast.  A line whose bit is
    not set has no key; the others still need an exact join.
    """
    digest = F.pmod(F.xxhash64("_text"), F.lit(FILTER_RANGES * BITMAP_BITS))
    filled = bitmaps(keys.select(F.col("dim_key").alias("_text")).select(digest.alias("_digest")), "_digest").withColumnRenamed("bits", "_filter").checkpoint()
    marked = lines.withColumn("_text", F.col(line)).withColumn("_digest", digest)
    marked = marked.withColumn("_range", range_of(F.col("_digest"))).join(F.broadcast(filled), "_range")
    return marked.where(holds(F.col("_filter"), F.col("_digest"))).select(lines.columns)


def matching_keys(
    lines: DataFrame, keys: DataFrame, line: str = "line", small: bool = False
) -> tuple[DataFrame, DataFrame, Column]:
    """Both sides of a join of lines with equal keys, and the condition to join them on.

    Keys that are known to be ``small`` are broadcast, so the messages are not shuffled.  Otherwise
    both sides are shuffled on the line.  Adaptive execution then splits hot lines of a table;
    it can't do so on a stream that keeps state, so on streams each key has copies
    and a line's messages are dealt out among them.
    """
    keys = keys.select("dim_key")
    same = F.col(line) == F.col("dim_key")
    if small:
        return lines, F.broadcast(keys), same
    if not lines.isStreaming:
        return lines, keys.hint("merge"), same
    copies = keys.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(HOT_LINE_TASKS - 1))))
    dealt = lines.withColumn("_task", F.pmod(F.xxhash64(*lines.columns), F.lit(HOT_LINE_TASKS)).cast("int"))
    return dealt, copies.hint("merge"), same & (F.col("_task") == F.col("_copy"))


def keep_allowed(
    lines: DataFrame,
    keys: DataFrame,
    line: str = "line",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Rows of ``lines`` whose line equals an allowed key (a left semi join).

    A repeated line passes every time.  Works on a stream too (stream-static join); if the
    keys are too many to broadcast, most rejected lines drop out there before the shuffle.
    """
    small = fits_broadcast(keys, ["dim_key"], broadcast_limit)
    # Spark filters a table ahead of a large join by itself, but not a stream.
    possible = possibly_allowed(lines, keys, line) if lines.isStreaming and not small else lines
    dealt, keys_dealt, same = matching_keys(possible, keys, line, small)
    return dealt.join(keys_dealt, same, "left_semi").select(lines.columns)


def hit_counts(
    lines: DataFrame, dim: DataFrame, line: str = "line", broadcast_limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """For each allowing key: ``dim_key`` and ``records``, the number of lines
    equal to it (0 if none)."""
    keys = allowed_keys(dim)
    matched = (
        keep_allowed(lines, keys, line, broadcast_limit)
        .groupBy(F.col(line).alias("matched_line"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return keys.join(matched, keys["dim_key"] == matched["matched_line"], "left").select(
        "dim_key", F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records")
    )


def rejected_lines(
    lines: DataFrame, dim: DataFrame, line: str = "line", broadcast_limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Each distinct non-null line that is not allowed: ``line``, ``records`` and
    ``reason`` ('missing', 'empty_value' or 'not_string').

    Lines are counted first, with map-side combining, so a hot line costs one row
    per task in the shuffle.
    """
    counts = (
        lines.where(F.col(line).isNotNull())
        .groupBy(F.col(line).alias("line"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    store = broadcast_if_small(
        dim.select("dim_key", "key_type", "dim_value"), ["dim_key", "dim_value"], broadcast_limit
    )
    looked_up = counts.join(store, counts["line"] == store["dim_key"], "left")
    reason = (
        F.when(F.col("dim_key").isNull(), F.lit(REASON_MISSING))
        .when(F.col("key_type") != F.lit("string"), F.lit(REASON_NOT_STRING))
        .when(~allows(F.col("key_type"), F.col("dim_value")), F.lit(REASON_EMPTY))
    )
    return (
        looked_up.select("line", F.col("records").cast("bigint").alias("records"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def _lookup_function(factory: StoreClientFactory, line: str, out: str, keys_per_call: int):
    def lookup(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = factory()
        try:
            for pdf in batches:
                keys = pdf[line]
                present = keys.notna().to_numpy()
                distinct = pd.unique(keys[present])
                found: dict[str, str | None] = {}
                for start in range(0, len(distinct), keys_per_call):
                    chunk = [str(k) for k in distinct[start : start + keys_per_call]]
                    found.update(zip(chunk, client.mget(chunk)))
                values = pd.Series([None] * len(pdf), index=pdf.index, dtype=object)
                values[present] = [found[k] for k in keys[present]]
                pdf[out] = values
                yield pdf
        finally:
            client.close()

    return lookup


def live_lookup(
    lines: DataFrame,
    client_factory: StoreClientFactory,
    line: str = "line",
    out: str = "dim_value",
    keys_per_call: int = 500,
) -> DataFrame:
    """Attach the store's current value under each line as ``out``.

    Each task opens one client from ``client_factory`` and closes it at the end;
    values are fetched with one ``mget`` per batch of distinct keys, so a repeated
    line costs one lookup per Arrow batch.  Null lines are not looked up.  Works
    on streams, where every micro-batch sees the store as it is then.
    """
    schema = T.StructType(list(lines.schema.fields) + [T.StructField(out, T.StringType())])
    return lines.mapInPandas(_lookup_function(client_factory, line, out, keys_per_call), schema)
