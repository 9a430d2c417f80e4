"""Join helpers: broadcast a side only after measuring it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in bytes as held in memory, that a join broadcasts to executors.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Per-row overhead of Spark's in-memory rows and hash table entries.
_ROW_OVERHEAD_BYTES = 48


def measured_bytes(df: DataFrame, columns: list[str]) -> int:
    """Size of ``columns`` of ``df`` in memory, from one aggregate over it."""
    size = F.lit(_ROW_OVERHEAD_BYTES)
    for name in columns:
        size = size + F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
    row = df.agg(F.sum(size).alias("bytes")).first()
    return int(row["bytes"] or 0)


def fits_broadcast(df: DataFrame, columns: list[str], limit: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Whether ``columns`` of ``df`` measure at most ``limit`` bytes."""
    return limit > 0 and measured_bytes(df, columns) <= limit


def broadcast_if_small(
    df: DataFrame, columns: list[str], limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """``broadcast(df)`` when its measured size is at most ``limit`` bytes.

    Larger sides get a sort-merge join hint, so Catalyst does not broadcast them
    on the strength of a compressed-file size estimate; the join then shuffles
    both sides and adaptive execution splits skewed partitions of the other side.
    """
    if fits_broadcast(df, columns, limit):
        return F.broadcast(df)
    return df.hint("merge")
