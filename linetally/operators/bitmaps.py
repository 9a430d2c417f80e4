"""Sets of numbers as bitmaps, which Spark builds, merges and tests without Python.

A bitmap covers a range of ``BITMAP_BITS`` numbers, so a set is a table with one row for
each range in use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What Spark's bitmap functions hold: 4,096 bytes.
BITMAP_BITS = 1 << 15


def range_of(number: Column) -> Column:
    """The bitmap that a number belongs to."""
    return F.floor(number / BITMAP_BITS)


def bitmaps(rows: DataFrame, number: str, by: tuple[str, ...] = ()) -> DataFrame:
    """``by``, ``_range`` and ``bits`` for the values of column ``number``, repeats allowed."""
    numbered = rows.withColumn("_range", range_of(F.col(number)))
    return numbered.groupBy(*by, "_range").agg(F.bitmap_construct_agg(F.pmod(number, F.lit(BITMAP_BITS))).alias("bits"))


def merged(parts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Bitmaps of the same range in one."""
    return parts.groupBy(*by, "_range").agg(F.bitmap_or_agg("bits").alias("bits"))


def holds(bits: Column, number: Column) -> Column:
    """Whether the bitmap of a number's range has it; false where there is no bitmap."""
    place = F.pmod(number, F.lit(BITMAP_BITS))
    byte = F.conv(F.hex(F.substring(bits, F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))


def without_seen(rows: DataFrame, seen: DataFrame, number: str, by: tuple[str, ...]) -> DataFrame:
    """``rows`` whose ``number`` is not in the bitmap for their ``by`` columns."""
    keyed = rows.withColumn("_range", range_of(F.col(number)))
    joined = keyed.join(seen.withColumnRenamed("bits", "_seen"), [*by, "_range"], "left")
    return joined.where(~holds(F.col("_seen"), F.col(number))).select(rows.columns)
