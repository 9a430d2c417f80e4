"""Order-dependent values within groups, without putting a whole group in one task.

A window over a topic partition would sort all of that partition's messages in
one task, and one partition may hold a large share of all messages.  These
helpers cut each group into buckets (ranges of the order column): rows are
compared inside their bucket with a window, and across buckets through a small
per-bucket summary that holds one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_of(order: str, width: int) -> Column:
    """The bucket of a numeric order value: consecutive ranges of ``width``."""
    return F.floor(F.col(order) / F.lit(width))


def previous_max(
    df: DataFrame,
    group: list[str],
    order: str,
    value: str,
    bucket: str,
    out: str,
    summary_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same group with a
    smaller ``order`` (null if none).  ``bucket`` must not decrease with ``order``.

    ``summary_from`` may supply the per-bucket maxima from other rows with the
    same columns, such as the raw rows ``df`` was deduplicated from: repeated
    rows do not change a maximum, and reading them skips a second shuffle.
    """
    inside = Window.partitionBy(*group, bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        (df if summary_from is None else summary_from)
        .groupBy(*group, bucket)
        .agg(F.max(value).alias("_bucket_max"))
        .select(*group, bucket, F.max("_bucket_max").over(earlier).alias("_carried"))
    )
    return (
        df.withColumn("_inside", F.max(value).over(inside))
        .join(carried, [*group, bucket], "left")
        .withColumn(out, F.greatest(F.col("_inside"), F.col("_carried")))
        .drop("_inside", "_carried")
    )


def next_in_order(
    df: DataFrame,
    group: list[str],
    order: str,
    bucket: str,
    out: str,
    summary_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the next larger ``order`` value in the same group (null for
    the last row).  Order values must be unique within a group.

    ``summary_from`` may supply the per-bucket minima from other rows, such as
    the raw rows ``df`` was deduplicated from (repeats do not change a minimum).
    """
    inside = Window.partitionBy(*group, bucket).orderBy(order)
    following = Window.partitionBy(*group).orderBy(bucket)
    starts = (
        (df if summary_from is None else summary_from)
        .groupBy(*group, bucket)
        .agg(F.min(order).alias("_bucket_first"))
        .select(*group, bucket, F.lead("_bucket_first").over(following).alias("_next_first"))
    )
    return (
        df.withColumn("_lead", F.lead(order).over(inside))
        .join(starts, [*group, bucket], "left")
        .withColumn(out, F.coalesce(F.col("_lead"), F.col("_next_first")))
        .drop("_lead", "_next_first")
    )


def previous_value(df: DataFrame, group: list[str], order: str, value: str, bucket: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the row before in the same group (null for the first row).
    Order values must be unique within a group, and values not null."""
    inside = Window.partitionBy(*group, bucket).orderBy(order)
    earlier = Window.partitionBy(*group).orderBy(bucket)
    lasts = df.groupBy(*group, bucket).agg(F.max_by(value, order).alias("_last"))
    carried = lasts.select(*group, bucket, F.lag("_last").over(earlier).alias("_carried"))
    return (
        df.withColumn("_lag", F.lag(value).over(inside))
        .join(carried, [*group, bucket], "left")
        .withColumn(out, F.coalesce(F.col("_lag"), F.col("_carried")))
        .drop("_lag", "_carried")
    )
