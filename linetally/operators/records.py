"""Records to lines and back, and the one-copy rule for topic dumps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.text import decode_utf8, is_valid_utf8, to_bytes
from linetally.operators.joins import fits_broadcast


def records_to_lines(records: DataFrame, keep: tuple[str | Column, ...] = ("partition", "offset")) -> DataFrame:
    """``keep`` columns plus ``line``: the value as repaired UTF-8 text.

    Keys and metadata are dropped; a tombstone (null value) gives a null line.
    """
    return records.select(*keep, decode_utf8(F.col("value")).alias("line"))


def lines_to_records(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Output records whose key and value are both the UTF-8 bytes of the line."""
    text = F.col(line)
    return lines.select(*keep, to_bytes(text).alias("key"), to_bytes(text).alias("value"))


def one_copy(
    df: DataFrame, keys: tuple[str, ...] = ("partition", "offset"), tasks: int | None = None
) -> DataFrame:
    """One row per message of a dump that may repeat (topic, partition, offset).

    Repeats are exact copies, so a distinct over the selected columns keeps one.
    The rows are hash-partitioned on the message ``keys`` first: every message
    key is rare, so no task gets a hot group, and an upstream join shuffled on
    the line stays free to have its hot lines split by adaptive execution.  With
    ``tasks`` their number is fixed, for messages that grow much larger when split.
    """
    return (df.repartition(tasks, *keys) if tasks else df.repartition(*keys)).distinct()


def one_copy_in_place(df: DataFrame, keys_of: DataFrame, keys: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """As :func:`one_copy`, but messages that come once are not shuffled.

    ``keys_of`` has the ``keys`` of all rows of ``df``, and may have more.  They are counted
    first, so ``df`` is read twice; but only keys and repeated messages cross the network.
    If repeated messages are too many to name to every task, all are shuffled.
    """
    repeated = keys_of.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    repeated = repeated.select(*(F.col(key).alias(f"_{key}") for key in keys)).checkpoint()
    if not fits_broadcast(repeated, repeated.columns):
        return one_copy(df, keys)
    same, repeated = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys], F.broadcast(repeated)
    return df.join(repeated, same, "left_anti").union(one_copy(df.join(repeated, same, "left_semi"), keys))


# Classification of a record's value: the first matching status wins.
STATUS_TOMBSTONE = "tombstone"
STATUS_EMPTY = "empty"
STATUS_MALFORMED = "malformed"
STATUS_OK = "ok"


def value_status(value: str = "value"):
    """'tombstone' for a null value, 'empty' for zero bytes, 'malformed' for
    bytes that are not UTF-8, else 'ok'."""
    v = F.col(value)
    return (
        F.when(v.isNull(), F.lit(STATUS_TOMBSTONE))
        .when(F.octet_length(v) == 0, F.lit(STATUS_EMPTY))
        .when(~is_valid_utf8(v), F.lit(STATUS_MALFORMED))
        .otherwise(F.lit(STATUS_OK))
    )


def classify_messages(records: DataFrame) -> DataFrame:
    """One row per message with the record columns, ``copies`` and ``status``.

    Copies of a message are identical rows, so grouping by every column both
    counts and removes them in one hash aggregation with map-side combining.
    """
    cols = list(records.columns)
    return (
        records.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("status", value_status())
    )
