"""The store as a dimension table: loading, applying change events, history.

Change events apply in order of (changed_at, change_id); an event delivered twice
applies once; 'set' writes a key's type and value, 'del' removes the key.  The
latest event per key decides the key's final state, so applying events is a
per-key maximum, which combines partially on each task before any shuffle, even
for keys that receive a large share of the events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.operators.allowlist import allows
from linetally.operators.ordered import next_in_order, previous_value

DIMENSION_COLUMNS = ["dim_key", "key_type", "dim_value", "changed_at"]

# Width of the time buckets used to order a key's events (one day, in microseconds).
DAY_MICROS = 86_400_000_000


def string_value(key_type: Column, value: Column) -> Column:
    """The value, kept only for string keys."""
    return F.when(key_type == F.lit("string"), value)


def load_dimension(snapshot: DataFrame) -> DataFrame:
    """String keys of the store dump with ``allowed`` = a non-empty value.

    Keys of other types are left out: a point lookup of them yields no string.
    """
    return snapshot.where(F.col("key_type") == F.lit("string")).select(
        "dim_key", "dim_value", allows(F.col("key_type"), F.col("dim_value")).alias("allowed")
    )


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Change events once each (repeats are exact copies)."""
    return changes.distinct()


def latest_changes(changes: DataFrame, until: Column | None = None) -> DataFrame:
    """Each changed key's last event (optionally among events at or before
    ``until``): ``dim_key, op, key_type, dim_value, changed_at``."""
    if until is not None:
        changes = changes.where(F.col("changed_at") <= until)
    last = F.max_by(
        F.struct("op", "key_type", "dim_value", "changed_at"), F.struct("changed_at", "change_id")
    ).alias("_last")
    return changes.groupBy("dim_key").agg(last).select(
        "dim_key",
        F.col("_last.op").alias("op"),
        F.col("_last.key_type").alias("key_type"),
        F.col("_last.dim_value").alias("dim_value"),
        F.col("_last.changed_at").alias("changed_at"),
    )


def apply_latest(table: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert and delete: keys without an event stay as they are; keys whose last
    event is 'set' take its type and value; keys whose last event is 'del' go.

    ``table`` has ``DIMENSION_COLUMNS``.
    """
    untouched = table.join(latest.select("dim_key"), "dim_key", "left_anti")
    written = latest.where(F.col("op") == F.lit("set")).select(
        "dim_key",
        "key_type",
        string_value(F.col("key_type"), F.col("dim_value")).alias("dim_value"),
        "changed_at",
    )
    return untouched.select(*DIMENSION_COLUMNS).unionByName(written)


def snapshot_table(snapshot: DataFrame) -> DataFrame:
    """The store dump as a dimension table with no event applied yet."""
    return snapshot.select(
        "dim_key",
        "key_type",
        string_value(F.col("key_type"), F.col("dim_value")).alias("dim_value"),
        F.lit(None).cast("timestamp").alias("changed_at"),
    )


def dimension_at(snapshot: DataFrame, changes: DataFrame, until: Column | None = None) -> DataFrame:
    """The store's content after the events up to ``until`` (all when None)."""
    return apply_latest(snapshot_table(snapshot), latest_changes(distinct_changes(changes), until))


def allowed_intervals(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The periods in which each key allows its line: ``dim_key, valid_from,
    valid_to`` in microseconds since the epoch, ``valid_from`` inclusive and
    ``valid_to`` exclusive; null means unbounded.

    The snapshot holds from the start of time; each distinct change instant
    starts a new state, decided by its last event by change_id.
    """
    events = distinct_changes(changes).select(
        "dim_key",
        F.unix_micros("changed_at").alias("at"),
        "change_id",
        ((F.col("op") == F.lit("set")) & allows(F.col("key_type"), F.col("dim_value"))).alias("allowed"),
    )
    instants = events.groupBy("dim_key", "at").agg(F.max_by("allowed", "change_id").alias("allowed"))
    initial = snapshot.select(
        "dim_key",
        F.lit(None).cast("bigint").alias("at"),
        allows(F.col("key_type"), F.col("dim_value")).alias("allowed"),
    )
    # The snapshot state sorts before every event: give it the smallest instant.
    states = instants.unionByName(initial).withColumn(
        "_order", F.coalesce(F.col("at"), F.lit(-(2**62)).cast("bigint"))
    )
    states = states.withColumn("_bucket", F.floor(F.col("_order") / F.lit(DAY_MICROS)))
    states = next_in_order(states, ["dim_key"], "_order", "_bucket", "_next")
    return states.where(F.col("allowed")).select(
        "dim_key", F.col("at").alias("valid_from"), F.col("_next").alias("valid_to")
    )


def content_periods(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The longest periods in which each key holds the same content: ``dim_key, key_type,
    dim_value, valid_from, valid_to``; null times mean unbounded.

    Events of one instant count as one, decided by the last of them by change_id, and an
    event that changes nothing starts no period.
    """

    def content(present: Column) -> Column:
        value = string_value(F.col("key_type"), F.col("dim_value"))
        held = (F.when(present, x).alias(name) for name, x in (("key_type", F.col("key_type")), ("dim_value", value)))
        return F.struct(present.alias("present"), *held)

    events = distinct_changes(changes).withColumn("_content", content(F.col("op") == F.lit("set")))
    instants = events.groupBy("dim_key", F.unix_micros("changed_at").alias("_order")).agg(
        F.max_by("_content", "change_id").alias("_content")
    )
    # The snapshot sorts before every event.
    start = F.lit(-(2**62)).cast("bigint")
    initial = snapshot.select("dim_key", start.alias("_order"), content(F.lit(True)).alias("_content"))
    states = instants.unionByName(initial).withColumn("_bucket", F.floor(F.col("_order") / F.lit(DAY_MICROS)))
    states = previous_value(states, ["dim_key"], "_order", "_content", "_bucket", "_before")
    states = states.where(~F.col("_content").eqNullSafe(F.col("_before"))).drop("_before")
    states = next_in_order(states, ["dim_key"], "_order", "_bucket", "_next").where("_content.present")
    since = F.when(F.col("_order") != start, F.timestamp_micros("_order"))
    return states.select(
        "dim_key",
        "_content.key_type",
        "_content.dim_value",
        since.alias("valid_from"),
        F.timestamp_micros("_next").alias("valid_to"),
    )


# Width of the time buckets that periods are cut into for joining, in microseconds.
HOUR_MICROS = 3_600_000_000


def period_hours(periods: DataFrame, first_hour: int, last_hour: int) -> DataFrame:
    """One row per (period, hour it overlaps) for periods with a bound, hours
    clamped to ``first_hour..last_hour`` (the hours of the change log).

    Messages outside that range are clamped the same way, so every message meets
    the periods of its hour; the exact bounds are checked after the join.
    """
    lowest = F.lit(first_hour * HOUR_MICROS)
    highest = F.lit((last_hour + 1) * HOUR_MICROS - 1)

    def clamp(value: Column) -> Column:
        return F.least(F.greatest(value, lowest), highest)

    # Periods are never empty, so clamping both ends keeps at least one hour.
    start = clamp(F.coalesce(F.col("valid_from"), lowest))
    end = clamp(F.coalesce(F.col("valid_to") - 1, highest))
    hours = F.sequence(F.floor(start / F.lit(HOUR_MICROS)), F.floor(end / F.lit(HOUR_MICROS)))
    bounded = periods.where(F.col("valid_from").isNotNull() | F.col("valid_to").isNotNull())
    return bounded.select("dim_key", "valid_from", "valid_to", F.explode(hours).alias("hour"))


def message_hour(at: Column, first_hour: int, last_hour: int) -> Column:
    """The hour bucket of a message time, clamped like ``period_hours``."""
    hour = F.floor(at / F.lit(HOUR_MICROS))
    return F.least(F.greatest(hour, F.lit(first_hour)), F.lit(last_hour))
