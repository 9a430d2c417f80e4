"""Dimension jobs: load the store dump, apply its change events, look back in
time, and replay the word count with the allow-list of each message's time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import dimension as dim
from linetally.operators.allowlist import keep_allowed
from linetally.operators.joins import BROADCAST_LIMIT_BYTES, broadcast_if_small
from linetally.operators.records import one_copy, records_to_lines
from linetally.plans.common import REPAIRED_LINE_SQL, tokens_sql
from linetally.plans.wordcount import publish, word_count_records
from linetally.session import new_run_dir
from linetally.sources.tables import INPUT_TOPIC, dim_changes, dim_snapshot, topic_records
from linetally.sources.topic import of_topic
from linetally.sources.versioned import VersionedTable

# The instant ``dimension_as_of`` reports by default.
DEFAULT_AS_OF = "2026-03-05 12:00:00"


def dimension_load(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the store dump as a dimension table of string keys, their values and
    whether they allow their line; return the table as written."""
    path = output or new_run_dir(spark, "dimension")
    dim.load_dimension(dim_snapshot(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


DIMENSION_LOAD_SQL = """SELECT dim_key, dim_value, coalesce(length(dim_value) > 0, false) AS allowed
FROM dim_snapshot WHERE key_type = 'string'"""


def dimension_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The store's content at the end of the change log.

    The snapshot is committed as version 0 of a dimension table; the change
    events, once each, are reduced to each key's last event and upserted or
    deleted into it as the next version.
    """
    target = VersionedTable(spark, table or new_run_dir(spark, "dimension_upsert"))
    current = target.latest_version()
    if current is None:
        current = 0
        target.commit(dim.snapshot_table(dim_snapshot(spark, data_dir)), current, "snapshot")
    latest = dim.latest_changes(dim.distinct_changes(dim_changes(spark, data_dir)))
    target.commit(dim.apply_latest(target.read(current), latest), current + 1, "changes")
    return target.read(current + 1)


_LAST_EVENTS_SQL = """WITH ev AS (SELECT DISTINCT * FROM dim_changes{where}),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dim_key ORDER BY changed_at DESC, change_id DESC) AS rn FROM ev)
  WHERE rn = 1)
SELECT dim_key, key_type, CASE WHEN key_type = 'string' THEN dim_value END AS dim_value,
  NULL::TIMESTAMP AS changed_at
FROM dim_snapshot WHERE dim_key NOT IN (SELECT dim_key FROM last)
UNION ALL
SELECT dim_key, key_type, CASE WHEN key_type = 'string' THEN dim_value END AS dim_value,
  changed_at::TIMESTAMP AS changed_at
FROM last WHERE op = 'set'"""

DIMENSION_UPSERT_SQL = _LAST_EVENTS_SQL.format(where="")


def dimension_as_of(spark: SparkSession, data_dir: str, at: str = DEFAULT_AS_OF) -> DataFrame:
    """The store's content at instant ``at`` (UTC): the snapshot with the events
    that happened at or before it."""
    until = F.lit(f"{at}+00:00").cast("timestamp")
    return dim.dimension_at(dim_snapshot(spark, data_dir), dim_changes(spark, data_dir), until)


DIMENSION_AS_OF_SQL = _LAST_EVENTS_SQL.format(
    where=" WHERE changed_at <= TIMESTAMPTZ '2026-03-05 12:00:00+00'"
)


def dimension_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the store's history as a table of validity periods, one row for each content of a key."""
    path = output or new_run_dir(spark, "dimension_history")
    dim.content_periods(dim_snapshot(spark, data_dir), dim_changes(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


DIMENSION_HISTORY_SQL = """WITH instants AS (
  SELECT dim_key, changed_at AS since, arg_max({'op': op, 'key_type': CASE WHEN op = 'set' THEN key_type END,
    'dim_value': CASE WHEN op = 'set' AND key_type = 'string' THEN dim_value END}, change_id) AS content
  FROM dim_changes GROUP BY dim_key, changed_at),
states AS (
  FROM instants UNION ALL
  SELECT dim_key, '-infinity'::TIMESTAMPTZ, {'op': 'set', 'key_type': key_type,
    'dim_value': CASE WHEN key_type = 'string' THEN dim_value END} FROM dim_snapshot),
compared AS (SELECT *, lag(content) OVER (PARTITION BY dim_key ORDER BY since) AS before FROM states),
periods AS (
  SELECT *, lead(since) OVER (PARTITION BY dim_key ORDER BY since) AS until FROM compared
  WHERE before IS NULL OR content IS DISTINCT FROM before)
SELECT dim_key, content.key_type AS key_type, content.dim_value AS dim_value,
  CASE WHEN since <> '-infinity' THEN since::TIMESTAMP END AS valid_from, until::TIMESTAMP AS valid_to
FROM periods WHERE content.op = 'set'"""


def kept_at_message_time(
    spark: SparkSession, data_dir: str, broadcast_limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Messages whose line the store allowed at the message's timestamp, once each.

    The store's history becomes one row per period in which a key allows its
    line.  Keys allowed all the time are a plain join on the line.  Periods of
    keys that change are cut into hours, and messages meet them on (line, hour)
    before the exact time check: a hot line spreads over its hours, and a
    message compares only the periods of its hour, however often its key
    changed.  Candidates (lines allowed at some time) are found and made unique
    first; both joins read that one shuffle.
    """
    records = of_topic(topic_records(spark, data_dir), INPUT_TOPIC)
    lines = records_to_lines(records, keep=("partition", "offset", "timestamp"))
    changes = dim_changes(spark, data_dir)
    # The store's history is small and feeds four joins and size checks: write it once.
    periods = dim.allowed_intervals(dim_snapshot(spark, data_dir), changes).checkpoint()
    ever = periods.select("dim_key").distinct()
    candidates = one_copy(keep_allowed(lines, ever, broadcast_limit=broadcast_limit))
    candidates = candidates.withColumn("_at", F.unix_micros("timestamp"))

    always = periods.where(F.col("valid_from").isNull() & F.col("valid_to").isNull()).select("dim_key")
    kept_always = keep_allowed(candidates, always, broadcast_limit=broadcast_limit)

    hour_of = F.floor(F.unix_micros(F.col("changed_at")) / F.lit(dim.HOUR_MICROS))
    span = changes.agg(F.min(hour_of).alias("first"), F.max(hour_of).alias("last")).first()
    if span["first"] is None:
        return kept_always.select("partition", "offset", "line")
    first_hour, last_hour = int(span["first"]), int(span["last"])
    hours = broadcast_if_small(dim.period_hours(periods, first_hour, last_hour), ["dim_key"], broadcast_limit)
    timed = candidates.withColumn("_hour", dim.message_hour(F.col("_at"), first_hour, last_hour))
    inside = (
        (timed["line"] == hours["dim_key"])
        & (timed["_hour"] == hours["hour"])
        & (hours["valid_from"].isNull() | (timed["_at"] >= hours["valid_from"]))
        & (hours["valid_to"].isNull() | (timed["_at"] < hours["valid_to"]))
    )
    kept_timed = timed.join(hours, inside, "left_semi")
    return kept_always.select("partition", "offset", "line").unionByName(
        kept_timed.select("partition", "offset", "line")
    )


def filtered_word_count_replay(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Reprocess the topic as the live job would have: each message filtered by
    the allow-list in force at its timestamp, then counted and published."""
    records = word_count_records(kept_at_message_time(spark, data_dir))
    return publish(spark, records, "filtered_word_count_replay", output, fmt, options)


FILTERED_WORD_COUNT_REPLAY_SQL = f"""WITH raw AS (
  SELECT DISTINCT "partition", "offset", value, "timestamp" FROM topic_records WHERE topic = 'lines.raw'),
lines AS (SELECT "partition", "offset", "timestamp" AS ts, {REPAIRED_LINE_SQL} AS line FROM raw),
ev AS (SELECT DISTINCT * FROM dim_changes),
inst AS (
  SELECT dim_key, changed_at,
    arg_max(op = 'set' AND key_type = 'string' AND coalesce(length(dim_value), 0) > 0, change_id) AS allowed
  FROM ev GROUP BY dim_key, changed_at),
at_ts AS (
  SELECT l.*, i.changed_at AS ev_at, i.allowed AS ev_allowed
  FROM lines l ASOF LEFT JOIN inst i ON l.line = i.dim_key AND l.ts >= i.changed_at),
kept AS (
  SELECT a."partition", a."offset", a.line FROM at_ts a LEFT JOIN dim_snapshot d ON a.line = d.dim_key
  WHERE a.line IS NOT NULL AND CASE WHEN a.ev_at IS NOT NULL THEN a.ev_allowed
    ELSE coalesce(d.key_type = 'string' AND length(d.dim_value) > 0, false) END)""" + tokens_sql(
    "kept", "tokens"
) + """,
running AS (SELECT word, row_number() OVER (PARTITION BY word ORDER BY "partition", "offset", pos) AS cnt FROM tokens)
SELECT encode('(' || word || ',' || cnt || ')') AS key, encode('(' || word || ',' || cnt || ')') AS value
FROM running"""
