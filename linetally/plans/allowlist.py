"""Reports for whoever maintains the allow-list: what a change did, and which keys nearly match."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.text import split_words
from linetally.functions.time import DAY_MICROS, HOUR_MICROS
from linetally.operators.allowlist import allowed_keys, allows, keep_allowed
from linetally.operators.dimension import distinct_changes
from linetally.operators.joins import broadcast_if_small
from linetally.operators.ordered import next_in_order, previous_max
from linetally.operators.records import one_copy, records_to_lines
from linetally.plans.common import LINES_SQL_PREFIX, REPAIRED_LINE_SQL, present_lines
from linetally.sources.tables import INPUT_TOPIC, dim_changes, dim_snapshot, topic_records
from linetally.sources.topic import of_topic

# The characters with the Unicode property White_Space.
_SPACES = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
WHITE_SPACE = re.compile(f"[{''.join(map(chr, _SPACES))}]+")


def folded(text: str) -> str:
    """A form that texts share if they differ only in case, white space or canonical Unicode form."""
    text = unicodedata.normalize("NFD", WHITE_SPACE.sub(" ", text).strip(" "))
    return unicodedata.normalize("NFD", text.casefold())


def _with_fold(texts: DataFrame, name: str) -> DataFrame:
    @F.pandas_udf("string")
    def fold(column: pd.Series) -> pd.Series:
        return column.map(folded)

    return texts.withColumn("_fold", fold(F.col(name)))


def allowlist_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines and the allowed keys they miss only by case, white space or
    canonical Unicode form: ``line, dim_key, records``.

    A line that is itself a key, of whatever value or type, was decided on and is left
    out.  Lines are counted before anything else, so each distinct one is folded once.
    """
    store = dim_snapshot(spark, data_dir)
    known = broadcast_if_small(store.select(F.col("dim_key").alias("line")), ["line"])
    lines = present_lines(spark, data_dir).groupBy("line").agg(F.count(F.lit(1)).alias("records"))
    keys = _with_fold(allowed_keys(store).distinct(), "dim_key").checkpoint()
    missed = _with_fold(lines.join(known, "line", "left_anti"), "line")
    return missed.join(broadcast_if_small(keys, ["dim_key", "_fold"]), "_fold").select("line", "dim_key", "records")


def allowed_switches(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Change events that switched their key on or off: ``dim_key, at, change_id,
    allowed`` (afterwards) and ``ended`` (time of the key's next switch), in microseconds.

    Days cut a key's history for comparing neighbours, so a key with very many changes
    is not sorted in one task.
    """
    start = F.lit(-(2**62)).cast("bigint")
    events = distinct_changes(changes).select(
        "dim_key", F.unix_micros("changed_at").alias("at"), "change_id",
        F.coalesce((F.col("op") == "set") & allows(F.col("key_type"), F.col("dim_value")), F.lit(False)).alias("allowed"),
    )
    allowed = snapshot.select("dim_key", allows(F.col("key_type"), F.col("dim_value")).alias("allowed"))
    absent = events.select("dim_key", F.lit(False).alias("allowed"))
    initial = allowed.union(absent).groupBy("dim_key").agg(F.bool_or("allowed").alias("allowed"))
    states = events.union(initial.select("dim_key", start.alias("at"), start.alias("change_id"), "allowed"))

    def followed(rows: DataFrame) -> DataFrame:
        rows = rows.select(
            "dim_key", F.struct("at", "change_id", "allowed").alias("event"), F.floor(F.col("at") / DAY_MICROS).alias("day")
        )
        return next_in_order(rows, ["dim_key"], "event", "day", "following")

    switched = followed(states).where("following.allowed <> event.allowed").select("dim_key", "following.*")
    return followed(switched).select("dim_key", "event.*", F.col("following.at").alias("ended"))


def allowlist_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each change that switched a line on or off, the messages (``records``) and
    ``tokens`` that came before it was switched back.

    A message belongs to its line's last switch at or before its time.  Messages and
    switches are put in one order per line, cut into hours, so the messages of a hot line
    spread over tasks and meet no list of periods.
    """
    switches = allowed_switches(dim_snapshot(spark, data_dir), dim_changes(spark, data_dir)).checkpoint()
    records = records_to_lines(of_topic(topic_records(spark, data_dir), INPUT_TOPIC), ("partition", "offset", "timestamp"))
    messages = one_copy(keep_allowed(records, switches.select("dim_key").distinct()))
    messages = messages.groupBy(F.col("line").alias("dim_key"), F.unix_micros("timestamp").alias("at")).count()
    marks = switches.select("dim_key", "at", F.lit(0).cast("bigint").alias("count"), F.struct("at", "change_id").alias("switch"))
    rows = messages.withColumn("switch", F.lit(None).cast("struct<at:bigint,change_id:bigint>")).unionByName(marks)
    # At one instant, switches come before messages.
    rows = rows.withColumn("order", F.struct("at", F.col("switch").isNull())).withColumn("hour", F.floor(F.col("at") / HOUR_MICROS))
    placed = previous_max(rows.checkpoint(), ["dim_key"], "order", "switch", "hour", "last")
    counts = placed.where("switch is null and last is not null").groupBy(F.col("last.change_id").alias("change_id"))
    counted = switches.join(counts.agg(F.sum("count").alias("records")), "change_id", "left")
    counted = counted.withColumn("records", F.coalesce("records", F.lit(0).cast("bigint")))
    return counted.select(
        "change_id", "dim_key", "allowed", F.timestamp_micros("ended").alias("ended_at"), "records",
        (F.col("records") * F.size(split_words(F.col("dim_key")))).alias("tokens"),
    )


ALLOWLIST_CHANGE_IMPACT_SQL = LINES_SQL_PREFIX + f""",
ev AS (
  SELECT DISTINCT dim_key, changed_at, change_id,
    op = 'set' AND coalesce(key_type = 'string' AND length(dim_value) > 0, false) AS allowed
  FROM dim_changes),
states AS (
  SELECT e.*, coalesce(lag(e.allowed) OVER (PARTITION BY e.dim_key ORDER BY changed_at, change_id),
    e.dim_key IN (SELECT dim_key FROM allowed)) AS was
  FROM ev e),
switches AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY dim_key ORDER BY changed_at, change_id) AS ended_at
  FROM states WHERE allowed <> was),
timed AS (
  SELECT DISTINCT "partition", "offset", "timestamp" AS ts, {REPAIRED_LINE_SQL} AS line
  FROM topic_records WHERE topic = 'lines.raw'),
words AS (SELECT dim_key, CASE WHEN dim_key = '' THEN 1 WHEN regexp_full_match(dim_key, '[ \\t\\n\\x0B\\f\\r]+') THEN 0
  ELSE len(regexp_split_to_array(regexp_replace(dim_key, '[ \\t\\n\\x0B\\f\\r]+$', ''), '[ \\t\\n\\x0B\\f\\r]')) END AS n
  FROM (SELECT DISTINCT dim_key FROM switches))
SELECT s.change_id, s.dim_key, s.allowed, s.ended_at::TIMESTAMP AS ended_at, count(t.line) AS records,
  count(t.line) * any_value(w.n) AS tokens
FROM switches s JOIN words w ON w.dim_key = s.dim_key
  LEFT JOIN timed t ON t.line = s.dim_key AND t.ts >= s.changed_at AND (s.ended_at IS NULL OR t.ts < s.ended_at)
GROUP BY s.change_id, s.dim_key, s.allowed, s.ended_at"""
