"""Building blocks shared by the batch jobs, and the SQL that states their inputs.

The SQL constants are DuckDB queries over the same tables (registered as views
under their table names).  They define what the jobs must return and serve as
test oracles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.allowlist import allowed_keys, keep_allowed
from linetally.operators.counts import shuffle_tasks
from linetally.operators.joins import BROADCAST_LIMIT_BYTES
from linetally.operators.records import one_copy, one_copy_in_place, records_to_lines
from linetally.sources.tables import INPUT_TOPIC, dim_snapshot, topic_records
from linetally.sources.topic import of_topic


def topic_lines(spark: SparkSession, data_dir: str, topic: str = INPUT_TOPIC) -> DataFrame:
    """``partition, offset, line`` once per message of ``topic``; null lines included."""
    return one_copy(records_to_lines(of_topic(topic_records(spark, data_dir), topic)))


def present_lines(
    spark: SparkSession, data_dir: str, topic: str = INPUT_TOPIC, in_place: bool = False
) -> DataFrame:
    """Messages with a line (tombstones left out), once each; ``in_place``, those without copies are not shuffled."""
    records = of_topic(topic_records(spark, data_dir), topic)
    lines = records_to_lines(records.where(F.col("value").isNotNull()))
    return one_copy_in_place(lines, records) if in_place else one_copy(lines)


def kept_lines(
    spark: SparkSession,
    data_dir: str,
    topic: str = INPUT_TOPIC,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    keep: tuple[str | Column, ...] = ("partition", "offset"),
    together: tuple[str, ...] | None = None,
) -> DataFrame:
    """``keep`` columns and ``line`` of the messages the store snapshot allows, once each.

    The allow-list join runs before duplicates are removed, so only kept
    messages are shuffled for the one-copy rule.  With ``together``, columns in which all
    copies of a message are equal, messages that are equal in them end up in one task, out
    of as many as there are shuffle partitions.
    """
    lines = records_to_lines(of_topic(topic_records(spark, data_dir), topic), keep)
    keys = allowed_keys(dim_snapshot(spark, data_dir))
    kept = keep_allowed(lines, keys, broadcast_limit=broadcast_limit)
    return one_copy(kept, together, shuffle_tasks(spark)) if together else one_copy(kept)


# Hex patterns of UTF-8 byte sequences, used to repair malformed values in SQL:
# the well-formed sequences of the Unicode standard (table 3-7), then the
# truncated prefixes that count as one maximal ill-formed subsequence each.
_CONT = "[89AB][0-9A-F]"
UTF8_WELL_FORMED_HEX = "|".join(
    [
        "[0-7][0-9A-F]",
        f"C[2-9A-F]{_CONT}",
        f"D[0-9A-F]{_CONT}",
        f"E0[AB][0-9A-F]{_CONT}",
        f"E[1-9A-CEF]{_CONT}{_CONT}",
        f"ED[89][0-9A-F]{_CONT}",
        f"F0[9AB][0-9A-F]{_CONT}{_CONT}",
        f"F[1-3]{_CONT}{_CONT}{_CONT}",
        f"F48[0-9A-F]{_CONT}{_CONT}",
    ]
)
UTF8_TRUNCATED_HEX = "|".join(
    [
        f"F0[9AB][0-9A-F]{_CONT}",
        f"F[1-3]{_CONT}{_CONT}",
        f"F48[0-9A-F]{_CONT}",
        "F0[9AB][0-9A-F]",
        f"F[1-3]{_CONT}",
        "F48[0-9A-F]",
        "E0[AB][0-9A-F]",
        f"E[1-9A-CEF]{_CONT}",
        "ED[89][0-9A-F]",
    ]
)

# DuckDB expression: the value as text, each maximal ill-formed subsequence as U+FFFD.
REPAIRED_LINE_SQL = f"""CASE WHEN value IS NULL THEN NULL
  WHEN try(decode(value)) IS NOT NULL THEN decode(value)
  ELSE decode(unhex(array_to_string(list_transform(
    regexp_extract_all(hex(value), '{UTF8_WELL_FORMED_HEX}|{UTF8_TRUNCATED_HEX}|[0-9A-F]{{2}}'),
    lambda x: CASE WHEN regexp_full_match(x, '{UTF8_WELL_FORMED_HEX}') THEN x ELSE 'EFBFBD' END), '')))
END"""

# Messages of the input topic once each, their repaired lines, the allowing keys
# of the snapshot and the kept messages.
LINES_SQL_PREFIX = f"""WITH raw AS (
  SELECT DISTINCT "partition", "offset", value FROM topic_records WHERE topic = 'lines.raw'),
lines AS (SELECT "partition", "offset", {REPAIRED_LINE_SQL} AS line FROM raw),
allowed AS (
  SELECT dim_key FROM dim_snapshot WHERE key_type = 'string' AND length(dim_value) > 0),
kept AS (SELECT * FROM lines WHERE line IN (SELECT dim_key FROM allowed))"""

# Words of a table ``src`` of lines, by the job's tokenizer rule.
_SEP = "[ \\t\\n\\x0B\\f\\r]"


def tokens_sql(src: str, name: str) -> str:
    """SQL common-table expressions ``<name>_parts`` and ``<name>`` (one row per token)."""
    return f""",
{name}_parts AS (
  SELECT "partition", "offset", CASE
    WHEN line = '' THEN ['']
    WHEN regexp_full_match(line, '{_SEP}+') THEN []::VARCHAR[]
    ELSE regexp_split_to_array(regexp_replace(line, '{_SEP}+$', ''), '{_SEP}')
  END AS a FROM {src} WHERE line IS NOT NULL),
{name} AS (
  SELECT "partition", "offset", generate_subscripts(a, 1) - 1 AS pos, unnest(a) AS word
  FROM {name}_parts)"""


# Tokens of kept lines (``tokens``) and of every line (``all_tokens``).
KEPT_TOKENS_SQL_PREFIX = LINES_SQL_PREFIX + tokens_sql("kept", "tokens")
ALL_TOKENS_SQL_PREFIX = LINES_SQL_PREFIX + tokens_sql("lines", "all_tokens")
