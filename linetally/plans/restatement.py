"""Correcting stored word totals after the allow-list has changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.text import split_words
from linetally.operators.allowlist import allowed_keys, keep_allowed
from linetally.operators.dimension import dimension_at
from linetally.operators.records import one_copy, records_to_lines
from linetally.plans.common import LINES_SQL_PREFIX, tokens_sql
from linetally.plans.dimension import DIMENSION_UPSERT_SQL
from linetally.plans.wordcount import word_totals
from linetally.session import new_run_dir
from linetally.sources.tables import INPUT_TOPIC, dim_changes, dim_snapshot, topic_records
from linetally.sources.topic import of_topic
from linetally.sources.versioned import VersionedTable


def total_changes(records: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """``word, change``: what replacing the allowed keys ``old`` by ``new`` adds to each total.

    Only messages whose line was switched on or off are split into words and counted.
    """
    on = new.distinct().join(old, "dim_key", "left_anti").withColumn("_sign", F.lit(1))
    off = old.distinct().join(new, "dim_key", "left_anti").withColumn("_sign", F.lit(-1))
    switched = on.union(off).checkpoint()
    lines = one_copy(keep_allowed(records_to_lines(of_topic(records, INPUT_TOPIC)), switched))
    # Counted by line first, so that a line costs one row however often it was sent.
    counts = lines.groupBy("line").count().join(switched, F.col("line") == F.col("dim_key"))
    words = counts.select(F.explode(split_words(F.col("line"))).alias("word"), (F.col("count") * F.col("_sign")).alias("n"))
    return words.groupBy("word").agg(F.sum("n").alias("change")).where("change <> 0")


def word_totals_restatement(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Restate the totals table as if the store's present content had applied to all messages.

    The table starts with the totals under the old allow-list; its next version has the
    corrected ones, without words that fall to 0.  Returns the words whose total changed:
    ``word, old_cnt, new_cnt``.
    """
    totals = VersionedTable(spark, table or new_run_dir(spark, "word_totals_restatement"))
    version = totals.latest_version()
    if version is None:
        version = 0
        totals.commit(word_totals(spark, data_dir), version, "old allow-list")
    snapshot = dim_snapshot(spark, data_dir)
    present = dimension_at(snapshot, dim_changes(spark, data_dir))
    changes = total_changes(topic_records(spark, data_dir), allowed_keys(snapshot), allowed_keys(present)).checkpoint()
    restated = totals.read(version).join(changes, "word", "full_outer")
    old, change = (F.coalesce(F.col(name), F.lit(0).cast("bigint")) for name in ("cnt", "change"))
    totals.commit(restated.select("word", (old + change).alias("cnt")).where("cnt > 0"), version + 1, "new allow-list")
    return restated.where("change is not null").select("word", old.alias("old_cnt"), (old + change).alias("new_cnt"))


WORD_TOTALS_RESTATEMENT_SQL = (
    LINES_SQL_PREFIX
    + f""",
present AS ({DIMENSION_UPSERT_SQL}),
now_kept AS (
  SELECT * FROM lines WHERE line IN (SELECT dim_key FROM present WHERE key_type = 'string' AND length(dim_value) > 0))"""
    + tokens_sql("kept", "old_tokens")
    + tokens_sql("now_kept", "new_tokens")
    + """,
both_counts AS (
  SELECT word, count(*) AS old_cnt, 0 AS new_cnt FROM old_tokens GROUP BY word
  UNION ALL SELECT word, 0, count(*) FROM new_tokens GROUP BY word)
SELECT word, sum(old_cnt)::BIGINT AS old_cnt, sum(new_cnt)::BIGINT AS new_cnt
FROM both_counts GROUP BY word HAVING sum(old_cnt) <> sum(new_cnt)"""
)
