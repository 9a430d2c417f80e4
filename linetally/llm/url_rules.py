"""Allow and block rules for web addresses, matched by digest.

A rule names a host, with all its subdomains, and the beginning of a path.  Each address
expands into its host suffixes combined with path prefixes, so finding rules is an
equi-join on a short hash prefix; the full digest then confirms a match, and of several
fitting rules the longest decides.  Built-in column functions only.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Hexadecimal digits of the digest on which rules and addresses are joined.
PREFIX_DIGITS = 8
DEFAULT_VERDICT = "allow"
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(url, "^(?s:.*?)://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(url, "^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Rules from (verdict, host, path) rows."""
    return spark.createDataFrame(list(rules), "verdict string, host string, path string")


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    default: str = DEFAULT_VERDICT,
) -> DataFrame:
    """Judge every address by the longest rule that fits it.

    ``rules`` has ``verdict``, ``host`` and ``path``.  Returns one row per input row:
    ``page_id``, ``host``, ``path``, ``rule`` (host and path; null if none fits) and
    ``verdict`` (the rule's, else ``default``).  Null addresses and those without ``://``
    have an empty host and path and match no rule.  Of rules equally long the one with
    the longer host wins; of repeated rules, a blocking one.  Rows with a null host are
    no rules; a null path fits every path.
    """
    pages = pages.select(
        F.col(id_column).alias("page_id"), F.coalesce(host_of(F.col(url_column)), F.lit("")).alias("host"),
        F.coalesce(path_of(F.col(url_column)), F.lit("")).alias("path"),
    )
    rules = rules.select("verdict", F.lower("host").alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"))
    rules = rules.where("rule_host <> ''").groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict"))
    digest = F.sha2(F.concat("rule_host", F.lit("\n"), "rule_path"), 256)
    rules = rules.select(
        digest.alias("digest"), F.substring(digest, 1, PREFIX_DIGITS).alias("prefix"), "verdict",
        F.concat("rule_host", "rule_path").alias("rule"), F.char_length("rule_host").alias("host_length"),
    )
    # Only lengths that some rule's path has can match: a handful, whatever the number of rules.
    lengths = rules.select((F.char_length("rule") - F.col("host_length")).alias("n")).distinct()
    lengths = sorted(row["n"] for row in lengths.collect())

    labels = F.split("host", "\\.")
    suffixes = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    wanted = F.array(*(F.lit(n) for n in lengths)) if lengths else F.array().cast("array<int>")
    fitting = F.filter(wanted, lambda n: n <= F.char_length("path"))
    addresses = pages.where("host <> ''").select("host", "path").distinct()
    expanded = addresses.withColumn("suffix", F.explode(suffixes)).withColumn("length", F.explode(fitting))
    own = F.sha2(F.concat("suffix", F.lit("\n"), F.expr("substring(path, 1, length)")), 256)
    expanded = expanded.select("host", "path", own.alias("own"), F.substring(own, 1, PREFIX_DIGITS).alias("prefix"))
    best = F.max_by(F.struct("rule", "verdict"), F.struct(F.char_length("rule"), "host_length")).alias("best")
    found = expanded.join(rules, "prefix").where("own = digest").groupBy("host", "path").agg(best)
    return pages.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the whole ``pages`` table by the standard rules."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rule_table(spark, RULES))
