"""Quality rules for documents, and a likelihood test against trusted text.

Everything is built-in column functions.  The base rules fail texts that are too short
or repeat themselves.  The others are judged by hashed n-grams (single words): two multinomials over
hash buckets, one of trusted documents and one of the whole corpus, give every n-gram a
log-likelihood ratio; a document's mean ratio against a fixed threshold decides.  Each
language has its own pair, so one with few trusted documents is not taken for a bad one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.joins import broadcast_if_small

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
BUCKETS = 10_000
# Mean log-likelihood ratio per n-gram from which a document reads like trusted text.
MIN_RATIO = -0.1
# Uses of a word added to both its trusted count and the count expected there: a word
# that trusted text could lack by chance says little.
SMOOTHING = 5.0
# Languages judged by their own words; rarer ones share one pair of multinomials.
MAX_LANGUAGES = 200

_POSITION_BITS = 26


def _words(text: Column) -> Column:
    """Words between ASCII white space; none for null."""
    text = F.coalesce(text, F.lit(""))
    for space in SPACES[1:]:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def describe(docs: DataFrame) -> DataFrame:
    """Counts of words, symbols and repetitions of every text, with its ``words`` and ``language``.

    Repeated windows of three words: sorting their hashes with their positions brings
    equal ones together; each such position then adds the words up to the next one's.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.withColumn("words", _words(F.col("text")))
    windows = F.transform(
        F.col("words"), lambda word, i: F.xxhash64(word, F.get(F.col("words"), i + 1), F.get(F.col("words"), i + 2))
    )
    docs = docs.withColumn("windows", F.slice(windows, 1, F.greatest(F.size("words") - 2, F.lit(0))))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.rlike(line, F.lit("[^\\x20\\x09-\\x0D]")))
    docs = docs.withColumn("lines", lines).withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(
                F.transform("windows", lambda code, i: F.shiftleft(code, _POSITION_BITS).bitwiseOR(i.cast("long")))
            ),
        ),
    )
    # Neighbours that agree in the leading bits may stand for equal windows ...
    step = F.lit(1 << _POSITION_BITS)
    near = F.filter(
        F.col("ordered"),
        lambda x, i: (x.bitwiseXOR(F.get(F.col("ordered"), i + 1)) < step)
        | (x.bitwiseXOR(F.get(F.col("ordered"), i - 1)) < step),
    )
    docs = docs.withColumn("near", F.transform(near, lambda x: x.bitwiseAND(step - 1).cast("int")))

    def same(x: Column, y: Column) -> Column:
        return F.coalesce(F.get(F.col("windows"), x) == F.get(F.col("windows"), y), F.lit(False))

    # ... and those that agree in full do.
    doubled = F.filter(
        F.col("near"), lambda x, i: same(x, F.get(F.col("near"), i + 1)) | same(x, F.get(F.col("near"), i - 1))
    )
    docs = docs.withColumn("doubled", F.sort_array(doubled))
    reach = F.transform(
        F.col("doubled"), lambda x, i: F.least(F.coalesce(F.get(F.col("doubled"), i + 1) - x, F.lit(3)), F.lit(3))
    )
    plain = text
    for symbol in SYMBOLS:
        plain = F.replace(plain, F.lit(symbol), F.lit(""))
    return docs.select(
        "doc_id",
        "language",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(plain)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(reach, F.lit(0).cast("long"), lambda s, x: s + x), F.lit(0)).alias("n_repeat_words"),
    )


def _language_number(docs: DataFrame, language_column: str | None) -> Column:
    """Number of a row's language, from 1; 0 for unknown and rare ones."""
    if language_column is None:
        return F.lit(0)
    name = F.col(language_column)
    common = docs.where(name.isNotNull()).groupBy(name.alias("name")).count()
    names = [r["name"] for r in common.orderBy(F.desc("count"), "name").limit(MAX_LANGUAGES).collect()]
    return F.coalesce(F.array_position(F.array(*map(F.lit, names)), name), F.lit(0)).cast("int") if names else F.lit(0)


def bucket_ratios(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """For each ``language``, the ``ratios`` of all hash buckets: trusted documents against all documents.

    Counts cover every document.
    """
    known = trusted_ids.select(F.col(trusted_ids.columns[0]).alias("doc_id")).where("doc_id is not null").distinct()
    known = broadcast_if_small(known.withColumn("trusted", F.lit(1)), ["doc_id"])
    grams = docs.select("doc_id", "language", _words(F.col("text")).alias("words")).join(known, "doc_id", "left")
    grams = grams.select("language", "trusted", F.explode("words").alias("word"))
    counts = grams.groupBy("language", _bucket(F.col("word")).alias("bucket"))
    counts = counts.agg(F.count("*").alias("all"), F.count("trusted").alias("trusted")).checkpoint()
    zero = F.lit(0).cast("long")
    every = F.explode(F.sequence(F.lit(0), F.lit(BUCKETS - 1))).alias("bucket")
    unused = counts.select("language").distinct().select("language", every).join(counts, ["language", "bucket"], "left_anti")
    counts = counts.union(unused.select("language", "bucket", zero, zero))
    counts = counts.groupBy("language").agg(
        F.sort_array(F.collect_list(F.struct("bucket", "all", "trusted"))).alias("buckets"),
        (F.sum("trusted") / F.sum("all")).alias("share"),
    )
    ratio = F.transform(
        "buckets", lambda x: F.log((x["trusted"] + SMOOTHING) / (x["all"] * F.col("share") + SMOOTHING))
    )
    return counts.select("language", ratio.alias("ratios")).checkpoint()


def judge_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_ratio: float = MIN_RATIO,
    language_column: str | None = None,
) -> DataFrame:
    """Judge every document; ``trusted_ids`` (one column) names the documents to learn from.

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``ratio`` (mean log-likelihood
    ratio; null without words) and ``kept``.  Null texts count as empty and fail the base
    rules; repeated rows are judged alike.  With a ``language_column``, documents are
    compared with trusted ones of their language; where there are none, ratios are 0.
    """
    language = _language_number(docs, language_column).alias("language")
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), language)
    counted = describe(docs).join(F.broadcast(bucket_ratios(docs, trusted_ids)), "language", "left")
    total = F.aggregate("words", F.lit(0.0), lambda s, word: s + F.get("ratios", _bucket(word)))
    failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT
    )
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), F.try_divide(total, F.col("n_words")).alias("ratio"),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= min_ratio))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the whole ``documents`` table, trusting the documents labelled as good."""
    good = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1").select("doc_id")
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), good, language_column="lang")
