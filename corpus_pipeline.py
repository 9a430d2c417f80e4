"""From raw documents to packed training sequences: five stages over a documents table.

Each stage takes ``(spark, docs, data_dir)`` and returns a table that is written and read
again as the next one's ``docs``.  All but the last keep the columns of ``documents``.
Documents with a null id cannot be named by a stage's decisions and are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.decontamination import find_contamination
from linetally.llm.ngram_join import link_similar
from linetally.llm.packing import pack_documents
from linetally.llm.quality import judge_quality
from linetally.llm.repeated_spans import remove_repeats, row_key
from linetally.operators.joins import broadcast_if_small
from linetally.session import new_run_dir

# Near copies share so many per cent of their runs of so many words.
NEAR_COPY_WORDS, NEAR_COPY_PERCENT = 5, 80


def _once(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each id and text."""
    docs, columns = docs.withColumn("row_key", row_key(F.col("doc_id"), F.col("text"))), docs.columns
    repeated = docs.where("doc_id is not null").groupBy("doc_id", "row_key").count().where("count > 1")
    repeated = repeated.select("doc_id", "row_key").checkpoint()
    if repeated.isEmpty():
        return docs.select(columns)
    repeated, on = broadcast_if_small(repeated, ["doc_id", "row_key"]), ["doc_id", "row_key"]
    first = docs.join(repeated, on, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(repeated, on, "left_anti").select(columns).union(first.select(columns)).checkpoint()


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``rejected``."""
    rejected = rejected.select("doc_id").where("doc_id is not null").distinct().checkpoint()
    return docs.join(broadcast_if_small(rejected, ["doc_id"]), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    good = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1").select("doc_id")
    # Written first: a filter pushed into the rules would repeat their expressions many times over.
    judged = judge_quality(docs, good, language_column="lang").select("doc_id", "kept").checkpoint()
    return _without(docs, judged.where("not kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, and one of repeated rows."""
    docs = _once(docs)
    return _without(docs, link_similar(docs, size=NEAR_COPY_WORDS, percent=NEAR_COPY_PERCENT).where("component_id <> doc_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents with nothing left go.

    A character of which only a part was cut goes as a whole.
    """
    kept = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    changed = remove_repeats(docs).where("n_removed > 0").select("doc_id", F.col("key").alias("row_key"), kept.alias("kept"))
    # Repeated rows are cut alike: one cut text for all of them.
    changed, on = changed.dropDuplicates(["doc_id", "row_key"]).checkpoint(), ["doc_id", "row_key"]
    ids = broadcast_if_small(changed.select(on), on)
    keyed = docs.withColumn("row_key", row_key(F.col("doc_id"), F.col("text")))
    cut = keyed.drop("text", "n_chars").join(changed, on).withColumnRenamed("kept", "text")
    cut = cut.where(F.trim("text") != "").withColumn("n_chars", F.char_length("text").cast("long"))
    return keyed.join(ids, on, "left_anti").select(docs.columns).union(cut.select(docs.columns))


def drop_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold items of the benchmark."""
    return _without(docs, find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark items", drop_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``data_dir``, each written to the shared folder."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
