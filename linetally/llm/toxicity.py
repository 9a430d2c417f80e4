"""Toxicity of documents by a subsequence-kernel support vector machine over words.

Two strings are alike when they share subsequences of three characters, gaps included,
so an insult is found with characters put in or changed.  The machine learns on words of
labelled sentences: those that toxic documents share and clean ones lack, against words
of clean ones.  Landmark words span the kernel (Nystroem); since every kernel value is a
sum over subsequences, the fitted machine folds into one weight per subsequence, and a
document's score is its most toxic word's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.words import text_slices, words_of
from linetally.operators.joins import broadcast_if_small

# The sample to fit on: labelled documents, and words taken from them for either side.
MAX_LABELLED = 50_000
TOXIC_WORDS, CLEAN_WORDS = 400, 20_000
LANDMARKS = 128
DECAY = 0.7
# Offsets of the second and third character of a subsequence: it spans six characters at most.
GAPS = [(a, b) for b in range(2, 6) for a in range(1, b)]

_KINDS = 32
_CLASS = np.full(256, 27, np.uint8)  # signs and digits
_CLASS[97:123] = np.arange(1, 27)
_CLASS[128:160], _CLASS[160:176], _CLASS[176:192], _CLASS[192:] = 28, 29, 30, 31
_CLASS[[9, 10, 11, 12, 13, 32]] = 0


def _classes(data: np.ndarray) -> np.ndarray:
    return np.r_[_CLASS[data], np.zeros(GAPS[-1][1], np.uint8)].astype(np.int32)


def _norms(lengths: np.ndarray) -> np.ndarray:
    """Length of a word's feature vector, from how many subsequences of each span it has."""
    squares = sum(DECAY ** (2 * b) * np.maximum(lengths - b, 0) for _, b in GAPS)
    return np.sqrt(np.maximum(squares, DECAY**4))


def features(words: list[str]) -> np.ndarray:
    """One row per word: its weighted subsequences."""
    out = np.zeros((len(words), _KINDS**3), np.float32)
    for row, word in zip(out, words, strict=True):
        data = _classes(np.frombuffer(word.encode(), np.uint8))
        size = len(data) - GAPS[-1][1]
        for a, b in GAPS:
            first, second, third = data[:size], data[a : a + size], data[b : b + size]
            np.add.at(row, ((first * _KINDS + second) * _KINDS + third)[third > 0], DECAY**b)
        row /= _norms(np.array([size]))[0]
    return out


def _separate(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 50) -> np.ndarray:
    """Support vector machine with squared hinge loss, by Newton steps; the last number is the bias."""
    x = np.c_[x, np.ones(len(x))]
    at, active = np.zeros(x.shape[1]), None
    for _ in range(steps):
        near = y * (x @ at) < 1
        if active is not None and (near == active).all():
            break
        active, close = near, x[near] * weight[near, None]
        at = np.linalg.solve(close.T @ x[near] + 1e-3 * np.eye(x.shape[1]), close.T @ y[near])
    return at


def _calibrate(raw: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from a document's raw score to its toxicity."""
    if toxic.all() or not toxic.any():
        return 1.0, 0.0
    x, at = np.c_[raw, np.ones(len(raw))], np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        bend = x * (chance * (1 - chance))[:, None]
        at += np.linalg.solve(bend.T @ x + 1e-2 * np.eye(2), x.T @ (toxic - chance) - 1e-2 * at)
    return float(at[0]), float(at[1])


def fit(toxic: list[str], clean: list[str], counts: list[int]) -> tuple[np.ndarray, float]:
    """Weight of every subsequence, and the bias, from words of both sides; toxic ones weigh by their counts."""
    if not toxic or not clean:
        return np.zeros(_KINDS**3), -1.0
    pick = [*toxic[: LANDMARKS * 3 // 4], *clean[: LANDMARKS // 4]]
    landmarks = features(pick)
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    keep = values > 1e-4 * values.max()
    spread = vectors[:, keep] / np.sqrt(values[keep])
    parts = toxic + clean
    x = np.concatenate([features(parts[i : i + 500]) @ landmarks.T for i in range(0, len(parts), 500)]) @ spread
    y = np.r_[np.ones(len(toxic)), -np.ones(len(clean))]
    weight = np.r_[np.array(counts) * len(clean) / sum(counts) / 4, np.ones(len(clean))]
    solved = _separate(x, y, weight)
    return landmarks.T @ (spread @ solved[:-1]), float(solved[-1])


def _labelled_words(docs: DataFrame, sample: DataFrame) -> tuple[list[str], list[str], list[int]]:
    """Words that mark toxic documents, strongest first, words of clean documents, and counts of the first."""
    totals = dict(sample.groupBy("toxic").count().collect())
    words = F.array_distinct(F.split(F.lower("text"), "[\\x20\\x09-\\x0D]+"))
    told = docs.where("text is not null").join(sample, "doc_id").select("toxic", F.explode(words).alias("word")).where("word <> ''")
    told = told.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all")).checkpoint()
    rate = (F.col("bad") / F.lit(totals.get(1, 0) + 1.0)) / ((F.col("all") - F.col("bad") + 0.5) / (totals.get(0, 0) + 1.0))
    # A few documents may share a word by chance or by copying; more of them need more.
    strong = told.where(F.col("bad") >= 1 + totals.get(1, 0) ** 0.5 / 2).withColumn("rate", rate).where("rate > 10")
    strong = strong.orderBy(F.desc(F.col("bad") * F.log("rate")), "word").limit(TOXIC_WORDS)
    clean = told.where("bad = 0").orderBy(F.xxhash64("word")).limit(CLEAN_WORDS // 2)
    usual = told.where("bad < all * 0.5").orderBy(F.desc("all"), "word").limit(CLEAN_WORDS // 2)
    strong = strong.collect()
    return [r["word"] for r in strong], [r["word"] for r in clean.union(usual).collect()], [r["bad"] for r in strong]


def _raw_scores(docs: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """The machine's value for each text's most toxic word; null without words."""
    shared = docs.sparkSession.sparkContext.broadcast((weights.astype(np.float32), bias))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, start = shared.value
        for piece in (piece for batch in batches for piece in text_slices(batch, "text")):
            words = words_of(piece["text"])
            raw, told = np.full(len(piece), np.nan), [None] * len(piece)
            if len(words.starts):
                data, size = _classes(words.data), len(words.data)
                inside = np.repeat(words.ends, words.ends - words.starts)
                letters = np.flatnonzero(data[:size])
                points = np.zeros(size, np.float32)
                for a, b in GAPS:
                    at = letters[letters + b < inside]
                    codes = (data[at] * _KINDS + data[at + a]) * _KINDS + data[at + b]
                    points[at] += table[codes] * np.float32(DECAY**b)
                score = np.add.reduceat(points, words.starts) / _norms(words.ends - words.starts) + start
                doc = np.repeat(np.arange(len(piece)), np.diff(words.first))
                top = np.maximum.reduceat(score, words.first[:-1][np.diff(words.first) > 0])
                raw[np.diff(words.first) > 0] = top
                for i in np.flatnonzero(score >= raw[doc])[::-1]:
                    told[doc[i]] = words.data[words.starts[i] : words.ends[i]].tobytes().decode("utf-8", "replace")
            columns = [pa.array(raw, pa.float64(), mask=np.isnan(raw)), pa.array(told, pa.string())]
            names = ["doc_id", "held_out", "raw", "word"]
            yield pa.RecordBatch.from_arrays([piece["doc_id"], piece["held_out"], *columns], names)

    return docs.mapInArrow(run, "doc_id long, held_out boolean, raw double, word string")


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    held_out: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score every text from 0 to 1; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    Only labels of rows not ``held_out`` are learned from.  Returns one row per input row:
    ``doc_id``, ``held_out``, ``score``, ``predicted`` (score of 0.5 or more) and ``word``, the
    most toxic one.  Null, empty and blank texts score 0; without both kinds of labels all
    texts score low.  Other columns are ignored.
    """
    docs = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    learned = docs.where("not held_out")
    sample = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Only then drawn from: labels of other rows must not sway what is learned.
    sample = sample.join(learned.where("text is not null").select("doc_id"), "doc_id", "left_semi")
    sample = sample.orderBy(F.xxhash64("doc_id")).limit(MAX_LABELLED).checkpoint()
    sample = broadcast_if_small(sample, ["doc_id", "toxic"])
    weights, bias = fit(*_labelled_words(learned, sample))
    known = _raw_scores(learned.join(sample, "doc_id", "left_semi"), weights, bias).join(sample, "doc_id")
    known = known.where("raw is not null").select("raw", F.col("toxic").cast("double").alias("toxic")).toPandas()
    slope, shift = _calibrate(known["raw"].to_numpy(float), known["toxic"].to_numpy(float))
    score = F.coalesce(1 / (1 + F.exp(-(F.col("raw") * slope + shift))), F.lit(0.0))
    scored = _raw_scores(docs, weights, bias).withColumn("score", score)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "word")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole ``documents`` table; a fifth, by a checksum of the id, is not learned from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score_toxicity(docs, labels, F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
