"""A word n-gram model of the corpus, applied to every document as a backoff automaton.

States are histories seen in training.  A seen continuation is an arc with its smoothed
log-probability; a failure arc drops the oldest word and costs the mass that smoothing
set aside.  One pass from left to right carries the state and adds up log10
probabilities.

The model grows with the corpus and is never held in one place.  Documents are dealt
out to blocks; each block asks for just the n-grams its texts can reach, counting tasks
add up what all blocks saw in training, and the totals go back as that block's part of
the automaton.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.shared_codes import squeezed, unsqueezed
from linetally.llm.words import hash_ranges, mixed, text_slices, words_of

ORDER = 2
# Pseudo-count of the shorter history's estimate within each longer one.
PRIOR = 1000.0
BLOCK_BYTES = 16 * 1024 * 1024
# N-grams that one counting task gathers.
TASK_GRAMS = 4_000_000

_START = np.uint64(0x5DEECE66D1234567)
_END = np.uint64(0x2545F4914F6CDD1D)


def _grams(docs: pa.Table, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the 1- to ``order``-grams that end at each token, and where each text begins.

    A text is a start mark, its words and an end mark.  0 stands for "too little history".
    """
    codes, sizes = [], []
    for batch in docs.combine_chunks().to_batches():
        for piece in text_slices(batch, "text"):
            words = words_of(piece["text"])
            count = np.diff(words.first)
            first = words.first + 2 * np.arange(len(count) + 1)
            tokens = np.empty(first[-1], np.uint64)
            tokens[first[:-1]], tokens[first[1:] - 1] = _START, _END
            tokens[np.arange(len(words.codes)) + 2 * np.repeat(np.arange(len(count)), count) + 1] = words.codes
            codes.append(tokens)
            sizes.append(count + 2)
    tokens = np.concatenate(codes)
    first = np.r_[0, np.cumsum(np.concatenate(sizes))]
    index = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    grams = [tokens]
    for size in range(2, order + 1):
        longer = np.zeros(len(tokens), np.uint64)
        longer[1:] = mixed(grams[-1][:-1] * np.uint64(0xD1342543DE82EF95) + tokens[1:])
        longer[index < size - 1] = 0
        grams.append(longer)
    return grams, first


def _ask(order: int, parts: int):
    def ask(key: tuple[pa.Scalar], docs: pa.Table) -> pa.Table:
        grams, first = _grams(docs, order)
        learn = np.repeat(~docs["held_out"].to_numpy(), np.diff(first))
        out = []
        for size, codes in enumerate(grams, 1):
            keys, at = np.unique(codes, return_inverse=True)
            counts = np.bincount(at[learn], minlength=len(keys)).astype(np.uint32)
            hit, edges = hash_ranges(keys, parts)
            runs = list(zip(edges[:-1], edges[1:], strict=True))
            steps = pa.array([squeezed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in runs], pa.binary())
            told = pa.array([squeezed(counts[a:b]) for a, b in runs], pa.binary())
            same = [pa.array([x] * len(hit), pa.int32()) for x in (key[0].as_py(), size)]
            out.append(
                pa.table(
                    [*same, pa.array(hit, pa.int32()), steps, told],
                    ["block", "size", "part", "keys", "counts"],
                )
            )
        return pa.concat_tables(out)

    return ask


def _total(asked: pa.Table) -> pa.Table:
    """Training counts of all n-grams of one range, in the order in which blocks asked for them."""
    wanted = [np.cumsum(unsqueezed(x, np.uint64), dtype=np.uint64) for x in asked["keys"].to_pylist()]
    keys, at = np.unique(np.concatenate(wanted), return_inverse=True)
    found = np.concatenate([unsqueezed(x, np.uint32) for x in asked["counts"].to_pylist()])
    counts = np.bincount(at, found, len(keys)).astype(np.int64)
    edges = np.r_[0, np.cumsum([len(x) for x in wanted])]
    answers = [squeezed(counts[at[a:b]]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    size = asked["size"][0].as_py()
    words = (keys != _START) & (size == 1)
    once = [None] * (len(answers) - 1)
    return pa.table(
        {
            "block": asked["block"],
            "size": asked["size"],
            "part": asked["part"],
            "counts": pa.array(answers, pa.binary()),
            "tokens": pa.array([int(counts[words].sum()), *once], pa.int64()),
            "distinct": pa.array([int((counts[words] > 0).sum()), *once], pa.int64()),
        }
    )


def _walk(seen: list[np.ndarray], arc: list[np.ndarray], fail: list[np.ndarray], first: np.ndarray) -> np.ndarray:
    """Log-probability of each text: all texts of a block take their next token together.

    ``seen[k]``: whether the (k+1)-gram ending at a token is an arc; ``arc[k]``: its weight;
    ``fail[k]``: the weight of giving up a history of k words before that token.  The
    failure arcs of each state are followed ahead, so the walk itself is one look-up a token.
    """
    order, tokens = len(arc), len(arc[0])
    weight, target = [arc[0]], [np.full(tokens, min(1, order - 1), np.int8)]
    for k in range(1, order):
        weight.append(np.where(seen[k], arc[k], fail[k] + weight[-1]))
        target.append(np.where(seen[k], np.int8(min(k + 1, order - 1)), target[-1]))
    weights, targets = np.concatenate(weight), np.concatenate(target)
    by_length = np.argsort(first[:-1] - first[1:], kind="stable")
    at, length = first[:-1][by_length], np.diff(first)[by_length]
    live = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left").tolist()
    total, state = np.zeros(len(at)), np.full(len(at), min(1, order - 1), np.int64)
    for count in live[1:]:
        at, state = at[:count] + 1, state[:count]
        here = state * tokens + at
        total[:count] += weights[here]
        state = targets[here].astype(np.int64)
    out = np.empty(len(total))
    out[by_length] = total
    return out


def _score(order: int, prior: float, tokens: int, distinct: int):
    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        grams, first = _grams(docs, order)
        counts = []
        for size, codes in enumerate(grams, 1):
            own = answers.filter(pc.equal(answers["size"], size)).sort_by("part")
            told = np.concatenate([unsqueezed(x, np.int64) for x in own["counts"].to_pylist()])
            counts.append(told[np.unique(codes, return_inverse=True)[1]])
            counts[-1] = np.where(codes == 0, 0, counts[-1])
        base = (counts[0] + 1.0) / (tokens + distinct + 1.0)
        estimate, arc, fail = base, [np.log10(base)], [np.zeros(len(base))]
        for k in range(1, order):
            history = np.r_[0, counts[k - 1][:-1]]
            estimate = (counts[k] + prior * estimate) / (history + prior)
            arc.append(np.log10(estimate))
            fail.append(np.log10(prior / (history + prior)))
        known, score = counts[0] > 0, np.log10(base)
        known[first[:-1]], score[first[:-1]] = False, 0.0
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "held_out": docs["held_out"],
                "n_tokens": np.diff(first) - 1,
                "n_known": np.add.reduceat(known.astype(np.int64), first[:-1]),
                "train_tokens": np.full(len(docs), tokens),
                "base_score": np.add.reduceat(score, first[:-1]),
                "score": _walk([c > 0 for c in counts], arc, fail, first),
            }
        )

    return score


def score_texts(
    docs: DataFrame,
    held_out: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    order: int = ORDER,
    prior: float = PRIOR,
) -> DataFrame:
    """Log10 probability of every text under an n-gram model of the rows not ``held_out``.

    Words are lower-cased (A-Z) and split at ASCII white space; an end mark counts as a
    token.  Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (add-one
    single words) and ``score``.  Null and empty texts are just their end mark; rows with
    a null ``held_out`` are training rows; repeated rows count as often as they occur.
    """
    docs = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, parts = 1 + size // BLOCK_BYTES, 1 + order * size // 6 // TASK_GRAMS
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    docs = docs.repartition(int(blocks), "block")
    asked = docs.groupBy("block").applyInArrow(
        _ask(order, int(parts)), "block int, size int, part int, keys binary, counts binary"
    )
    answers = asked.groupBy("size", "part").applyInArrow(
        _total, "block int, size int, part int, counts binary, tokens long, distinct long"
    )
    answers = answers.checkpoint()
    tokens, distinct = answers.agg(F.sum("tokens"), F.sum("distinct")).first()
    return docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(order, prior, tokens or 0, distinct or 0),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole ``documents`` table; a seventh of it, by a checksum of the id, is not learned from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
