"""Exact Jaccard join of documents as sets of word shingles.

A set's members, in hash order, are cut at fixed positions into more blocks than two
similar sets can differ in, so similar sets agree on a whole block.  Index lists are kept by
block position and size class, and sets that meet in no list are never compared.
Of those that lists connect, small bitmaps tell most dissimilar ones apart: each member flips
one bit, so two sets differ in at least as many members as their bitmaps do in bits.
What is left is compared by members, each set sent there once: the overlaps of a
set with all others follow from those of a very similar set already answered, by the lists
of the few members in which the two differ, and sets that have joined the largest class
need no answers of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.components import components
from linetally.llm.set_classes import bitmap, deal_out, likely_groups, similar_groups
from linetally.llm.shared_codes import is_shared, shared_bitmap
from linetally.llm.words import mixed, shingle_codes, text_slices, words_of
from linetally.operators.joins import broadcast_if_small

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 85


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray]]:
    """The sorted distinct shingles of each text, and a hash of each such set (0: empty)."""
    for piece in text_slices(batch, "text"):
        codes, first = shingle_codes(words_of(piece["text"]), size)
        sets = []
        for a, b in zip(first[:-1], first[1:], strict=True):
            members = np.sort(codes[a:b])
            sets.append(members[np.r_[True, members[1:] != members[:-1]]] if b > a else members)
        sizes = np.array([len(s) for s in sets])
        nodes = np.zeros(len(sets), np.uint64)
        if sizes.any():
            edges = (np.cumsum(sizes) - sizes)[sizes > 0]
            members = mixed(np.concatenate(sets) + np.repeat(sizes, sizes).astype(np.uint64))
            nodes[sizes > 0] = mixed(np.add.reduceat(members, edges, dtype=np.uint64))
        yield piece, sets, nodes.astype(np.int64)


def size_classes(largest: int, percent: int) -> np.ndarray:
    """First size of each class; similar sets are in the same class or in neighbouring ones."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(100 * edges[-1] // percent + 1)
    return np.array([*edges, 100 * edges[-1] // percent + 1])


def block_codes(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the blocks of each set, and the set that each belongs to.

    Any two different sets that are similar have a hash in common.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    if not sizes.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    members, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    spread, edges = mixed(members), size_classes(int(sizes.max()), percent)
    found, owners, sparse = [], [], np.zeros(len(sets), bool)
    for step in (0, 1):  # sets of the own class or the one below, then of the one above
        level = np.searchsorted(edges, sizes, "right") - 1 + step
        differ = 2 * (edges[level + 1] - 1) * (100 - percent) // (100 + percent)
        blocks = differ + 1 + differ // 4
        position = (members >> np.uint64(32)) * blocks[owner].astype(np.uint64) >> np.uint64(32)
        first = np.flatnonzero(np.r_[True, (position[1:] != position[:-1]) | (owner[1:] != owner[:-1])])
        place = position[first] * np.uint64(0x9E3779B97F4A7C15) + level[owner[first]].astype(np.uint64)
        found.append(mixed(np.add.reduceat(spread, first, dtype=np.uint64) + mixed(place)))
        owners.append(owner[first])
        # Sets that agree on nothing but empty blocks both have this many of them.
        sparse |= blocks - np.bincount(owner[first], minlength=len(sets)) >= blocks - differ
    # Those are found by their first members instead, of which similar sets share one.
    length = np.where(sparse, sizes - (percent * sizes + 99) // 100 + 1, 0)
    early = np.arange(len(members)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < length[owner]
    return np.concatenate([*found, members[early]]), np.concatenate([*owners, owner[early]])


def _describe(docs: DataFrame, size: int, percent: int, shared: Broadcast) -> DataFrame:
    """Each text's ``doc_id`` and ``text_key`` with its set's ``n_shingles``, ``node`` and ``bitmap``.

    ``codes`` names the lists with the set that may have others; it is null for a set that came just before.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, sets, nodes in _sets(batch, size):
                chosen = np.sort(np.unique(nodes, return_index=True)[1])
                codes, owner = block_codes([sets[i] for i in chosen], percent)
                keep = is_shared(shared.value, codes)
                codes, owner = codes[keep].astype(np.int64), chosen[owner[keep]]
                order = np.argsort(owner, kind="stable")
                edges = np.searchsorted(owner[order], np.arange(len(sets) + 1)).astype(np.int32)
                repeated = np.ones(len(sets), bool)
                repeated[chosen] = False
                lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(codes[order]), mask=pa.array(repeated))
                sizes = pa.array([len(s) for s in sets], pa.int64())
                node = pa.array(nodes, pa.int64(), mask=nodes == 0)
                bitmaps = pa.array(map(bitmap, sets), pa.binary())
                columns = [piece["doc_id"], sizes, node, piece["text_key"], bitmaps, lists]
                names = ["doc_id", "n_shingles", "node", "text_key", "bitmap", "codes"]
                yield pa.RecordBatch.from_arrays(columns, names)

    kinds = "doc_id long, n_shingles long, node long, text_key long, bitmap binary, codes array<long>"
    return docs.mapInArrow(run, kinds)


def _index(described: DataFrame) -> DataFrame:
    """One row per set in a list that may have others: ``code`` of the list, and ``node``."""
    # Copies of a set are in the same lists, so one of them stands for all before lists become rows.
    sets = described.where("node is not null and codes is not null").groupBy("node").agg(F.first("codes").alias("codes"))
    return sets.select(F.explode("codes").alias("code"), "node")


def _connected(index: DataFrame) -> DataFrame:
    """Groups of sets that lists connect: ``node``, ``component``."""
    leaders = index.groupBy("code").agg(F.min("node").alias("b"), F.max("node").alias("high")).where("b < high")
    met = index.join(leaders, "code").where("node <> b").select(F.col("node").alias("a"), "b").distinct()
    return components(met.checkpoint())


def _members(docs: DataFrame, dealt: DataFrame, size: int) -> DataFrame:
    """The ``members`` of the sets that are dealt out, each from one text."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, sets, nodes in _sets(batch, size):
                members = pa.array([s.tobytes() for s in sets], pa.binary())
                columns = [piece["part"], piece["cell"], pa.array(nodes), members]
                yield pa.RecordBatch.from_arrays(columns, ["part", "cell", "node", "members"])

    dealt = broadcast_if_small(dealt.select("text_key", "cell", "part"), ["text_key", "cell", "part"])
    texts = docs.select("text_key", "text").join(dealt, "text_key").select("part", "cell", "text")
    return texts.mapInArrow(pack, "part long, cell long, node long, members binary")


def link_similar(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    size: int = SHINGLE_WORDS,
    percent: int = SIMILAR_PERCENT,
) -> DataFrame:
    """Class of every document under "shares ``percent`` % of all shingles with".

    A document's set holds its distinct shingles of ``size`` lower-cased words, or all
    its words as one when there are fewer.  Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest id that links reach).  Null, empty and
    blank texts have no shingles and stay alone; repeated rows share a class; null ids
    are kept but never name a class that has another id.  Other columns are ignored.
    ``percent`` is 50 or more, so that bitmaps of similar sets are at most one size apart.
    """
    if percent < 50:
        raise ValueError(f"percent must be 50 or more, not {percent}")
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    # Names one row, so that each set is later read from one text only.
    docs = docs.withColumn("text_key", F.xxhash64("doc_id", "text"))
    # A word and the space after it take two bytes or more, so there are no more hashes than this.
    length = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    expected = length // 2 * (100 - percent) // 35

    def all_codes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (block_codes(sets, percent)[0] for _, sets, _ in _sets(batch, size))

    described = _describe(docs, size, percent, shared_bitmap(docs, all_codes, expected)).checkpoint()
    index, described = _index(described), described.drop("codes")
    sets = described.join(_connected(index), "node").groupBy("component", "node")
    sets = sets.agg(F.min("text_key").alias("text_key"), F.max("n_shingles").alias("n"), F.max("bitmap").alias("bitmap"))
    sets = sets.checkpoint()
    likely = likely_groups(sets.drop("text_key"), percent)
    dealt = deal_out(sets.select("node", "text_key", "n").join(likely, "node"), F.col("n")).checkpoint()
    labels = similar_groups(_members(docs, dealt, size), percent)
    classed = described.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    heads = classed.where("node is not null").groupBy("component").agg(F.min("doc_id").alias("head"))
    return classed.join(heads, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("head", "doc_id").alias("component_id")
    )


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy classes of the whole ``documents`` table."""
    return link_similar(spark.read.parquet(f"{data_dir}/documents.parquet"))
