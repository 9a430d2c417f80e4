"""Find passages that stand word for word in several documents, wherever they begin and end.

A passage holds windows of a fixed number of words.  Each window is anchored at its
smallest hashed run of half as many words, so equal windows have equal anchors at equal
distances.  Only windows whose anchor occurs elsewhere are exchanged, and only hashes and
places, no texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.llm.shared_codes import is_shared, shared_bitmap, squeezed, unsqueezed
from linetally.llm.words import mixed, run_codes, text_bytes, text_slices, words_of
from linetally.operators.joins import broadcast_if_small

# Windows that a task gathers before it deals them out, and windows in a part, on average.
RUN_WINDOWS = 1_000_000
PART_WINDOWS = 2_000_000
# Neighbouring windows of an anchor that stay together; more would gather a common passage in one part.
TOGETHER = 4

_PLACE = {"doc_id": np.int64, "text_key": np.int64, "word": np.int64, "line": np.int64}
_STRETCH = ("doc_id", "text_key", "word", "line", "windows", "kept_doc_id", "kept_key", "kept_word")


class Windows(NamedTuple):
    """All windows of some texts: row, first word and its line in the text, hash, anchor's hash and distance."""

    row: np.ndarray
    word: np.ndarray
    line: np.ndarray
    codes: np.ndarray
    anchors: np.ndarray
    distance: np.ndarray


def _windows(column: pa.Array, size: int) -> Windows:
    words = words_of(column)
    if len(words.codes) < size:
        none = np.zeros(0, np.int64)
        return Windows(none, none, none, none.view(np.uint64), none.view(np.uint64), none)
    half = size // 2
    grams = run_codes(words.codes, half)
    mask = np.uint64((1 << len(grams).bit_length()) - 1)
    low, width, reach = (grams & ~mask) | np.arange(len(grams), dtype=np.uint64), 1, size - half + 1
    while 2 * width <= reach:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    if reach > width:
        low = np.minimum(low[: width - reach], low[reach - width :])
    row = np.repeat(np.arange(len(column)), np.diff(words.first))
    at = np.flatnonzero(row[: len(low)] == row[size - 1 :])
    anchor, row = (low[at] & mask).astype(np.int64), row[at]
    newlines = np.r_[0, np.cumsum(words.data == 10)]
    line = newlines[words.starts[at]] - newlines[text_bytes(column)[1][row]]
    # Smallest hashes are small: mix them again, to deal them out evenly.
    return Windows(row, at - words.first[row], line, run_codes(words.codes, size)[at], mixed(grams[anchor]), anchor - at)


def _anchors(size: int):
    def find(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for piece in text_slices(batch, "text"):
            found = _windows(piece["text"], size)
            place = found.word + found.distance
            yield found.anchors[np.r_[True, (np.diff(place) != 0) | (np.diff(found.row) != 0)][: len(place)]]

    return find


def _send(shared: Broadcast, parts: int, size: int):
    """Deal windows with shared anchors out, equal ones to the same part."""

    def deal(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        part, codes, *places = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(part, kind="stable")
        hit, begin = np.unique(part[order], return_index=True)
        blocks = [np.split(x[order], begin[1:]) for x in (codes, *places)]
        # Neighbours stand in a row: their places differ by little.
        columns = [[squeezed(x) for x in blocks[0]], *([squeezed(np.diff(x, prepend=0)) for x in y] for y in blocks[1:])]
        return pa.RecordBatch.from_arrays([pa.array(hit), *(pa.array(x, pa.binary()) for x in columns)], ["part", "codes", *_PLACE])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for piece in (piece for batch in batches for piece in text_slices(batch, "text")):
            found = _windows(piece["text"], size)
            found = Windows(*(x[is_shared(shared.value, found.anchors)] for x in found))
            part = mixed(found.anchors + (found.distance // TOGETHER).astype(np.uint64)) % np.uint64(parts)
            ids, keys = (piece[x].to_numpy()[found.row] for x in ("doc_id", "text_key"))
            held.append((part.astype(np.int64), found.codes, ids, keys, found.word, found.line))
            count += len(part)
            if count >= RUN_WINDOWS:
                yield deal(held)
                held, count = [], 0
        if count:
            yield deal(held)

    return run


def _meet(size: int):
    """Find stretches of windows that several documents have, with the place where each stands first."""

    def run(table: pa.Table) -> pa.Table:
        codes = np.concatenate([unsqueezed(x, np.uint64) for x in table["codes"].to_pylist()])
        ids, keys, word, line = (
            np.concatenate([np.cumsum(unsqueezed(x, kind)) for x in table[name].to_pylist()]) for name, kind in _PLACE.items()
        )
        order = np.lexsort((word, keys, ids, codes))
        begin = np.flatnonzero(np.r_[True, np.diff(codes[order]) != 0])
        end = np.r_[begin[1:], len(order)]
        several = ids[order[begin]] != ids[order[end - 1]]
        first = np.full(len(order), -1)
        first[order] = np.repeat(np.where(several, order[begin], -1), end - begin)
        # Of equal windows that overlap, as where words go on repeating, one is enough.
        same = [np.diff(x[order]) == 0 for x in (codes, ids, keys)]
        first[order[1:][np.all(same, axis=0) & (np.diff(word[order]) < size)]] = -1
        at = np.flatnonzero(first >= 0)
        at = at[np.lexsort((word[at], keys[at], ids[at]))]
        head = first[at]
        steps = [np.diff(x) for x in (ids[at], keys[at], ids[head], keys[head])]
        goes_on = (np.diff(word[at]) == 1) & (np.diff(word[head]) == 1) & ~np.any(steps, axis=0)
        begin = np.flatnonzero(np.r_[True, ~goes_on][: len(at)])
        count = np.diff(np.r_[begin, len(at)])
        at, head = at[begin], head[begin]
        columns = [ids[at], keys[at], word[at], line[at], count, ids[head], keys[head], word[head]]
        return pa.table(dict(zip(_STRETCH, columns, strict=True)))

    return run


def _joined(stretches: DataFrame) -> DataFrame:
    """Join stretches that go on in each other, here and where they stand first."""
    text = Window.partitionBy("doc_id", "text_key").orderBy("word")
    end = F.lag(F.struct(F.col("word") + F.col("windows"), "kept_doc_id", "kept_key", F.col("kept_word") + F.col("windows"))).over(text)
    begins = F.coalesce(end != F.struct("word", "kept_doc_id", "kept_key", "kept_word"), F.lit(True))
    numbered = stretches.withColumn("begins", begins.cast("int")).withColumn("stretch", F.sum("begins").over(text))
    place = F.min(F.struct("word", "line", "kept_doc_id", "kept_key", "kept_word")).alias("place")
    joined = numbered.groupBy("doc_id", "text_key", "stretch").agg(place, F.sum("windows").alias("windows"))
    return joined.select("doc_id", "text_key", "place.*", "windows")


def find_passages(docs: DataFrame, size: int) -> DataFrame:
    """Passages of ``size`` words or more that stand word for word in several documents.

    ``docs`` has ``doc_id``, ``text`` and ``text_key``, which names a row.  Returns ``doc_id``,
    ``line`` (where it begins, from 0), ``first_word`` (its number in the text), ``n_words``,
    ``cluster``, ``kept_doc_id`` and ``removed``.  A passage stays in the first document that has
    it; every removed one stands as a whole in the one that its cluster keeps.
    """
    length = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shared = shared_bitmap(docs.select("text"), _anchors(size), length // (2 * size))
    parts = 1 + length // 28 // PART_WINDOWS
    sent = docs.select("doc_id", "text_key", "text").mapInArrow(
        _send(shared, parts, size), "part long, codes binary, " + ", ".join(f"{x} binary" for x in _PLACE)
    )
    met = sent.groupBy("part").applyInArrow(_meet(size), ", ".join(f"{x} long" for x in _STRETCH))
    found = _joined(met).checkpoint()
    own = (F.col("doc_id") == F.col("kept_doc_id")) & (F.col("text_key") == F.col("kept_key")) & (F.col("word") == F.col("kept_word"))
    # A stretch lies within one of those that stay in the document where it stands first.
    kept = found.where(own).groupBy("kept_doc_id", "kept_key").agg(F.collect_list("word").alias("begins"))
    kept = broadcast_if_small(kept, ["kept_doc_id", "kept_key", "begins"])
    begin = F.array_max(F.filter("begins", lambda x: x <= F.col("kept_word")))
    return found.join(kept, ["kept_doc_id", "kept_key"]).select(
        "doc_id",
        "line",
        F.col("word").alias("first_word"),
        (F.col("windows") + size - 1).alias("n_words"),
        F.xxhash64("kept_doc_id", "kept_key", begin).alias("cluster"),
        "kept_doc_id",
        (~own).alias("removed"),
    )
