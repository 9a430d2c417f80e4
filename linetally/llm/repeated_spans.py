"""Remove every passage that already stands in an earlier document, byte for byte.

A suffix array over all documents would place equal passages side by side.  It is built
here in parts that hold everything a passage needs: each stretch of ``MATCH_BYTES`` bytes
is anchored at its smallest hashed gram, so equal stretches carry equal anchors at equal
distances.  A part aligns the texts around its anchors and builds their suffix order
column by column from the right: every round puts one symbol in front of each text, sorts
by it (the column of the Burrows-Wheeler transform), and carries the common prefix lengths
along.  Neighbours that agree in ``MATCH_BYTES`` symbols are copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.shared_codes import is_shared, shared_bitmap, squeezed, unsqueezed
from linetally.llm.words import gram_codes, hash_ranges, mixed, packed, span_codes, text_bytes, text_slices, unpacked
from linetally.operators.joins import broadcast_if_small

MATCH_BYTES = 50
GRAM_BYTES = 24
# Text searched at once, and bytes of text per part: on average a few per cent reach a part.
SLICE_BYTES = 1024 * 1024
PART_BYTES = 12 * 1024 * 1024

_REACH = MATCH_BYTES - GRAM_BYTES
_WIDTH = 2 * _REACH + GRAM_BYTES
_GAP = 0xFF  # never a byte of UTF-8


def _stretches(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Runs of stretches with one anchor: text bytes, text starts, first and last stretch, anchor, its hash."""
    data, offsets = text_bytes(column)
    none = np.zeros(0, np.int64)
    if len(data) < MATCH_BYTES:
        return data, offsets, none, none, none, np.zeros(0, np.uint64)
    at = np.arange(len(data) - GRAM_BYTES + 1)
    codes = gram_codes(data, GRAM_BYTES)
    mask = np.uint64((1 << len(data).bit_length()) - 1)
    low = (codes & ~mask) | at.astype(np.uint64)
    width = 1
    while 2 * width <= _REACH + 1:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    rest = _REACH + 1 - width
    anchor = ((np.minimum(low[: len(low) - rest], low[rest:]) if rest else low) & mask).astype(np.int64)
    crossing = np.zeros(len(data) + 1, np.int32)
    np.add.at(crossing, np.maximum(offsets[1:] - MATCH_BYTES + 1, offsets[:-1]), 1)
    np.add.at(crossing, offsets[1:], -1)
    whole = np.cumsum(crossing)[: len(anchor)] == 0
    begins = whole & np.r_[True, (anchor[1:] != anchor[:-1]) | ~whole[:-1]]
    ends = whole & np.r_[(anchor[1:] != anchor[:-1]) | ~whole[1:], True]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    # Smallest hashes are small: mix them again, to deal them out evenly.
    return data, offsets, first, last, anchor[first], mixed(codes[anchor[first]])


def _anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for piece in text_slices(batch, "text", SLICE_BYTES):
        yield _stretches(piece["text"])[-1]


def _dealt_spans(spans: np.ndarray, parts: int) -> pa.RecordBatch:
    """Spans, as rows of a text's key, begin and end, dealt out by key: one packed row for each part."""
    spans = spans[np.argsort(spans[:, 0].view(np.uint64), kind="stable")]
    hit, edges = hash_ranges(np.ascontiguousarray(spans[:, 0]).view(np.uint64), parts)
    blocks = [squeezed(spans[a:b].reshape(-1)) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(hit, pa.int32()), pa.array(blocks, pa.binary())], ["part", "spans"])


def _opened_spans(blocks: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *(unsqueezed(x, np.int64) for x in blocks.to_pylist())]).reshape(-1, 3)


def _gather_spans(table: pa.Table) -> pa.Table:
    """One row per text with all its spans as pairs of numbers."""
    spans = _opened_spans(table["spans"])
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    keys = spans[:, 0]
    edges = np.r_[np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]), len(keys)]
    return pa.table({"key": pa.array(keys[edges[:-1]]), "spans": packed(np.ascontiguousarray(spans[:, 1:]), edges)})


def _send(shared: Broadcast, parts: int):
    """Cut out the texts around shared anchors; of equal ones in a slice only the earliest document's goes on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (piece for batch in batches for piece in text_slices(batch, "text", SLICE_BYTES)):
            data, offsets, first, last, anchor, codes = _stretches(piece["text"])
            keep = is_shared(shared.value, codes)
            first, last, anchor, codes = first[keep], last[keep], anchor[keep], codes[keep]
            doc = np.searchsorted(offsets, first, "right") - 1
            ids, keys = piece["doc_id"].to_numpy()[doc], piece["key"].to_numpy()[doc]
            same = span_codes(data, first, last + MATCH_BYTES) + (anchor - first).astype(np.uint64)
            order = np.lexsort((ids, same))
            group = np.cumsum(np.r_[True, same[order][1:] != same[order][:-1]][: len(order)]) - 1
            earliest = np.empty(len(order), np.int64)
            earliest[order] = ids[order][np.searchsorted(group, group)]
            sent, base = np.flatnonzero(ids == earliest), offsets[doc]
            later = ids > earliest
            names = ["part", "spans", "ids", "keys", "places", "texts"]
            if later.any():
                local = np.stack((keys[later], (first - base)[later], (last - base)[later] + MATCH_BYTES), 1)
                anywhere, none = pa.array([int(local[0, 0]) % parts], pa.int32()), pa.nulls(1, pa.binary())
                spans = pa.array([squeezed(local.astype(np.int64).reshape(-1))], pa.binary())
                yield pa.RecordBatch.from_arrays([anywhere, spans, none, none, none, none], names)
            sent = sent[np.argsort(codes[sent])]
            hit, edges = hash_ranges(codes[sent], parts)
            column = anchor[sent][:, None] - _REACH + np.arange(_WIDTH)
            inside = (column >= first[sent][:, None]) & (column < last[sent][:, None] + MATCH_BYTES)
            texts = np.where(inside, data[np.clip(column, 0, max(len(data) - 1, 0), out=column)], np.uint8(_GAP)) if len(sent) else column.astype(np.uint8)
            numbers = [packed(x, edges) for x in (ids[sent], keys[sent], (anchor - base)[sent])]
            blocks = [squeezed(texts[a:b].reshape(-1)) for a, b in zip(edges[:-1], edges[1:], strict=True)]
            columns = [*numbers, pa.array(blocks, pa.binary())]
            del column, inside, texts, blocks  # the largest arrays, else kept beside the next slice's
            yield pa.RecordBatch.from_arrays([pa.array(hit, pa.int32()), pa.nulls(len(hit), pa.binary()), *columns], names)

    return run


def _copies(texts: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each column up to the anchor, which texts repeat an earlier document from there on.

    ``texts`` has a row for each column.  Rounds go from the last column to the first.
    """
    count = texts.shape[1]
    order, common = np.arange(count, dtype=np.int32), np.zeros(count + 1, np.uint8)
    copies = np.zeros((_REACH + 1, count), bool)
    for column in range(_WIDTH - 1, -1, -1):
        symbols = texts[column][order]
        step = np.argsort(symbols, kind="stable")
        symbols, order = symbols[step], order[step]
        # What neighbours have in common: this symbol and the least between their former places.
        equal = np.flatnonzero((symbols[1:] == symbols[:-1]) & (symbols[1:] != _GAP))
        longer = np.zeros(count + 1, np.uint8)
        if len(equal):
            between = np.empty(2 * len(equal), np.int64)
            between[::2], between[1::2] = step[equal] + 1, step[equal + 1] + 1
            longer[equal + 1] = np.minimum.reduceat(common, between)[::2] + 1
        common = longer
        if column <= _REACH:
            groups = np.flatnonzero(common[:count] < MATCH_BYTES)
            own = ids[order]
            earliest = np.repeat(np.minimum.reduceat(own, groups), np.diff(np.r_[groups, count]))
            copies[column][order[own > earliest]] = True
    return copies


def _sort_part(parts: int):
    """Find spans of copies among the texts of a part, and hand on those found before."""

    def run(table: pa.Table) -> pa.Table:
        known, table = _opened_spans(table["spans"].drop_null()), table.filter(pc.is_null(table["spans"]))
        if len(table):
            ids, keys, places = (unpacked(table[x], np.int64) for x in ("ids", "keys", "places"))
            texts = np.concatenate([unsqueezed(x, np.uint8) for x in table["texts"].to_pylist()])
            texts = np.ascontiguousarray(texts.reshape(-1, _WIDTH).T)
            copies = np.pad(_copies(texts, ids), ((1, 1), (0, 0))).T.astype(np.int8)
            change = np.diff(copies, axis=1)
            text, begin = np.nonzero(change == 1)
            end = np.nonzero(change == -1)[1]
            place = places[text] - _REACH
            known = np.concatenate((known, np.stack((keys[text], place + begin, place + end - 1 + MATCH_BYTES), 1)))
        return pa.Table.from_batches([_dealt_spans(known, parts)])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, runs, kept = [], [], []
        for text, spans in zip(batch["text"], batch["spans"], strict=True):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            span = np.frombuffer(spans.as_buffer(), np.int64).reshape(-1, 2)
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, span[:, 0], 1)
            np.add.at(depth, span[:, 1], -1)
            gone = np.cumsum(depth)[:-1] > 0
            removed.append(int(gone.sum()))
            runs.append(int((gone & ~np.r_[False, gone[:-1]]).sum()))
            kept.append(data[~gone].tobytes())
        columns = [pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "key"]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], *columns, batch["key"]], names)


def row_key(doc_id: Column, text: Column) -> Column:
    """Names a row by its id and text; repeated rows share it."""
    return F.xxhash64(doc_id.cast("long"), F.coalesce(text, F.lit("")))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove each byte covered by MATCH_BYTES bytes that also start in a document with a smaller id.

    Judged on the input texts; matches do not cross documents.  Returns one row per input
    row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed), ``kept`` (the
    remaining bytes; a cut may fall inside a character) and ``key`` (the row's ``row_key``).  Null texts count as empty; a null
    id counts as later than all others; rows with equal ids never remove from each other.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    docs = docs.select(F.col(id_column).cast("long").alias("own_id"), text.alias("text"))
    docs = docs.withColumn("doc_id", F.coalesce("own_id", F.lit(2**63 - 1))).withColumn("key", row_key(F.col("own_id"), F.col("text")))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shared = shared_bitmap(docs.select("text"), _anchors, 2 * size // (_REACH + 2))
    parts = 1 + size // PART_BYTES
    schema = "part int, spans binary, ids binary, keys binary, places binary, texts binary"
    sent = docs.select("doc_id", "key", "text").mapInArrow(_send(shared, parts), schema)
    spans = sent.groupBy("part").applyInArrow(_sort_part(parts), "part int, spans binary")
    spans = spans.groupBy("part").applyInArrow(_gather_spans, "key long, spans binary").checkpoint()
    named = docs.select(F.col("own_id").alias("doc_id"), "key", "text", F.octet_length("text").cast("long").alias("n_bytes"))
    touched = broadcast_if_small(spans.select("key"), ["key"])
    cut = named.join(touched, "key", "left_semi").join(spans, "key")
    cut = cut.select("doc_id", "key", "n_bytes", F.col("text").cast("binary").alias("text"), "spans")
    zero = F.lit(0).cast("long")
    whole = named.join(touched, "key", "left_anti").select(
        "doc_id", "n_bytes", zero.alias("n_removed"), zero.alias("n_spans"), F.col("text").cast("binary").alias("kept"), "key"
    )
    return whole.union(cut.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, key long"))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeats removal does to each of the whole ``documents``, with a digest of the rest."""
    found = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
