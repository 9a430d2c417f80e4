"""Tokenize documents and pack them into as few fixed-length sequences as possible.

Documents are packed in groups by best-fit decreasing.  Dual feasible functions bound
from below how many sequences a group needs; a group that meets its bound is done.  From
the others, documents in sequences with gaps are dealt out anew and packed again.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.words import span_codes, text_bytes, text_slices

SEQUENCE_TOKENS = 2048
END_ID = 0
# The vocabulary as ranks: the same ids as byte_bpe_50k.json, found in under half the time.
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces packed together, and how often groups with gaps exchange documents.
GROUP_PIECES = 100_000
MAX_EXCHANGES = 4
# Encoding takes many times a text's size, and a Python worker keeps that memory for later tasks.
SLICE_BYTES = 1024 * 1024
# Distinct chunks remembered by a task; beyond that it starts anew.
KNOWN_CHUNKS = 200_000

_PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long"
_PLACED = _PIECES + ", sequence_id long, offset int, final boolean"


class ChunkTokens:
    """Token ids of text chunks, repeated chunks encoded once while they are remembered.

    The split pattern never joins text across a single space between two other characters,
    nor a letter with the sign after it, so a text's ids are those of its chunks.
    """

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokenizer = tiktoken.Encoding("chunks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.forget()

    def forget(self) -> None:
        self.codes, self.where = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.lengths, self.begins, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    @staticmethod
    def cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where chunks begin: at texts, at spaces surely between two other characters, at signs after letters."""
        space = (data == 32) | ((data >= 9) & (data <= 13)) | ((data >= 28) & (data <= 31))
        two_bytes = (data >= 0xC3) & (data <= 0xDF)
        plain = ~space & (data < 0x80)
        cut = np.zeros(len(data) + 1, bool)
        before = plain[1:-2] | two_bytes[:-3]
        cut[2:-2] = (data[2:-1] == 32) & before & (plain | two_bytes)[3:]
        letter = ((data | 32) >= 97) & ((data | 32) <= 122)
        sign = (data > 32) & (data < 48) & (data != 39)
        cut[1:-1] |= letter[:-1] & sign[1:]
        cut[offsets] = True
        return np.flatnonzero(cut)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and where each text's ids begin."""
        data, offsets = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if len(self.codes) > KNOWN_CHUNKS:
            self.forget()
        edges = self.cuts(data, offsets) if len(data) > 3 else np.unique(offsets)
        starts, ends = edges[:-1], edges[1:]
        codes, first, at = np.unique(span_codes(data, starts, ends), return_index=True, return_inverse=True)
        new = ~np.isin(codes, self.codes, assume_unique=True)
        raw = data.tobytes()
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[first[new]], ends[first[new]], strict=True)]
        if texts:
            found = [self.tokenizer.encode_ordinary(x) for x in texts]
            lengths = np.array([len(x) for x in found])
            self.begins = np.r_[self.begins, len(self.ids) + np.cumsum(lengths) - lengths]
            self.lengths = np.r_[self.lengths, lengths]
            self.ids = np.r_[self.ids, np.fromiter(chain.from_iterable(found), np.uint32)]
            known, where = np.r_[self.codes, codes[new]], np.r_[self.where, np.arange(len(self.where), len(self.lengths))]
            order = np.argsort(known, kind="stable")
            self.codes, self.where = known[order], where[order]
        entry = self.where[np.searchsorted(self.codes, codes)][at]
        lengths = self.lengths[entry]
        ends_at = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.begins[entry] - ends_at + lengths, lengths) + np.arange(ends_at[-1])]
        return ids, np.r_[0, ends_at][np.searchsorted(starts, offsets)]


def cut_pieces(docs: DataFrame, tokenizer_dir: str | None, capacity: int) -> DataFrame:
    """Tokenize ``doc_id``, ``text`` and cut documents longer than ``capacity``; the first piece takes the rest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = ChunkTokens(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                ids, first = tokens.encode(part["text"])
                rows = []
                for doc_id, a, b in zip(part["doc_id"].to_pylist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
                    own = np.append(ids[a:b], np.uint32(END_ID)).astype("<u4")
                    edges = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                    for i, (x, y) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                        rows.append((doc_id, i, x, y - x, zlib.crc32(own[x:y].tobytes())))
                columns = zip(*rows, strict=True)
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.mapInArrow(run, _PIECES)


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences needed, from a family of dual feasible functions.

    For each size s up to half the capacity: lengths above capacity - s count as a whole
    sequence, those below s as nothing, others as their share.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)
    above = np.r_[np.cumsum(count[::-1])[::-1], 0]
    total = np.r_[0, np.cumsum(count * np.arange(capacity + 1))]
    small = np.arange(0, capacity // 2 + 1)
    share = above[capacity - small + 1] * capacity + total[capacity - small + 1] - total[small]
    return int(-(-share.max() // capacity))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place lengths, given in falling order, where least room is left: bin, offset, and each bin's gap."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    filled, bins, offsets, gaps = 0, [], [], []
    for length in lengths.tolist():
        fitting = filled >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            at = room[left].pop()
            if not room[left]:
                filled ^= 1 << left
        else:
            left, at = capacity, len(gaps)
            gaps.append(capacity)
        bins.append(at)
        offsets.append(capacity - left)
        left -= length
        gaps[at] = left
        if left:
            room[left].append(at)
            filled |= 1 << left
    return np.array(bins, np.int64), np.array(offsets, np.int32), np.array(gaps, np.int64)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it, gapless from 0."""

    def pack(exchange: int, groups: int):
        def run(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
            table = table.drop_columns(["part"]).sort_by(
                [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
            )
            lengths = table["length"].to_numpy()
            bins, offsets, gaps = best_fit(lengths, capacity)
            certified = len(gaps) == least_sequences(lengths, capacity)
            final = np.full(len(bins), True) if certified or groups == 1 else gaps[bins] == 0
            base = (exchange << 58) + (key[0].as_py() << 32)
            return pa.table([*table.columns, pa.array(base + bins), pa.array(offsets), pa.array(final)], [*table.column_names, "sequence_id", "offset", "final"])

        return run

    left, done = pieces, None
    for exchange in range(MAX_EXCHANGES + 1):
        groups = 1 + left.count() // group_pieces
        part = F.pmod(F.xxhash64("doc_id", "piece", F.lit(exchange)), F.lit(groups)).cast("int")
        placed = left.withColumn("part", part).groupBy("part").applyInArrow(pack(exchange, groups), _PLACED).checkpoint()
        open_pieces = placed.where("not final")
        last = exchange == MAX_EXCHANGES or groups == 1 or open_pieces.isEmpty()
        kept = (placed if last else placed.where("final")).drop("final")
        done = kept if done is None else done.unionByName(kept)
        if last:
            return done
        left = open_pieces.drop("sequence_id", "offset", "final")
    return done


def pack_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer_dir: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    ``tokenizer_dir`` holds the tokenizer file; by default each process takes it from
    TOKENIZER_DIR.  Returns a row for each piece of a document: ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.  Null and empty texts
    are one piece with only the end token; repeated rows are packed as often as they occur.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return pack_pieces(cut_pieces(docs, tokenizer_dir, capacity).checkpoint(), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table."""
    placed = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return placed.withColumn("length", F.col("length").cast("long")).withColumn("offset", F.col("offset").cast("long"))
