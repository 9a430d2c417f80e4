"""Which hashes occur more than once in a whole corpus, as a bitmap of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame

from linetally.llm.words import hash_ranges

# Hashes that one counting task gathers, that a task combines before sending, and the largest bitmap.
TASK_CODES = 4_000_000
RUN_CODES = 4_000_000
MAX_BITMAP_BITS = 2**27


def squeezed(values: np.ndarray) -> bytes:
    """Numbers byte by byte of equal rank, so that leading zeros compress away."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unsqueezed(data: bytes, kind: type) -> np.ndarray:
    """Undo :func:`squeezed`."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


def runs(parts: Iterator[np.ndarray], length: int = RUN_CODES) -> Iterator[np.ndarray]:
    """Join arrays until a run is complete."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part)
        if size >= length:
            yield np.concatenate(held)
            held, size = [], 0
    if held:
        yield np.concatenate(held)


def shared_bitmap(
    docs: DataFrame, find: Callable[[pa.RecordBatch], Iterator[np.ndarray]], expected: int
) -> Broadcast:
    """A bitmap, by leading bits, of the hashes that ``find`` returns more than once over all rows.

    Its size has a fixed bound; where more hashes are shared than it can tell apart, it
    only lets more of them through.  ``expected`` is roughly how many hashes there are.
    """
    tasks = 1 << max(0, (expected // TASK_CODES).bit_length())
    bits = max(8 * tasks, min(MAX_BITMAP_BITS, 1 << (16 * max(expected, 1)).bit_length()))
    shift = np.uint64(64 - (bits.bit_length() - 1))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes in runs(x for batch in batches for x in find(batch)):
            codes = np.sort(codes)
            # More than two of a kind say no more than two.
            codes = codes[np.r_[True, True, codes[2:] != codes[:-2]][: len(codes)]]
            parts, edges = hash_ranges(codes, tasks)
            steps = (np.diff(codes[a:b], prepend=np.uint64(0)) for a, b in zip(edges[:-1], edges[1:], strict=True))
            sent = pa.array([squeezed(x) for x in steps], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), sent], ["part", "codes"])

    def mark(table: pa.Table) -> pa.Table:
        found = [np.cumsum(unsqueezed(x, np.uint64), dtype=np.uint64) for x in table["codes"].to_pylist()]
        codes = np.sort(np.concatenate(found))
        part = table["part"][0].as_py()
        bitmap = np.zeros(bits // tasks, bool)
        bitmap[(codes[1:][codes[1:] == codes[:-1]] >> shift).astype(np.int64) - part * (bits // tasks)] = True
        return pa.table({"part": pa.array([part], pa.int32()), "bits": [np.packbits(bitmap).tobytes()]})

    sent = docs.mapInArrow(send, "part int, codes binary").groupBy("part")
    bitmap = np.zeros((tasks, bits // tasks // 8), np.uint8)
    for part, marked in sent.applyInArrow(mark, "part int, bits binary").collect():
        bitmap[part] = np.frombuffer(marked, np.uint8)
    return docs.sparkSession.sparkContext.broadcast(bitmap.reshape(-1))


def is_shared(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether each hash may be one of the shared ones; never false for those that are."""
    at = codes >> np.uint64(64 - (8 * len(bitmap)).bit_length() + 1)
    return (bitmap[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1 > 0
