"""Words of whole Arrow text columns as numpy arrays, hashed without a loop over words.

Words are runs of bytes other than the six ASCII white space characters, as in
``[^\\x20\\x09-\\x0D]+``; A-Z can be folded to lower case first.  Every word gets a
64-bit hash, so later steps compare, sort and join fixed-size numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once: small enough to stay in a processor's cache and far below a task's memory.
SLICE_BYTES = 512 * 1024

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_KNOWN_POWERS: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of several texts: text ``t`` has the words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    codes: np.ndarray


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``limit`` bytes of text; one longer text stays whole."""
    sizes = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield batch.slice(at, end - at)
        at = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each begins; nulls are empty."""
    column = pa.array(column.cast(pa.large_binary()).fill_null(b""), pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all their bits."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for the first ``count`` exponents, kept for later slices."""
    known = _KNOWN_POWERS.get(base)
    if known is None or len(known) < count:
        out = np.full(max(count, 2 * SLICE_BYTES), base, dtype=np.uint64)
        out[0] = 1
        known = _KNOWN_POWERS[base] = np.cumprod(out, dtype=np.uint64)
    return known[:count]


def span_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, from running sums over the whole array."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_BASE, len(data)), dtype=np.uint64, out=sums[1:])
    back = _powers(pow(_BASE, -1, 2**64), len(data) + 1)
    return mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def gram_codes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each position on."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_BASE, len(data)), dtype=np.uint64, out=sums[1:])
    grams = sums[size:] - sums[:-size]
    grams *= _powers(pow(_BASE, -1, 2**64), len(grams))
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    return grams ^ (grams >> np.uint64(32))


def run_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` word hashes from each position on."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _powers(_BASE, len(codes)), dtype=np.uint64, out=sums[1:])
    runs = sums[size:] - sums[:-size]
    return mixed(runs * _powers(pow(_BASE, -1, 2**64), len(runs)))


def words_of(column: pa.Array, fold_case: bool = True) -> Words:
    """The words of every text of an Arrow string column."""
    data, offsets = text_bytes(column)
    if fold_case:
        data = _LOWER[data]
    gap = _SPACE[data]
    new_text = np.zeros(len(data) + 1, dtype=bool)
    new_text[offsets] = True
    start, end = ~gap, ~gap
    start[1:] &= gap[:-1] | new_text[1:-1]
    end[:-1] &= gap[1:] | new_text[1:-1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), span_codes(data, starts, ends))


def shingle_codes(words: Words, size: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words, and where each text's windows begin.

    With ``short``, a text with fewer words has one window: all its words.
    """
    count = np.diff(words.first)
    index = np.arange(len(words.codes))
    left = np.repeat(words.first[1:], count) - index
    keep = left >= size
    if short:
        keep |= index == np.repeat(words.first[:-1], count)
    at, left = index[keep], left[keep]
    codes = np.zeros(len(at), dtype=np.uint64)
    for step in range(size):
        more = left > step
        following = words.codes[np.minimum(at + step, max(len(words.codes) - 1, 0))]
        codes = np.where(more, mixed(codes * np.uint64(_BASE) + following), codes)
    return codes, np.searchsorted(at, words.first)


def hash_ranges(codes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal sorted hashes out to ``parts`` equal ranges: the parts hit, and where each begins and the last ends."""
    cuts = np.searchsorted(codes, np.array([i * 2**64 // parts for i in range(1, parts)], np.uint64))
    edges = np.r_[0, cuts, len(codes)]
    hit = np.flatnonzero(np.diff(edges))
    return hit, np.r_[edges[hit], len(codes)]


def packed(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The runs of an array between ``edges`` as one binary value each."""
    return pa.array([values[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())


def unpacked(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """All binary values of a column as one array of numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)
