"""Compress vectors to short codes: one byte for each part of a vector, from a learned codebook.

All arithmetic is on whole numbers, so codes and errors don't depend on how rows are spread
over tasks or on the order in which a machine adds up.  Products are still found by the fast
routines for floating point: numbers are split into limbs so small that every sum of products
stays below 2**53, where a double is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.joins import broadcast_if_small

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Rows handled at once in a task.
SLICE_ROWS = 8192


def _limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """``numbers`` as doubles of at most ``bits`` bits each, lowest first; the last one has the sign."""
    limbs, left = [], numbers
    while len(left) and (left.max(initial=0) >= 1 << bits or left.min(initial=0) < -(1 << bits)):
        limbs.append((left & (1 << bits) - 1).astype(np.float64))
        left = left >> bits
    return [*limbs, left.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` for 64-bit integers, exact wherever the result fits in 64 bits."""
    bits = (53 - max(1, a.shape[1]).bit_length()) // 2
    out = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(_limbs(b, bits)):
            if (i + j) * bits < 64:
                out += (x @ y.T).astype(np.int64) << (i + j) * bits
    return out


def nearest(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the first of its nearest entries, and the squared distance to it."""
    lengths = (entries * entries).sum(1) - 2 * exact_products(vectors, entries)
    chosen = lengths.argmin(1)
    return chosen, lengths[np.arange(len(vectors)), chosen] + (vectors * vectors).sum(1)


def _whole(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as whole numbers of 1 / 256, cut into parts: rows, parts, components."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    # The largest size at which a part's squared distance to another still fits in 64 bits.
    limit = isqrt((2**63 - 1) // width) // 2
    return np.clip(values, -limit, limit).astype(np.int64).reshape(len(column), -1, width)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def usable_vectors(vectors: DataFrame, column: str, parts: int = PARTS) -> DataFrame:
    """Rows whose vector has only finite components and a length that ``parts`` divides."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & (F.size(column) % parts == 0) & finite)


def fit_codebooks(
    vectors: DataFrame, id_column: str, column: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray:
    """Codebooks for each part of ``usable_vectors``: parts, entries, components.

    They start as the vectors with the smallest ids, as many as there are ``entries``, and
    move to the mean of what is nearest to them ``rounds`` times.  Every vector counts; only
    sums for each entry leave the tasks.
    """
    first = vectors.where(F.col(id_column).isNotNull()).orderBy(id_column, column).limit(entries)
    rows = [row[0] for row in first.select(column).collect()]
    rows = [row for row in rows if len(row) == len(rows[0])]
    if not rows:
        return np.zeros((parts, 0, 1), np.int64)
    width = len(rows[0]) // parts
    books = _whole(pa.array(rows, pa.list_(pa.float64())), width).transpose(1, 0, 2)
    same_size = vectors.where(F.size(column) == parts * width).select(F.col(column).alias("vector"))
    for _ in range(rounds):
        books = _moved(same_size, books)
    return books


def _moved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place of each entry counts its vectors.
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in _slices(batches):
            values = _whole(batch["vector"], width)
            for part in range(parts):
                chosen, _ = nearest(values[:, part], books[part])
                np.add.at(sums[part], chosen, np.c_[values[:, part], np.ones(len(values), np.int64)])
        slots = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(sums.ravel()[slots])], ["slot", "value"])

    # Wider than 64 bits: sums over all rows may not fit.
    found = vectors.mapInArrow(run, "slot long, value long").groupBy("slot").agg(F.sum(F.col("value").cast("decimal(38,0)")))
    sums = np.zeros(parts * entries * (width + 1), object)
    for slot, value in found.collect():
        sums[slot] = int(value)
    sums = sums.reshape(parts, entries, width + 1)
    moved = books.copy()
    for part, entry in np.argwhere(sums[:, :, width] != 0):
        moved[part, entry] = sums[part, entry, :width] // sums[part, entry, width]
    return moved


def encode_vectors(vectors: DataFrame, column: str, books: np.ndarray) -> DataFrame:
    """``vectors`` without ``column`` and with ``code`` (a byte for each part: the entry nearest
    to it) and ``error`` (squared distances to those entries, in units of 1 / 65,536).

    Vectors of another length than the codebooks' are left out.
    """
    parts, entries, width = books.shape
    others = [name for name in vectors.columns if name != column]
    if not entries:
        return vectors.select(*others, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).limit(0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            values = _whole(batch[column], width)
            found = [nearest(values[:, part], books[part]) for part in range(parts)]
            codes = np.stack([chosen for chosen, _ in found], 1).astype(np.uint8)
            error = np.sum([distance for _, distance in found], 0, dtype=np.int64)
            columns = [batch[name] for name in others]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(error)], [*others, "code", "error"]
            )

    rows = vectors.where(F.size(column) == parts * width)
    schema = rows.select(*others, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return rows.mapInArrow(run, schema)


def compress_vectors(
    vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", label_column: str = "label"
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks to read them with.

    Returns a row for each vector: the id, ``code``, ``error`` and ``label_error``, the error of
    all vectors with the same label, those without one taken together.  Rows whose vector is
    null, empty, of another length than the first ones or holds null or non-finite components
    are left out.  Repeated rows count as often as they occur; vectors without an id are
    encoded, but never start a codebook.  Components so large that squared distances would pass
    64 bits count as the largest that don't.
    """
    usable = usable_vectors(vectors.select(id_column, F.col(column), F.col(label_column).alias("_label")), column)
    books = fit_codebooks(usable, id_column, column)
    codes = encode_vectors(usable, column, books).checkpoint()
    totals = codes.groupBy("_label").agg(F.sum("error").alias("label_error")).withColumnRenamed("_label", "_same")
    totals = broadcast_if_small(totals.checkpoint(), ["_same"])
    joined = codes.join(totals, F.col("_label").eqNullSafe(F.col("_same")))
    return joined.select(id_column, "code", "error", "label_error"), books


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and errors of the whole ``embeddings`` table, with a checksum of the codebooks."""
    codes, books = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
