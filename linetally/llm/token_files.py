"""Token ids of a corpus as files: long arrays of ids, with compact document boundaries.

A file is a Parquet file of blocks.  A block holds the ids of some documents one after
another, ready for ``numpy.frombuffer``, and where each document ends as an Elias-Fano code:
about two bits and the logarithm of the mean length for each document.  Files and blocks
follow the order of document ids, so any document's place in the corpus can be found from
the sizes of the blocks before it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linetally.llm.packing import ChunkTokens
from linetally.llm.words import span_codes, text_bytes, text_slices
from linetally.session import new_run_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
# Ids in a block; a longer document has a block of its own.
BLOCK_TOKENS = 1 << 20
SLICE_BYTES = 4 * 1024 * 1024
# Every so many documents, a block's boundaries note where the search for the next one starts.
SELECT_STEP = 256

BLOCK_SCHEMA = (
    "file int, block int, tokens_before long, n_tokens long, id_bytes int, doc_ids array<long>, ids binary, "
    "low_bits int, low binary, high binary, samples array<int>"
)
_DOCUMENTS = "doc_id long, file int, start long, n_tokens long, ids binary"


class Boundaries:
    """A rising sequence of numbers as an Elias-Fano code, with access to any one of them.

    The ``low_bits`` lowest bits of each number are stored as they are.  The rest is a string
    of bits in which number ``i`` sets bit ``i + (number >> low_bits)``; ``samples`` holds the
    place of every 256th set bit.
    """

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes, samples: np.ndarray) -> None:
        self.count, self.low_bits, self.low, self.high, self.samples = count, low_bits, low, high, samples

    @classmethod
    def of(cls, numbers: np.ndarray) -> Boundaries:
        numbers = np.asarray(numbers, np.int64)
        count = len(numbers)
        if not count:
            return cls(0, 0, b"", b"", np.zeros(0, np.int32))
        low_bits = max(0, int(numbers[-1] // count).bit_length() - 1)
        low = numbers[:, None] >> np.arange(low_bits) & 1
        places = (numbers >> low_bits) + np.arange(count)
        high = np.zeros(int(places[-1]) + 1, np.uint8)
        high[places] = 1
        packed = (np.packbits(bits.astype(np.uint8), bitorder="little").tobytes() for bits in (low.ravel(), high))
        return cls(count, low_bits, *packed, places[::SELECT_STEP].astype(np.int32))

    def _low(self, first: int, count: int) -> np.ndarray:
        begin, end = first * self.low_bits, (first + count) * self.low_bits
        part = np.frombuffer(self.low, np.uint8)[begin // 8 : -(-end // 8)]
        bits = np.unpackbits(part, bitorder="little")[begin % 8 :][: end - begin]
        return bits.reshape(count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def all(self) -> np.ndarray:
        """All numbers."""
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return (places - np.arange(self.count) << self.low_bits) + self._low(0, self.count)

    def select(self, index: int) -> int:
        """Number ``index``, read from the bits between two samples."""
        sample, rest = divmod(index, SELECT_STEP)
        begin = int(self.samples[sample])
        end = int(self.samples[sample + 1]) if sample + 1 < len(self.samples) else len(self.high) * 8
        part = np.frombuffer(self.high, np.uint8)[begin // 8 : end // 8 + 1]
        set_bits = np.flatnonzero(np.unpackbits(part, bitorder="little")[begin % 8 :])
        return (begin + int(set_bits[rest]) - index << self.low_bits) + int(self._low(index, 1)[0])


class FileTokens:
    """Token ids of texts by a tokenizer file; each distinct chunk of text is encoded once.

    The names of special tokens in a text are plain text.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.id_bytes = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        # Known chunks in order of their codes, and where in ``ids`` each one's ids lie.
        self.codes = np.zeros(0, np.uint64)
        self.begins, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, codes: np.ndarray, chunks: list[str]) -> None:
        found = self.tokenizer.encode(chunks, is_pretokenized=True, add_special_tokens=False)
        lengths = np.bincount(np.array(found.word_ids, np.int64), minlength=len(chunks))
        begins = len(self.ids) + np.cumsum(lengths) - lengths
        places = np.searchsorted(self.codes, codes)
        self.ids = np.concatenate([self.ids, np.array(found.ids, np.uint32)])
        self.codes = np.insert(self.codes, places, codes)
        self.begins, self.lengths = np.insert(self.begins, places, begins), np.insert(self.lengths, places, lengths)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and where each text's ids begin."""
        data, offsets = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        edges = ChunkTokens.cuts(data, offsets) if len(data) > 3 else np.unique(offsets)
        starts, ends = edges[:-1], edges[1:]
        codes, first, at = np.unique(span_codes(data, starts, ends), return_index=True, return_inverse=True)
        new = ~np.isin(codes, self.codes, assume_unique=True)
        if new.any():
            raw = data.tobytes()
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            self._learn(codes[new], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
        entry = np.searchsorted(self.codes, codes)[at]
        lengths = self.lengths[entry]
        ends_at = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.begins[entry] - ends_at + lengths, lengths) + np.arange(ends_at[-1])]
        return ids, np.r_[0, ends_at][np.searchsorted(starts, offsets)]


def _block(file: int, number: int, before: int, doc_ids: list, ids: list[np.ndarray], id_bytes: int) -> pa.RecordBatch:
    ends = Boundaries.of(np.cumsum([len(x) for x in ids]))
    joined = np.concatenate(ids).astype(f"<u{id_bytes}")
    row = {
        "file": pa.array([file], pa.int32()),
        "block": pa.array([number], pa.int32()),
        "tokens_before": pa.array([before], pa.int64()),
        "n_tokens": pa.array([len(joined)], pa.int64()),
        "id_bytes": pa.array([id_bytes], pa.int32()),
        "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
        "ids": pa.array([joined.tobytes()], pa.binary()),
        "low_bits": pa.array([ends.low_bits], pa.int32()),
        "low": pa.array([ends.low], pa.binary()),
        "high": pa.array([ends.high], pa.binary()),
        "samples": pa.array([ends.samples.tolist()], pa.list_(pa.int32())),
    }
    return pa.RecordBatch.from_pydict(row)


def write_token_files(
    docs: DataFrame,
    path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer_dir: str | None = None,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Encode whole texts and write their ids to ``path`` in ascending order of document id.

    Each document ends with id 0; a null or empty text is that id alone.  Documents without an
    id come first, and repeated rows are written as often as they occur.  ``tokenizer_dir``
    holds the tokenizer file; by default each process takes it from TOKENIZER_DIR.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = FileTokens(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        file = TaskContext.get().partitionId()
        number, before, size, doc_ids, ids = 0, 0, 0, [], []
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                found, first = tokens.encode(part["text"])
                for doc_id, a, b in zip(part["doc_id"].to_pylist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
                    if size and size + b - a >= block_tokens:
                        yield _block(file, number, before, doc_ids, ids, tokens.id_bytes)
                        number, before, size, doc_ids, ids = number + 1, before + size, 0, [], []
                    doc_ids.append(doc_id)
                    ids.append(np.append(found[a:b], np.uint32(END_ID)))
                    size += b - a + 1
        if size:
            yield _block(file, number, before, doc_ids, ids, tokens.id_bytes)

    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in files at ``path``: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids``, as unsigned little-endian 32-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
                count = len(row["doc_ids"])
                ends = Boundaries(count, row["low_bits"], row["low"], row["high"], np.array(row["samples"])).all()
                starts = np.r_[0, ends[:-1]]
                own = [ids[a:b].astype("<u4").tobytes() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                columns = {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "file": pa.array([row["file"]] * count, pa.int32()),
                    "start": pa.array(row["tokens_before"] + starts),
                    "n_tokens": pa.array(ends - starts),
                    "ids": pa.array(own, pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row for each file, so a single task can add them up.
    sizes = blocks.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    earlier = F.sum("size").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    bases = sizes.select("file", F.coalesce(earlier, F.lit(0)).alias("base"))
    documents = blocks.mapInArrow(run, _DOCUMENTS).join(F.broadcast(bases), "file")
    return documents.select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids")


def corpus_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of the whole ``documents`` table; each document's place and checksum, read back."""
    path = new_run_dir(spark, "token_files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
