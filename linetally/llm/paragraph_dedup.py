"""Find passages of many words that repeat across documents, exactly or nearly.

Passages that stand word for word in several documents are found wherever they begin and
end.  Whole paragraphs are also found when some of their words differ: a paragraph (line) becomes a set of word shingles with a MinHash signature in bands, tuned
so that hardly any pair above the threshold misses all bands.  Paragraphs that collide in a
band are first compared by small bitmaps, which tell most dissimilar ones apart.  The
members of the others are then read from the texts again, once for each different
paragraph, for an exact comparison.  Confirmed links form clusters, of which one paragraph stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.set_classes import bitmap, deal_out, likely_groups, similar_groups
from linetally.llm.shared_codes import is_shared, shared_bitmap
from linetally.llm.shared_passages import find_passages
from linetally.llm.words import mixed, shingle_codes, text_slices, words_of
from linetally.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
MIN_WORDS = 50
# At 80 % similarity a pair meets in some band with probability 1 - (1 - 0.8**4)**16 = 0.9998.
BANDS, BAND_ROWS = 16, 4

_FACTORS = np.random.default_rng(11).integers(1, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Paragraphs(NamedTuple):
    """All paragraphs with enough words: row and number in its text, words, and range of its shingles in ``codes``."""

    row: np.ndarray
    number: np.ndarray
    words: np.ndarray
    codes: np.ndarray
    begin: np.ndarray
    end: np.ndarray

    def members(self, at: int) -> np.ndarray:
        return np.unique(self.codes[self.begin[at] : self.end[at]])


def _paragraphs(piece: pa.RecordBatch) -> Paragraphs:
    lines = pc.split_pattern(piece["text"].fill_null(""), "\n")
    row = pc.list_parent_indices(lines).to_numpy()
    words = words_of(pc.list_flatten(lines))
    codes, first = shingle_codes(words, SHINGLE_WORDS)
    count = np.diff(words.first)
    long = np.flatnonzero(count >= MIN_WORDS)
    number = np.arange(len(row)) - np.searchsorted(row, row)
    return Paragraphs(row[long], number[long], count[long], codes, first[:-1][long], first[1:][long])


def _bands(found: Paragraphs) -> np.ndarray:
    """The band codes of each paragraph's signature."""
    bands = np.zeros((len(found.row), BANDS), np.uint64)
    if len(bands):
        # Ranges in turn with the gaps between them; of these, only the ranges count.
        edges = np.stack((found.begin, found.end), axis=1).reshape(-1)
        codes = np.r_[found.codes, np.uint64(0)]
        for i, factor in enumerate(_FACTORS):
            least = np.minimum.reduceat(codes * factor, edges)[::2]
            bands[:, i // BAND_ROWS] = mixed(bands[:, i // BAND_ROWS] + least + np.uint64(i))
    return bands


def _band_codes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for piece in text_slices(batch, "text"):
        yield _bands(_paragraphs(piece)).reshape(-1)


def _node(members: np.ndarray) -> int:
    return int(mixed(mixed(members).sum(dtype=np.uint64, keepdims=True))[0].astype(np.int64))


def _candidates(docs: DataFrame, expected: int) -> DataFrame:
    """Paragraphs that may meet another in some band; each slice describes a set once."""
    shared = shared_bitmap(docs.select("text"), _band_codes, expected)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (piece for batch in batches for piece in text_slices(batch, "text")):
            found = _paragraphs(piece)
            bands = _bands(found)
            met = is_shared(shared.value, bands.reshape(-1)).reshape(bands.shape)
            keep = np.flatnonzero(met.any(axis=1))
            nodes, sizes, bitmaps, keys, seen = [], [], [], [], set()
            for i in keep:
                own = found.members(i)
                nodes.append(_node(own))
                new = nodes[-1] not in seen
                seen.add(nodes[-1])
                sizes.append(len(own))
                bitmaps.append(bitmap(own) if new else None)
                keys.append(bands[i][met[i]].astype(np.int64) if new else None)
            rows = pa.array(found.row[keep])
            yield pa.RecordBatch.from_arrays(
                [
                    piece["doc_id"].take(rows), piece["text_key"].take(rows), pa.array(found.number[keep], pa.int32()),
                    pa.array(found.words[keep], pa.int32()), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                    pa.array(bitmaps, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
                ],
                ["doc_id", "text_key", "paragraph", "n_words", "node", "n", "bitmap", "bands"],
            )

    return docs.mapInArrow(
        run,
        "doc_id long, text_key long, paragraph int, n_words int, node long, n long, bitmap binary, bands array<long>",
    )


def _collisions(sets: DataFrame) -> DataFrame:
    """The sets of each band code that several have, as groups; codes of exactly the same sets count once."""
    met = sets.select("node", "n", "bitmap", F.explode(F.array_distinct("bands")).alias("component"))
    groups = met.groupBy("component").agg(F.count("*").alias("sets"), F.bit_xor(F.xxhash64("node")).alias("nodes"))
    groups = groups.where("sets > 1").groupBy("sets", "nodes").agg(F.min("component").alias("component"))
    return met.join(groups.select("component"), "component")


def _members(docs: DataFrame, dealt: DataFrame) -> DataFrame:
    """The ``members`` of the sets that are dealt out, each read from one paragraph."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (piece for batch in batches for piece in text_slices(batch, "text")):
            found, wanted = _paragraphs(piece), pc.list_flatten(piece["wanted"])
            places = found.row.astype(np.int64) << 32 | found.number
            rows = pc.list_parent_indices(piece["wanted"]).to_numpy().astype(np.int64)
            at = np.searchsorted(places, rows << 32 | wanted.field("paragraph").to_numpy())
            members = pa.array([found.members(i).tobytes() for i in at], pa.binary())
            columns = [wanted.field("part"), wanted.field("cell"), wanted.field("node"), members]
            yield pa.RecordBatch.from_arrays(columns, ["part", "cell", "node", "members"])

    wanted = F.collect_list(F.struct("paragraph", "part", "cell", "node")).alias("wanted")
    wanted = dealt.groupBy("text_key").agg(wanted).checkpoint()
    texts = docs.select("text_key", "text").join(broadcast_if_small(wanted, ["text_key", "wanted"]), "text_key")
    return texts.select("text", "wanted").mapInArrow(pack, "part long, cell long, node long, members binary")


def _similar_paragraphs(docs: DataFrame) -> DataFrame:
    """Paragraphs that stand, at SIMILAR_PERCENT or more, in several documents."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = _candidates(docs, BANDS * size // 200).checkpoint()
    sets = found.where("bands is not null").dropDuplicates(["node"]).drop("doc_id", "n_words").checkpoint()
    likely = likely_groups(_collisions(sets).checkpoint(), SIMILAR_PERCENT, extra=40)
    dealt = sets.select("node", "n", "text_key", "paragraph").join(likely, "node")
    labels = similar_groups(_members(docs, deal_out(dealt, F.col("n"))), SIMILAR_PERCENT)
    places = found.select("doc_id", "paragraph", "n_words", "node").distinct()
    places = places.join(labels, "node", "left").withColumn("cluster", F.coalesce("component", "node"))
    place = F.struct("doc_id", "paragraph")
    clusters = places.groupBy("cluster").agg(F.min(place).alias("kept"), F.max("doc_id").alias("last"))
    clusters = clusters.where("kept.doc_id < last").drop("last")
    return places.join(clusters, "cluster").select(
        "doc_id",
        "paragraph",
        F.lit(None).cast("long").alias("first_word"),
        "n_words",
        "cluster",
        F.col("kept.doc_id").alias("kept_doc_id"),
        (place != F.col("kept")).alias("removed"),
    )


def find_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages of at least MIN_WORDS words that stand in several documents.

    Returns ``doc_id``, ``paragraph`` (line number from 0), ``first_word``, ``n_words``,
    ``cluster``, ``kept_doc_id`` and ``removed``: all but the first passage of a cluster go.
    A passage that stands word for word in several documents may begin and end anywhere:
    ``first_word`` is its first word's number in the text, ``paragraph`` that word's line.
    Without ``first_word``, a row is a whole paragraph that is similar at 80 % or more.
    Repeats within one document alone are left.  Null and empty texts and rows with a null
    id have no passages; repeated rows count as one document.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    docs = docs.where("doc_id is not null")
    # Names one row, so that each set is later read from one text only.
    docs = docs.withColumn("text_key", F.xxhash64("doc_id", "text"))
    passages = find_passages(docs, MIN_WORDS).withColumnRenamed("line", "paragraph")
    passages = passages.withColumn("paragraph", F.col("paragraph").cast("int")).withColumn("n_words", F.col("n_words").cast("int"))
    return passages.unionByName(_similar_paragraphs(docs))


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of the whole ``documents`` table."""
    return find_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
