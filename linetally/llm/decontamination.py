"""Find documents that hold items of a benchmark.

The items form a small inverted index with BM25 weights, each scaled by what the item
scores against itself; a term weighs by how few documents have it.  Every passage of every
document is a query: the terms' highest weights within runs of items, summed, skip passages
that cannot reach the threshold, and the others walk the posting lists with block-max WAND.  What is retrieved must then hold the item's
question and its answer, word by word in order.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.words import text_slices, words_of

MIN_SCORE = 0.6
MIN_QUESTION, MIN_ANSWER = 0.8, 0.5
# Items shorter than this say too little to be recognized.
MIN_ITEM_WORDS = 8
BLOCK_POSTINGS = 64
# Runs of neighbouring items that passages are first held against, and how few items a run may have.
MAX_RUNS, RUN_ITEMS = 32, 8
# Text of items that one index holds; more items take several indexes, one after another.
INDEX_BYTES = 32 * 1024 * 1024

_FOUND = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


class ItemIndex:
    """Posting lists of items, in blocks with their highest weight."""

    def __init__(
        self, items: list[tuple[int, str]], texts: int = 0, df: dict[int, int] | None = None, k1: float = 1.2, b: float = 0.75
    ) -> None:
        """``df``: in how many of the searched ``texts`` each term is; by default, of the items."""
        self.items = []
        for item_id, text in items:
            parts = re.split(r"(?<=[.!?])\s+(?=\S+[^.!?]*[.!?]?\s*$)", (text or "").strip(), maxsplit=1)
            question, answer = (self.codes(x) for x in (parts[0], parts[1] if len(parts) > 1 else ""))
            if len(question) + len(answer) >= MIN_ITEM_WORDS:
                self.items.append((item_id, question, answer))
        bags = [Counter(q + a) for _, q, a in self.items]
        self.longest = max((sum(x.values()) for x in bags), default=1)
        mean = sum(sum(x.values()) for x in bags) / max(len(bags), 1)
        texts, df = (texts, df) if texts else (len(bags), Counter(term for bag in bags for term in bag))
        postings: dict[int, list[tuple[int, float]]] = {}
        for at, bag in enumerate(bags):
            size = k1 * (1 - b + b * sum(bag.values()) / mean)
            weight = {t: math.log(1 + (texts - df.get(t, 0) + 0.5) / (df.get(t, 0) + 0.5)) * n / (n + size) for t, n in bag.items()}
            own = sum(weight.values())
            for term, value in weight.items():
                postings.setdefault(term, []).append((at, value / own))
        self.terms = np.array(sorted(postings), np.uint64)
        self.lists = []
        for term in self.terms.tolist():
            where, values = zip(*postings[term], strict=True)
            blocks = [max(values[i : i + BLOCK_POSTINGS]) for i in range(0, len(values), BLOCK_POSTINGS)]
            self.lists.append((where, values, blocks, max(values)))
        # Each term's highest weight within each run of items.
        run = max(RUN_ITEMS, -(-len(bags) // MAX_RUNS))
        self.runs = np.zeros((-(-len(bags) // run), len(self.lists) + 1))
        for term, (where, values, _, _) in enumerate(self.lists):
            np.maximum.at(self.runs[:, term], np.array(where) // run, values)

    @classmethod
    def restored(cls, state: dict) -> ItemIndex:
        """The index whose ``vars`` are ``state``."""
        index = cls.__new__(cls)
        vars(index).update(state)
        return index

    @staticmethod
    def codes(text: str) -> list[int]:
        return words_of(pa.array([text])).codes.tolist()

    def retrieve(self, terms: list[int], least: float) -> list[tuple[int, float]]:
        """All items whose score for the query ``terms`` reaches ``least``: block-max WAND."""
        cursors = [[self.lists[t][0][0], 0, self.lists[t]] for t in terms]
        found = []
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, None
            for i, cursor in enumerate(cursors):
                bound += cursor[2][3]
                if bound >= least:
                    pivot = i
                    break
            if pivot is None:
                break
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            for cursor in cursors[: pivot + 1]:
                if cursor[0] < item:
                    cursor[1] = bisect_left(cursor[2][0], item, cursor[1])
            here = [c for c in cursors[: pivot + 1] if c[1] < len(c[2][0])]
            if sum(c[2][2][c[1] // BLOCK_POSTINGS] for c in here) >= least:
                score = sum(c[2][1][c[1]] for c in here if c[2][0][c[1]] == item)
                if score >= least:
                    found.append((item, score))
            for cursor in here:
                cursor[1] += cursor[2][0][cursor[1]] == item
            for cursor in cursors[: pivot + 1]:
                cursor[0] = cursor[2][0][cursor[1]] if cursor[1] < len(cursor[2][0]) else -1
            cursors = [c for c in cursors if c[0] >= 0]
        return found


def overlap(wanted: list[int], passage: list[int]) -> float:
    """Share of the wanted words that the passage has in the same order."""
    if not wanted:
        return 1.0
    places: dict[int, int] = {}
    for i, word in enumerate(wanted):
        places[word] = places.get(word, 0) | 1 << i
    whole = (1 << len(wanted)) - 1
    free = whole
    for word in passage:
        hit = free & places.get(word, 0)
        free = ((free + hit) | (free - hit)) & whole
    return (len(wanted) - free.bit_count()) / len(wanted)


def _frequencies(docs: DataFrame, terms: np.ndarray) -> tuple[int, dict[int, int]]:
    """How many texts there are, and how many have each of the index's terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, df = 0, np.zeros(len(terms) + 1, np.int64)
        for piece in (piece for batch in batches for piece in text_slices(batch, "text")):
            words, texts = words_of(piece["text"]), texts + len(piece)
            if len(words.codes) and len(terms):
                term = np.minimum(np.searchsorted(terms, words.codes), len(terms) - 1)
                hit = terms[term] == words.codes
                text = np.repeat(np.arange(len(piece)), np.diff(words.first))
                pairs = np.sort((text * len(terms) + term)[hit])
                df += np.bincount(pairs[np.r_[True, pairs[1:] != pairs[:-1]][: len(pairs)]] % len(terms), minlength=len(df))
        at = np.r_[np.flatnonzero(df), len(terms)]
        df[-1] = texts
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(df[at])], ["term", "texts"])

    rows = docs.select("text").mapInArrow(run, "term long, texts long").groupBy("term").agg(F.sum("texts")).collect()
    found = dict(rows)
    texts = found.pop(len(terms), 0)
    return texts, {int(terms[at]): n for at, n in found.items()}


def _search(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    texts, df = _frequencies(docs, ItemIndex(items).terms)
    # Plain data: a broadcast object could only be read where this package is installed.
    shared = docs.sparkSession.sparkContext.broadcast(vars(ItemIndex(items, texts, df)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex.restored(shared.value)
        for piece in (piece for batch in batches for piece in text_slices(batch, "text")):
            words = words_of(piece["text"])
            best: dict[tuple[int, int], tuple[float, float, float]] = {}
            if len(words.codes) and len(index.terms):
                term = np.minimum(np.searchsorted(index.terms, words.codes), len(index.terms) - 1)
                term = np.where(index.terms[term] == words.codes, term, len(index.terms))
                # Passages overlap by the longest item, so each item lies whole in one of them.
                step = index.longest
                count = np.maximum(1, -(-np.diff(words.first) // step) - 1)
                doc = np.repeat(np.arange(len(count)), count)
                begin = words.first[doc] + step * (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count))
                end = np.minimum(begin + 2 * step, words.first[doc + 1])
                # Each passage's distinct terms and the most they can score together in any run of items.
                size, width = end - begin, len(index.terms) + 1
                at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - begin, size)
                pairs = np.repeat(np.arange(len(size)), size) * width + term[at]
                pairs = np.sort(pairs[term[at] < len(index.terms)])
                pairs = pairs[np.r_[True, pairs[1:] != pairs[:-1]][: len(pairs)]]
                passage, term = pairs // width, pairs % width
                reach = np.zeros(len(size))
                for highest in index.runs:
                    np.maximum(reach, np.bincount(passage, highest[term], len(size)), out=reach)
                for i in np.flatnonzero(reach >= MIN_SCORE - 1e-9):
                    terms = term[np.searchsorted(passage, i) : np.searchsorted(passage, i, "right")]
                    for item, score in index.retrieve(terms.tolist(), MIN_SCORE):
                        item_id, question, answer = index.items[item]
                        own = words.codes[begin[i] : end[i]].tolist()
                        shares = overlap(question, own), overlap(answer, own)
                        if shares[0] >= MIN_QUESTION and shares[1] >= MIN_ANSWER:
                            key = int(doc[i]), item_id
                            best[key] = max(best.get(key, (0.0, 0.0, 0.0)), (score, *shares))
            rows = [(piece["doc_id"][d].as_py(), item, *scores) for (d, item), scores in best.items()]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
            names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], names)

    return docs.mapInArrow(run, _FOUND)


def find_contamination(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pairs of documents and benchmark items (``item_id``, ``text``) that they hold.

    Returns ``doc_id``, ``item_id``, ``score`` (share of the item's own BM25 score), and how
    much of the item's question and answer (its last sentence) a passage has.  Documents
    without an item are absent; null and empty texts hold none; null or very short items
    are never found; repeated rows give repeated pairs.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // INDEX_BYTES
    found = None
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        pairs = _search(docs, [tuple(row) for row in chosen])
        found = pairs if found is None else found.union(pairs)
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the whole ``documents`` table for the items of ``benchmark``."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_contamination(spark.read.parquet(f"{data_dir}/documents.parquet"), items)
