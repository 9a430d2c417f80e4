"""What streams remember: each word's count so far, and which messages were read.

Spark's ``update`` output mode merges all of a micro-batch's updates of a word
into one row, but the job publishes one record per token.  The state operator
therefore keeps each word's count so far and emits, per word and micro-batch,
the range of counts its new tokens take: ``lo`` = previous count + 1 and ``hi``
= new count.  The JVM then expands each range into one row per token.  State
never expires: a word's count continues however long it stays unseen.

A micro-batch reads and writes only the state of its own words and offsets.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from linetally.functions.text import words_of
from linetally.operators.counts import expand_counts
from linetally.session import read_text, use_rocksdb_state, write_text

RANGE_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("lo", T.LongType()),
        T.StructField("hi", T.LongType()),
    ]
)

# A Python call per word would cost far more than the counting, so words are
# grouped into hash buckets and each call updates some words of one bucket.  The
# number decides where a word's count lives, so it is fixed when a checkpoint is
# created (see ``state_buckets``).
STATE_BUCKETS = 4096
BUCKETS_PER_PARTITION = 16

# Offsets whose messages share one bitmap.
SEEN_RANGE = 1 << 15


class WordCounts(StatefulProcessor):
    """Each word's count in an entry of its own; words come in hash buckets."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.counts = handle.getMapState("counts", "word string", "cnt long")

    def handleInitialState(self, key: tuple, initialState: pd.DataFrame, timerValues) -> None:
        for word, count in zip(initialState["word"].tolist(), initialState["cnt"].tolist()):
            self.counts.updateValue((word,), (count,))

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        # The rows are already counted per task, so plain dicts beat pandas here:
        # a group holds a few rows per word, and pandas costs milliseconds per call.
        added: dict[str, int] = {}
        for pdf in rows:
            for word, n in zip(pdf["word"].tolist(), pdf["n"].tolist()):
                added[word] = added.get(word, 0) + n
        lows, highs = [], []
        for word, n in added.items():
            known = self.counts.getValue((word,))
            before = known[0] if known else 0
            self.counts.updateValue((word,), (before + n,))
            lows.append(before + 1)
            highs.append(before + n)
        yield pd.DataFrame({"word": list(added), "lo": lows, "hi": highs})


class SeenOffsets(StatefulProcessor):
    """Passes each offset's first row on; one compressed bitmap remembers a range of offsets."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "bits binary")

    def handleInitialState(self, key: tuple, initialState: pd.DataFrame, timerValues) -> None:
        self.seen.update((bytes(initialState["bits"].iloc[0]),))

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        stored = self.seen.get()
        seen = np.zeros(SEEN_RANGE, bool)
        if stored:
            seen = np.unpackbits(np.frombuffer(zlib.decompress(stored[0]), np.uint8), bitorder="little").astype(bool)
        for pdf in rows:
            places = pdf["offset"].to_numpy(np.int64) % SEEN_RANGE
            new = ~pdf["offset"].duplicated().to_numpy() & ~seen[places]
            seen[places] = True
            yield pdf[new]
        self.seen.update((zlib.compress(np.packbits(seen, bitorder="little").tobytes(), 1),))


def first_copies(messages: DataFrame, carried: DataFrame | None = None) -> DataFrame:
    """A stream's messages, each (partition, offset) once, however late a copy comes.

    ``carried`` holds what another stream has seen, as its state table has it: ``_partition``, ``_range``, ``bits``.
    """
    use_rocksdb_state(messages.sparkSession)
    keys = ["_partition", "_range"]
    keyed = messages.withColumns({"_partition": F.col("partition"), "_range": F.floor(F.col("offset") / SEEN_RANGE)})
    known = None if carried is None else carried.select(*keys, "bits").groupBy(*keys)
    return keyed.groupBy(*keys).transformWithStateInPandas(SeenOffsets(), messages.schema, "append", "none", known)


def state_buckets(spark: SparkSession, checkpoint: str, requested: int | None = None) -> int:
    """The number of state buckets of the query checkpointed at ``checkpoint``.

    A new checkpoint takes ``requested``, or 16 per shuffle partition (state
    work spreads over all partitions, and each bucket stays small); the number
    is recorded in the checkpoint folder and every restart reuses it.
    """
    marker = f"{checkpoint.rstrip('/')}/state-buckets"
    recorded = read_text(spark, marker)
    if recorded:
        return int(recorded)
    if requested is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        requested = BUCKETS_PER_PARTITION * partitions
    write_text(spark, marker, str(requested))
    return requested


def count_ranges(
    words: DataFrame,
    word: str = "word",
    weight: str | None = None,
    buckets: int = STATE_BUCKETS,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Stream of ``word, lo, hi``: the counts taken by each word's new tokens in
    each micro-batch.  ``weight`` names a column of token counts (1 when None),
    so tokens may arrive pre-counted.  ``carried`` holds counts to go on from, as
    ``word`` and ``cnt``."""
    use_rocksdb_state(words.sparkSession)
    n = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    tokens = words.select(F.col(word).alias("word"), n.alias("n"))
    bucket = F.pmod(F.xxhash64("word"), F.lit(buckets)).alias("bucket")
    known = None if carried is None else carried.select("word", "cnt", bucket).groupBy("bucket")
    return tokens.select("word", "n", bucket).groupBy("bucket").transformWithStateInPandas(
        WordCounts(), RANGE_SCHEMA, "append", "none", known
    )


# Most distinct words a task holds before it emits its partial counts.
PARTIAL_COUNT_LIMIT = 1_000_000


def _partial_counts(word: str, limit: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, int] = {}
        for pdf in batches:
            for own, n in pdf[word].value_counts().items():
                held[own] = held.get(own, 0) + n
            if len(held) >= limit:
                yield pd.DataFrame({"word": list(held), "n": list(held.values())})
                held = {}
        if held:
            yield pd.DataFrame({"word": list(held), "n": list(held.values())})

    return count


PARTIAL_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])


def partial_counts(words: DataFrame, word: str = "word", limit: int = PARTIAL_COUNT_LIMIT) -> DataFrame:
    """``word, n``: each task's count of each word, before any shuffle.

    Streams allow no aggregation ahead of the state operator, so this combines
    map-side in Arrow batches; a task holds at most ``limit`` distinct words.
    """
    return words.select(word).mapInPandas(_partial_counts(word, limit), PARTIAL_SCHEMA)


def _partial_line_counts(line: str, limit: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()
        for pdf in batches:
            for text, n in Counter(pdf[line].dropna().tolist()).items():
                if n == 1:
                    held.update(words_of(text))
                else:
                    for own in words_of(text):
                        held[own] += n
            if len(held) >= limit:
                yield pd.DataFrame({"word": list(held), "n": list(held.values())})
                held = Counter()
        if held:
            yield pd.DataFrame({"word": list(held), "n": list(held.values())})

    return count


def partial_line_counts(lines: DataFrame, line: str = "line", limit: int = PARTIAL_COUNT_LIMIT) -> DataFrame:
    """As ``partial_counts``, for the words of whole lines.

    Lines are split where they are counted: a row for each token would cost far more
    on its way to Python than the counting.
    """
    return lines.select(line).mapInPandas(_partial_line_counts(line, limit), PARTIAL_SCHEMA)


def running_counts(
    lines: DataFrame, line: str = "line", buckets: int = STATE_BUCKETS, carried: DataFrame | None = None
) -> DataFrame:
    """Stream of ``word, cnt``: one row per token of the lines with its word's count
    so far, across micro-batches and restarts.  Tokens are counted per task first, so
    only partial counts are shuffled to the per-word state."""
    return expand_counts(count_ranges(partial_line_counts(lines, line), "word", "n", buckets, carried))
