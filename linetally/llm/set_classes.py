"""Classes of similar sets within groups that may hold some, each group or piece of it in one task.

Bitmaps tell most dissimilar sets apart before any members are sent; what they leave
together is compared by members.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.components import components
from linetally.operators.joins import broadcast_if_small

# 64-bit numbers, members or parts of bitmaps, that one task compares; larger groups go in halves of this.
TASK_NUMBERS = 2_000_000
# The same for bitmaps: they are short, and the work grows with the square of their number.
TASK_BITMAP_NUMBERS = 400_000
# Bitmaps compared at once, and their bits.
TILE_SETS, TILE_BITS = 2048, 1 << 21


def bitmap(members: np.ndarray) -> bytes:
    """One bit or more for each member, each flipping the one that its last bits name."""
    width = 1 << max(6, len(members).bit_length())
    flips = np.bincount((members & np.uint64(width - 1)).astype(np.int64), minlength=width)
    return np.packbits((flips & 1).astype(bool)).tobytes()


def _bits(rows: np.ndarray) -> np.ndarray:
    """Each bit as a number, for products."""
    return np.unpackbits(rows.view(np.uint8), axis=1).astype(np.float32)


def deal_out(sets: DataFrame, numbers: Column, limit: int = TASK_NUMBERS) -> DataFrame:
    """Deal ``sets`` out to tasks (``part``) so that any two of a ``component`` meet in a ``cell``.

    Small components share a task.  A large one, by the ``numbers`` to send for each set,
    is cut into pieces, and each two pieces meet in a task of about ``limit`` numbers.
    """
    sizes = sets.groupBy("component").agg(F.sum(numbers).alias("numbers")).checkpoint()
    parts = (sizes.agg(F.sum("numbers")).first()[0] or 0) // limit + 1
    pieces = F.ceil(F.col("numbers") * 2 / limit).cast("int").alias("pieces")
    large = sizes.where(F.col("numbers") > limit).select("component", pieces)
    sets = sets.join(broadcast_if_small(large, ["component"]), "component", "left")
    piece = F.pmod(F.xxhash64("node"), "pieces").cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("pieces") - 1), lambda other: other != piece)
    cells = F.transform(others, lambda other: F.xxhash64("component", F.least(piece, other), F.greatest(piece, other)))
    sets = sets.withColumn("cell", F.explode(F.coalesce(cells, F.array(F.xxhash64("component")))))
    part = F.when(F.col("pieces").isNull(), F.pmod("cell", F.lit(parts))).otherwise(F.col("cell"))
    return sets.withColumn("part", part).drop("component", "pieces")


def link_groups(dealt: DataFrame, column: str, decide: Callable[[list[np.ndarray], np.ndarray, pa.Table], np.ndarray]) -> DataFrame:
    """Links ``a``, ``b`` between sets with the same label, one for each set and cell at most.

    ``decide`` labels the sets of a cell by their ``column``, rows and task's table.
    """

    def judge(table: pa.Table) -> pa.Table:
        cells, nodes = table["cell"].to_numpy(), table["node"].to_numpy()
        order = np.lexsort((nodes, cells))
        # Repeated rows bring a set more than once.
        order = order[np.r_[True, (np.diff(cells[order]) != 0) | (np.diff(nodes[order]) != 0)]]
        data, cells, nodes = table[column].combine_chunks(), cells[order], nodes[order]
        edges = np.r_[0, np.flatnonzero(np.diff(cells)) + 1, len(cells)]
        heads = np.empty_like(nodes)
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            sets = [np.frombuffer(data[int(i)].as_buffer(), np.uint64) for i in order[a:b]]
            heads[a:b] = nodes[a:b][decide(sets, order[a:b], table)]
        linked = heads != nodes
        return pa.table({"a": nodes[linked], "b": heads[linked]})

    # A fixed number of partitions: the rows are few for the work, and adaptive execution would give them all to one task.
    tasks = int(dealt.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(tasks, "part").groupBy("part").applyInArrow(judge, "a long, b long")


def likely_classes(bitmaps: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """A label for each set, equal at least for those that links between similar sets connect.

    Two bitmaps differ in the bits of both but twice the common ones, and a matrix product
    counts the common bits of all pairs of two tiles.
    """
    label, widths = np.arange(len(sizes)), np.array([len(x) for x in bitmaps])
    for width in np.unique(widths):
        own, wider = np.flatnonzero(widths == width), np.flatnonzero(widths == 2 * width)
        rows = np.stack([bitmaps[i] for i in own])
        if len(wider):  # folded, since fewer last bits name the bits of a smaller bitmap
            halves = np.stack([bitmaps[i] for i in wider]).reshape(-1, 2, width)
            rows = np.concatenate((rows, halves[:, 0] ^ halves[:, 1]))
        at = np.r_[own, wider]
        order = np.argsort(sizes[at], kind="stable")
        rows, at, ends = rows[order], at[order], np.searchsorted(sizes[at[order]], 100 * sizes[at[order]] // percent, "right")
        # Common bits that each set adds to what a similar pair needs, less what rounding may take.
        needed = np.bitwise_count(rows).sum(axis=1, dtype=np.int64) - sizes[at] * (100 - percent) / (100 + percent)
        needed = (needed / 2 - 0.2).astype(np.float32)
        step = int(np.clip(TILE_BITS // (64 * width), 1, TILE_SETS))
        for i in range(0, len(own), step):
            first, stop = _bits(rows[i : i + step]), ends[min(i + step, len(own)) - 1]
            for j in range(i, stop, step):
                near = first @ _bits(rows[j : min(j + step, stop)]).T
                heads, others = at[i : i + step], at[j : min(j + step, stop)]
                near = near >= needed[i : i + step, None] + needed[j : min(j + step, stop)]
                near &= np.arange(j, min(j + step, stop)) < ends[i : i + step, None]
                for k in np.flatnonzero((near & (label[heads][:, None] != label[others])).any(axis=1)):
                    joined = np.zeros(len(label), bool)
                    joined[label[others[near[k]]]] = True
                    label[joined[label]] = label[heads[k]]
    return label


def classes(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A label for each set, equal for those that links between similar sets connect."""
    count, sizes = len(sets), np.array([len(s) for s in sets], np.int64)
    members, owner = np.concatenate(sets), np.repeat(np.arange(count), sizes)
    order = np.argsort(members, kind="stable")
    new = np.r_[True, np.diff(members[order]) != 0]
    begin, holders = np.flatnonzero(new), owner[order]
    length = np.diff(np.r_[begin, len(members)])
    lists = np.empty(len(members), np.int64)
    lists[order] = np.cumsum(new) - 1
    met = np.bincount(owner, length[lists] - 1, count)
    use = length[lists] > 1
    lists, first = lists[use], np.r_[0, np.cumsum(np.bincount(owner[use], minlength=count))]

    def overlaps(chosen: np.ndarray) -> np.ndarray:
        """How many of the chosen lists each set is in."""
        sizes = length[chosen]
        at = np.repeat(begin[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.bincount(holders[at], minlength=count)

    label, order = np.arange(count), np.argsort(-met, kind="stable")
    known, answers, in_known, in_own = lists[:0], np.zeros(count, np.int64), np.zeros(len(begin), bool), np.zeros(len(begin), bool)
    for at in order:
        # Two sets of different classes are not both in the first one's: the other's answers show the link.
        if at != order[0] and label[at] == label[order[0]]:
            continue
        own = lists[first[at] : first[at + 1]]
        in_own[own] = True
        more, fewer = own[~in_known[own]], known[~in_own[known]]
        in_own[own] = False
        if length[more].sum() + length[fewer].sum() < length[own].sum():
            both = answers + overlaps(more) - overlaps(fewer)
        else:
            both = overlaps(own)
            in_known[known] = False
            in_known[own] = True
            known, answers = own, both
        similar = 100 * both >= percent * (sizes + sizes[at] - both)
        similar[at] = True
        joined = np.zeros(count, bool)
        joined[label[similar]] = True
        label[joined[label]] = label[at]
    return label


def likely_groups(sets: DataFrame, percent: int, extra: int = 0) -> DataFrame:
    """Split groups exactly by bitmaps: ``node``, ``component`` of sets that may be similar to another.

    ``sets`` has ``component``, ``node``, set size ``n`` and ``bitmap``; a set may be in several
    groups.  ``extra`` is added to the numbers of each row, for groups of very small sets.
    """

    def by_bitmap(bitmaps: list[np.ndarray], rows: np.ndarray, table: pa.Table) -> np.ndarray:
        return likely_classes(bitmaps, table["n"].to_numpy()[rows], percent)

    dealt = deal_out(sets, F.ceil(F.length("bitmap") / 8) + extra, TASK_BITMAP_NUMBERS)
    return components(link_groups(dealt, "bitmap", by_bitmap).checkpoint())


def similar_groups(members: DataFrame, percent: int) -> DataFrame:
    """Classes ``node``, ``component`` of similar sets, from the ``members`` of sets that were dealt out."""

    def by_members(sets: list[np.ndarray], rows: np.ndarray, table: pa.Table) -> np.ndarray:
        return classes(sets, percent)

    return components(link_groups(members, "members", by_members).checkpoint())
