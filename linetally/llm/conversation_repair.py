"""Find and repair faults in the structure of conversations, at the least cost.

A sound conversation is an optional system turn, then pairs of a user's and an assistant's
turn.  Reading the turns in order, the search keeps the cheapest edits that lead to each
possible last role.  Edits are nodes that share everything before them, so a step costs the
same however long the conversation is.  Of equally cheap repairs the first in alphabetical
order counts; where two part ways is found by halving, on hashes of all they did before.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# Repaired text that a task gathers before it hands it on.
OUTPUT_CHARS = 4_000_000

# The roles that may follow each role, by initials; "" stands for the beginning.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
LEGAL_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}
ROLES = {"u": "user", "a": "assistant"}

_REPAIRED = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired string"
)
_HASH_BASE, _HASH_MODULUS = 1_000_003, (1 << 61) - 1


class Edit:
    """The last of a list of edits; ``ancestors[k]`` is the edit 2**k places before it."""

    __slots__ = ("letter", "depth", "hash", "ancestors")

    def __init__(self, letter: str, before: Edit | None) -> None:
        self.letter = letter
        self.depth = before.depth + 1 if before else 0
        self.hash = (before.hash * _HASH_BASE + ord(letter)) % _HASH_MODULUS if before else 0
        self.ancestors: list[Edit] = []
        k = 0
        while before:
            self.ancestors.append(before)
            before = before.ancestors[k] if k < len(before.ancestors) else None
            k += 1

    def up_to(self, depth: int) -> Edit:
        """The edit at ``depth`` in this list."""
        node = self
        while node.depth > depth:
            node = node.ancestors[(node.depth - depth).bit_length() - 1]
        return node

    def letters(self) -> str:
        found, node = [], self
        while node.ancestors:
            found.append(node.letter)
            node = node.ancestors[0]
        return "".join(reversed(found))


def _same(a: Edit, b: Edit) -> bool:
    """Whether two lists of equal hash are indeed equal; shared edits need no look."""
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.ancestors[0], b.ancestors[0]
    return True


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether the letters of ``a`` are before those of ``b`` in alphabetical order."""
    depth = min(a.depth, b.depth)
    x, y = a.up_to(depth), b.up_to(depth)
    if x.hash == y.hash:
        return a.depth < b.depth if _same(x, y) else a.letters() < b.letters()
    # Go back to the first edits that differ: all before them have equal hashes.
    for k in reversed(range(len(x.ancestors))):
        if k < len(x.ancestors) and x.ancestors[k].hash != y.ancestors[k].hash:
            x, y = x.ancestors[k], y.ancestors[k]
    if not _same(x.ancestors[0], y.ancestors[0]):
        return a.letters() < b.letters()
    return x.letter < y.letter


State = dict[str, tuple[int, Edit]]


def _offer(states: State, role: str, cost: int, letter: str, before: Edit) -> bool:
    """Take an edit that leads to ``role`` if it is the best so far."""
    known = states.get(role)
    if known and known[0] < cost:
        return False
    edit = Edit(letter, before)
    if known and known[0] == cost and not comes_first(edit, known[1]):
        return False
    states[role] = cost, edit
    return True


def _with_inserts(states: State) -> State:
    """Add what inserted turns make possible; each role is reached by two of them at most."""
    for _ in range(2):
        for role, (cost, edit) in list(states.items()):
            for following in FOLLOWS[role]:
                if following in ROLES:
                    _offer(states, following, cost + INSERT_COST, INSERT, edit)
    return states


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the best repair of turns, each given as role initial and fault.

    Blank and duplicate turns must go; a truncated one costs extra unless it goes.
    """
    states = _with_inserts({"": (0, Edit("", None))})
    for initial, fault in turns:
        after: State = {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for role, (cost, edit) in states.items():
            _offer(after, role, cost + DELETE_COST, DELETE, edit)
            if fault in ("blank", "duplicate"):
                continue
            for following in FOLLOWS[role]:
                if following == initial:
                    _offer(after, following, cost + extra, KEEP, edit)
                if following in ROLES:
                    _offer(after, following, cost + extra + REROLE_COST, REROLE, edit)
        states = _with_inserts(after)
    best = None
    for role in ENDS:
        found = states.get(role)
        if found and (best is None or found[0] < best[0] or (found[0] == best[0] and comes_first(found[1], best[1]))):
            best = found
    return best[0], best[1].letters()


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns, as role and text, after ``edits``."""
    repaired, rows = [], iter(turns)
    for letter in edits:
        role, text = ("", "") if letter == INSERT else next(rows)
        if letter == DELETE:
            continue
        if letter != KEEP:
            role = ROLES["a" if repaired and repaired[-1][0][:1] == "u" else "u"]
        repaired.append((role, text))
    return repaired


def first_faults(turns: list[tuple[str, str]]) -> list[str]:
    """For each turn ``blank``, ``duplicate``, ``truncated`` or nothing."""
    seen: set[tuple[str, str]] = set()
    faults = []
    for turn in turns:
        text = turn[1].rstrip(SPACES)
        faults.append(
            "blank" if not text else "duplicate" if turn in seen else "" if text.endswith(SENTENCE_ENDS) else "truncated"
        )
        seen.add(turn)
    return faults


def _repaired(numbers: list[int | None], turns: list[tuple[str, str]]) -> tuple:
    known = {number for number in numbers if number is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    faults, initials = first_faults(turns), [role[:1] for role, _ in turns]
    cost, audit = cheapest_edits(list(zip(initials, faults, strict=True)))
    illegal = sum(pair not in LEGAL_PAIRS for pair in zip(initials[:-1], initials[1:], strict=True))
    text = "\n".join(f"{role}:{text}" for role, text in apply_edits(turns, audit))
    return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, text


def repair_conversations(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Check and repair every conversation in ``turns``.

    Returns per conversation its id; ``gaps``, how many turn numbers are missing; how many
    turns are ``blank``, ``duplicate`` (role and text stood before) or ``truncated`` (no
    sentence end), each turn counting for its first fault; ``illegal``, how many roles follow
    one that they may not follow; ``cost`` and ``audit`` of the cheapest repair, a letter for
    each edit (keep, rerole, delete, insert); and ``repaired``, its turns as ``role:text`` lines.

    Turns are taken by number, those without one first, then by role and text.  A null role or
    text is an empty one.  Rows without a conversation id are left out.  ``conversations`` may
    name ids to report even if they have no turn: they need no repair.  One task reads a
    conversation's turns and holds one conversation at a time.
    """
    number = F.col(turn_column).cast("long").alias("turn")
    role, text = (F.coalesce(F.col(name), F.lit("")).alias(to) for name, to in ((role_column, "role"), (text_column, "text")))
    rows = turns.select(F.col(id_column).alias("id"), number, role, text, F.lit(True).alias("present"))
    if conversations is not None:
        named = conversations.select(F.col(id_column).alias("id")).distinct()
        rows = rows.unionByName(named.withColumn("present", F.lit(False)), allowMissingColumns=True)
    kind = rows.schema["id"].dataType.simpleString()

    def table(out: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        types = [id_type, *[pa.int64()] * 6, *[pa.string()] * 2]
        names = ["id", *(field.split()[0] for field in _REPAIRED.split(", "))]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, numbers, own, out, size = None, [], [], [], 0
        for batch in batches:
            for conversation, turn, role, text, present in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if conversation != current:
                    if current is not None:
                        out.append((current, *_repaired(numbers, own)))
                        size += len(out[-1][-1])
                    if size > OUTPUT_CHARS:
                        yield table(out, batch.schema.field("id").type)
                        out, size = [], 0
                    current, numbers, own = conversation, [], []
                if present:
                    numbers.append(turn)
                    own.append((role, text))
        if current is not None:
            yield table([*out, (current, *_repaired(numbers, own))], batch.schema.field("id").type)

    ordered = rows.where("id is not null").repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    return ordered.mapInArrow(run, f"id {kind}, {_REPAIRED}").withColumnRenamed("id", id_column)
