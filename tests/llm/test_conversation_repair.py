"""Conversation repair: costs and edits against trying every list of edits."""

import heapq
import itertools
import random
import re

from linetally.llm import conversation_repair
from linetally.llm.conversation_repair import apply_edits, cheapest_edits, first_faults, repair_conversations

SOUND = re.compile("(s?(ua)+)?")


def _plain_repair(turns):
    """The cheapest edits, by trying them in order of cost and then of letters."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, letters, at, roles = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, letters
        if not SOUND.fullmatch(roles) and not SOUND.fullmatch(roles + "a") and not SOUND.fullmatch(roles + "ua"):
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 3, letters + "I", at, roles + role))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(queue, (cost + 4, letters + "D", at + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                heapq.heappush(queue, (cost + extra, letters + "K", at + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(queue, (cost + extra + 3, letters + "R", at + 1, roles + role))


def _random_turns(rng, most):
    faults = ["", "", "", "truncated", "blank", "duplicate"]
    return [(rng.choice("suuaa "), rng.choice(faults)) for _ in range(rng.randint(0, most))]


def test_edits_match_trying_all():
    rng = random.Random(3)
    for _ in range(400):
        turns = _random_turns(rng, 6)
        assert cheapest_edits(turns) == _plain_repair(turns), turns


def test_equal_hashes_of_different_edits(monkeypatch):
    rng = random.Random(4)
    monkeypatch.setattr(conversation_repair, "_HASH_MODULUS", 3)
    for _ in range(200):
        turns = _random_turns(rng, 6)
        assert cheapest_edits(turns) == _plain_repair(turns), turns


def test_order_of_edits():
    root = conversation_repair.Edit("", None)
    lists = {"": root}
    for size in range(1, 5):
        for letters in map("".join, itertools.product("DK", repeat=size)):
            lists[letters] = conversation_repair.Edit(letters[-1], lists[letters[:-1]])
    for a, b in itertools.permutations(lists, 2):
        assert conversation_repair.comes_first(lists[a], lists[b]) == (a < b)


def test_repaired_turns():
    turns = [("user", "Hi."), ("user", "Hi."), ("assistant", "Yes"), ("tool", " ."), ("system", " \t")]
    assert first_faults(turns) == ["", "duplicate", "truncated", "", "blank"]
    assert apply_edits(turns, "KDKRDI") == [("user", "Hi."), ("assistant", "Yes"), ("user", " ."), ("assistant", "")]


def test_table(spark):
    rows = [
        (1, 2, "assistant", "There.", "x"), (1, 0, "user", "Where?", "x"), (2, None, None, None, "x"), (2, 5, "user", "A.", "x"),
        (3, 1, "user", "Long. " * 5000, "x"), (3, 1, "user", "Long. " * 5000, "x"), (None, 1, "user", "Lost.", "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    named = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_conversations(turns, named).collect()}
    assert found == {
        1: (1, 0, 0, 0, 0, 0, "KK", "user:Where?\nassistant:There."),
        2: (0, 1, 0, 0, 1, 7, "DKI", "user:A.\nassistant:"),
        3: (0, 0, 1, 0, 1, 7, "KDI", f"user:{'Long. ' * 5000}\nassistant:"),
        9: (0, 0, 0, 0, 0, 0, "", ""),
    }
    assert repair_conversations(turns.limit(0)).count() == 0


def test_long_conversation():
    turns = [("u", ""), ("a", "truncated"), ("a", "")] * 3000
    cost, letters = cheapest_edits(turns)
    roles = [role for role, _ in apply_edits([(role, "") for role, _ in turns], letters)]
    assert SOUND.fullmatch("".join(role[:1] for role in roles))
    assert cost < 7 * 3000 and letters.replace("I", "").count("K") > 3000
