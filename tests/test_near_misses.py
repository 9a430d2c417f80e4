"""Lines that nearly match an allowed key."""

from __future__ import annotations

import collections
import os

import pytest

from linetally.plans.allowlist import allowlist_near_misses, folded
from linetally.plans.common import present_lines
from linetally.sources.tables import dim_snapshot


def test_folding():
    assert folded(" Stra\u00dfe\u3000\t \u212b ") == folded("STRASSE A\u030a")
    assert folded("\u1e9e") == folded("ss")
    # Compatibility forms, other characters and information separators stay different.
    assert folded("\uff41") != folded("a")
    assert folded("a\x1fb") != folded("a b")


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_pairs_match_brute_force(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    store = dim_snapshot(spark, folder).collect()
    allowed = {r["dim_key"] for r in store if r["key_type"] == "string" and r["dim_value"]}
    lines = collections.Counter(r["line"] for r in present_lines(spark, folder).collect())
    known = {r["dim_key"] for r in store}
    want = {(x, key, n) for x, n in lines.items() if x not in known for key in allowed if folded(x) == folded(key)}
    got = [tuple(r) for r in allowlist_near_misses(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want
