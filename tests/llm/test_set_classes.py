"""Comparing sets by bitmaps: the links it keeps and how the work is dealt out."""

import numpy as np

from linetally.llm import set_classes
from linetally.llm.set_classes import bitmap, deal_out, likely_classes, link_groups


def test_bitmaps_in_tiles_keep_all_links(monkeypatch):
    rng = np.random.default_rng(4)
    common, sets = rng.integers(0, 2**63, 40, dtype=np.uint64), []
    for i in range(300):
        own = rng.integers(0, 2**63, rng.integers(5, 400), dtype=np.uint64)
        if i % 3 == 2:  # a near copy of an earlier set
            own = np.r_[sets[rng.integers(0, i)][len(own) % 7 :], own[:3]]
        sets.append(np.unique(np.r_[common, own]))
    sizes = np.array([len(s) for s in sets])
    monkeypatch.setattr(set_classes, "TILE_SETS", 16)
    label = likely_classes([np.frombuffer(bitmap(s), np.uint64) for s in sets], sizes, 80)
    links = 0
    for a in range(300):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if 100 * both >= 80 * (sizes[a] + sizes[b] - both):
                links += 1
                assert label[a] == label[b]
    assert links > 50 and len(set(label)) > 150


def test_groups_are_compared_in_several_tasks(spark):
    sets = spark.range(400).selectExpr("id as node", "id div 20 as component", "cast('12345678' as binary) as bitmap")
    # Little data, but each group may take long: small partitions must not be put together.
    links = link_groups(
        deal_out(sets, sets["node"] * 0 + 1, 20), "bitmap", lambda found, rows, table: np.zeros(len(found), np.int64)
    )
    tasks = links.selectExpr("spark_partition_id() as task", "a").checkpoint()
    assert tasks.count() == 380 and tasks.select("task").distinct().count() > 1
