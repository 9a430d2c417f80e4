"""Benchmark search: WAND against scoring every item, and leaks in long and short texts."""

import os
import random
import subprocess
import sys

import linetally
from linetally.llm.decontamination import ItemIndex, find_contamination, overlap


def _items(rng, count):
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(900)] + ["the", "of", "in"] * 60
    return [(i, " ".join(rng.choices(words, k=rng.randint(15, 40))) + ". " + " ".join(rng.choices(words, k=4)) + ".") for i in range(count)]


def test_wand_finds_all_above_threshold():
    rng = random.Random(2)
    index = ItemIndex(_items(rng, 300))
    for _ in range(60):
        terms = rng.sample(range(len(index.terms)), 120)
        scores = {}
        for term in terms:
            for item, value in zip(*index.lists[term][:2], strict=True):
                scores[item] = scores.get(item, 0) + value
        for least in (0.15, 0.3):
            assert {i for i, _ in index.retrieve(terms, least)} == {i for i, s in scores.items() if s >= least}


def test_overlap_keeps_order():
    assert overlap([1, 2, 3, 4], [9, 1, 9, 3, 2, 4]) == 0.75
    assert overlap([], [1]) == 1.0
    assert overlap([1, 1], [1]) == 0.5


def test_leaks(spark):
    rng = random.Random(7)
    items = _items(rng, 50)
    clean = [" ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n)) for n in (1, 30, 400, 3000)]
    rows = [(i, t) for i, t in enumerate([None, "", *clean])]
    planted = {}
    for key in range(100, 140):
        item = items[key % 50]
        words = item[1].upper().split()
        if key % 2:
            words[rng.randrange(len(words) - 5)] = "changed"
        before, after = (" ".join(rng.choices(clean[3].split(), k=rng.choice([0, 3, 77, 900]))) for _ in range(2))
        rows.append((key, f"{before} {' '.join(words)}\n{after}"))
        planted[key] = item[0]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, item_id int")
    table = spark.createDataFrame([*items, (99, None), (98, "the")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_contamination(docs, table).collect()} == set(planted.items())
    assert find_contamination(docs, table.limit(0)).count() == 0


WITHOUT_PACKAGE = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark import cloudpickle
import linetally
from linetally.llm.decontamination import find_contamination
from linetally.session import build_session
cloudpickle.register_pickle_by_value(linetally)
spark = build_session("local[2]", shuffle_partitions=2)
text = "Which of these nine rivers runs north into the cold sea? The longest one of them."
items = spark.createDataFrame([(7, text)], "item_id long, text string")
print("found", find_contamination(spark.createDataFrame([(1, text), (2, "no")], "doc_id long, text string"), items).collect())
"""


def test_workers_without_the_package(tmp_path):
    root = os.path.dirname(os.path.dirname(linetally.__file__))
    own = {name: value for name, value in os.environ.items() if name != "PYTHONPATH" and not name.startswith(("PYSPARK", "SPARK"))}
    command = [sys.executable, "-c", WITHOUT_PACKAGE, os.path.abspath(root)]
    done = subprocess.run(command, cwd=tmp_path, env=own, capture_output=True, text=True, timeout=300)
    assert "found [Row(doc_id=1, item_id=7" in done.stdout, done.stderr[-2000:]
