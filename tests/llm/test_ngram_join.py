"""The set join against a brute-force comparison of all pairs."""

import random

import numpy as np

from linetally.llm.ngram_join import _index, block_codes, link_similar
from linetally.llm.set_classes import bitmap, classes, likely_classes


def _expected(rows, size=4, percent=85):
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        grams = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
        sets[key] = grams
    label = {key: key for key in sets}

    def find(x):
        while label[x] != x:
            x = label[x]
        return x

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                label[y] = x
    return {(key, len(sets[key]), find(key)) for key in sets}


def test_matches_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one two"), (4, "ONE  two"), (5, "one two three"), (6, "x " * 500)]
    shared = rng.choices(vocabulary, k=30)
    for group in range(25):
        base = rng.choices(vocabulary, k=rng.choice([5, 20, 80, 300])) + (shared if group % 2 else [])
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 30))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as node", "2 as component")
    found = {tuple(r) for r in link_similar(docs.repartition(3)).collect()}
    assert found == _expected(rows)


def test_empty_table_and_null_ids(spark):
    assert link_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(None, "a b c d e"), (7, "a b c d e"), (7, "a b c d e"), (None, None)]
    found = link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, found)) == sorted(
        [
            "Row(doc_id=None, n_shingles=2, component_id=7)",
            "Row(doc_id=7, n_shingles=2, component_id=7)",
            "Row(doc_id=7, n_shingles=2, component_id=7)",
            "Row(doc_id=None, n_shingles=0, component_id=None)",
        ]
    )


def test_sets_are_built_three_times(spark, monkeypatch):
    """To find the shared lists, to describe the sets with their lists, and to compare what is left."""
    rows = [(i, " ".join(f"w{j}" for j in range(i % 3, 40))) for i in range(12)] + [(None, None), (12, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    passes, kind = [], type(docs)
    run = kind.mapInArrow
    monkeypatch.setattr(kind, "mapInArrow", lambda df, *rest: passes.append(df.columns) or run(df, *rest))
    found = {tuple(r) for r in link_similar(docs).collect()}
    assert found == _expected(rows[:-2]) | {(None, 0, None), (12, 0, 12)}
    assert len(passes) == 3, passes


def test_copies_of_a_set_are_in_its_lists_once(spark):
    rows = [(1, 7, [1, 2]), (2, 7, None), (3, 7, [1, 2]), (4, 8, [2]), (5, 9, []), (6, None, [])]
    described = spark.createDataFrame(rows, "doc_id long, node long, codes array<long>").repartition(3)
    assert sorted(map(tuple, _index(described).collect())) == [(1, 7), (2, 7), (2, 8)]


def _group(rng, copies, words, changes, vocabulary):
    base = rng.choices(vocabulary, k=words)
    for _ in range(copies):
        copy = list(base)
        for _ in range(rng.randint(*changes)):
            copy[rng.randrange(words)] = rng.choice(vocabulary)
        yield " ".join(copy)


def test_copies_around_the_threshold_in_pieces(spark, monkeypatch):
    """Hundreds of copies of one text, most of them less similar to each other than to it."""
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows = list(enumerate(_group(rng, 250, 120, (0, 5), vocabulary)))
    expected = _expected(rows)
    assert 1 < len({x[2] for x in expected}) < len(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {tuple(r) for r in link_similar(docs).collect()} == expected
    monkeypatch.setattr("linetally.llm.set_classes.TASK_NUMBERS", 6_000)
    assert {tuple(r) for r in link_similar(docs).collect()} == expected


def test_similar_sets_agree_on_a_block():
    rng = np.random.default_rng(5)
    for percent in (80, 85, 50):
        for size in [*range(2, 40), 100, 333]:
            for _ in range(20):
                pool = rng.integers(0, 2**64, 2 * size, dtype=np.uint64)
                # As many members of their own as two similar sets can have.
                differ = (100 - percent) * size // 100
                own = int(rng.integers(0, differ + 1))
                first = np.sort(pool[:size])
                second = np.sort(np.r_[pool[: size - differ], pool[size : size + own]])
                both = size - differ
                if 100 * both < percent * (size + own):
                    continue
                codes, owner = block_codes([first, second], percent)
                assert len(first) == len(second) == both or np.intersect1d(codes[owner == 0], codes[owner == 1]).size


def test_classes_match_all_pairs():
    rng = np.random.default_rng(6)
    for _ in range(30):
        bases = rng.integers(0, 2**64, (3, 60), dtype=np.uint64)
        sets = []
        for _ in range(40):
            base = bases[rng.integers(0, 3)]
            left = base[rng.random(60) > rng.random() * 0.25]
            sets.append(np.unique(np.r_[left, rng.integers(0, 2**64, rng.integers(0, 4), dtype=np.uint64)]))
        texts = [(i, " ".join(map(str, s))) for i, s in enumerate(sets)]
        expected = {key: head for key, _, head in _expected(texts, size=1)}
        found = classes(sets, 85)
        assert len({(found[i], expected[i]) for i in expected}) == len(set(found)) == len(set(expected.values()))
        likely = likely_classes([np.frombuffer(bitmap(s), np.uint64) for s in sets], np.array([len(s) for s in sets]), 85)
        assert len(set(zip(found, likely, strict=True))) == len(set(found))
