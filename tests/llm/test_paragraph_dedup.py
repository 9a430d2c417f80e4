"""Repeated paragraphs against a comparison of all pairs."""

import random

from linetally.llm.paragraph_dedup import find_repeats


def test_matches_all_pairs(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(3000)]
    shared = [rng.choices(words, k=60) for _ in range(8)]
    texts = [None, "", "\n\n", "short line only"]
    for _ in range(60):
        lines = [" ".join(rng.choices(words, k=rng.randint(1, 50))) for _ in range(4)]
        passage = list(rng.choice(shared))
        if rng.random() < 0.5:
            passage[rng.randrange(60)] = "changed"
        lines.insert(rng.randrange(5), " ".join(passage))
        texts.append("\n".join(lines))
    lone = " ".join(words[:20])
    texts.append(f"{lone}\n{lone}")
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")

    places = []
    for doc, text in enumerate(texts):
        for line, own in enumerate((text or "").lower().split("\n")):
            own = own.split()
            if len(own) >= 10:
                places.append((doc, line, {tuple(own[i : i + 5]) for i in range(len(own) - 4)}))
    expected = set()
    for doc, line, own in places:
        if any(d != doc and len(own & x) >= 0.8 * len(own | x) for d, _, x in places):
            expected.add((doc, line))
    rows = find_repeats(docs.repartition(3)).collect()
    assert {(r["doc_id"], r["paragraph"]) for r in rows} == expected
    kept = [r for r in rows if not r["removed"]]
    assert len(kept) == len({r["cluster"] for r in rows}) and all(r["doc_id"] == r["kept_doc_id"] for r in kept)


def test_many_variants_of_one_passage(spark):
    rng = random.Random(3)
    # Variants are like the passage, but hardly like each other.
    passage = [f"w{i}" for i in range(120)]
    texts = [passage]
    for i in range(300):
        own = list(passage)
        for at in rng.sample(range(5, 115, 5), 2):
            own[at] = f"changed{i}"
        texts.append(own)
    sets = [{tuple(own[i : i + 5]) for i in range(116)} for own in texts]
    cluster = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b in range(a):
            if cluster[a] != cluster[b] and len(x & sets[b]) >= 0.8 * len(x | sets[b]):
                low, high = sorted((cluster[a], cluster[b]))
                cluster = [low if c == high else c for c in cluster]
    docs = spark.createDataFrame([(i, " ".join(own)) for i, own in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["kept_doc_id"] for r in find_repeats(docs).collect()}
    assert found == {i: c for i, c in enumerate(cluster) if cluster.count(c) > 1}


def test_empty_table(spark):
    assert find_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
