"""Passages shared word for word, against a comparison of all windows."""

import random

from linetally.llm.paragraph_dedup import find_repeats


def test_finds_passages_inside_longer_lines_and_across_lines(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    shared = [rng.choices(words, k=k) for k in (49, 50, 51, 70, 130)]
    common_line = " ".join(rng.choices(words, k=12))
    texts = [None, "", " ".join(["again"] * 300), "x " + " ".join(["again"] * 200)]
    for i in range(60):
        passage = list(shared[i % 5])
        if i % 3 == 0:
            passage[rng.randrange(10, 49)] += "\n"
        own = [rng.choices(words, k=rng.randint(0, 80)) for _ in range(2)]
        texts.append(f"{common_line}\n" + " ".join(own[0] + passage + own[1]))
    texts.append(" ".join(shared[3] + ["between"] + shared[3]))
    docs = spark.createDataFrame([*enumerate(texts), *enumerate(texts[:9]), (None, texts[-1])], "doc_id long, text string")

    places = {}
    for doc, text in enumerate(texts):
        own = (text or "").split()
        for at in range(len(own) - 49):
            places.setdefault(tuple(own[at : at + 50]), []).append((doc, at))
    expected = {}
    for found in places.values():
        if len({doc for doc, _ in found}) > 1:
            expected |= dict.fromkeys(found, min(found))
    rows = [r for r in find_repeats(docs.repartition(3)).collect() if r["first_word"] is not None]
    got = {(r["doc_id"], r["first_word"] + i): r for r in rows for i in range(r["n_words"] - 49)}
    assert len(got) == sum(r["n_words"] - 49 for r in rows)
    # Words that go on repeating are covered once.
    assert {p for p in got if p[0] in (2, 3)} == {(2, 0), (3, 1)} | {p for p in expected if p == (3, 0)}
    assert {p: r["kept_doc_id"] for p, r in got.items() if p[0] > 3} == {p: k[0] for p, k in expected.items() if p[0] > 3}
    assert all(r["removed"] == (expected[p] != p) for p, r in got.items())
    kept = {r["cluster"]: r for r in rows if not r["removed"]}
    assert len(kept) == sum(not r["removed"] for r in rows) and {r["cluster"] for r in rows} == set(kept)
    for r in rows:
        own, whole = ((texts[x["doc_id"]]).split()[x["first_word"] :][: x["n_words"]] for x in (r, kept[r["cluster"]]))
        assert f" {' '.join(own)} " in f" {' '.join(whole)} "
        before = texts[r["doc_id"]].split(own[0])[0] if r["first_word"] == 0 else None
        assert before is None or r["paragraph"] == before.count("\n")
