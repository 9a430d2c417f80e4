"""Quality counts against plain Python, and the likelihood test on held-back texts."""

import random
import re
from collections import Counter

from linetally.llm.quality import judge_quality

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def _expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(text.count(x) for x in "#*$%&|<>")
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed)


def test_counts_and_verdicts(spark):
    rng = random.Random(1)
    good, junk = [f"good{i}" for i in range(80)], [f"$junk{i}%" for i in range(80)]
    texts = [None, "", " \t\n", "a\u00a0b é\x0bc\x1cd", "x y z " * 40, "a a a a", "same\nsame \nsame\n\n \nsame", "#*$%&|<>"]
    texts += [" \n".join(rng.choices("a b c d e".split(), k=rng.randint(1, 60))) for _ in range(40)]
    clean = range(len(texts), len(texts) + 60)
    texts += [" ".join(rng.choices(good, k=200)) for _ in clean]
    bad = range(len(texts), len(texts) + 60)
    texts += [" ".join(rng.choices(junk, k=200)) for _ in bad]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "null id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string")
    trusted = spark.createDataFrame([(i,) for i in clean if i % 2] + [(None,)], "doc_id long")
    found = {r["doc_id"]: r for r in judge_quality(docs, trusted).collect()}
    assert len(found) == len(rows)
    for i, text in enumerate(texts):
        assert tuple(found[i][c] for c in COUNTS) == _expected(text), text
    assert all(found[i]["kept"] for i in clean if not found[i]["base_failed"])
    assert not any(found[i]["kept"] for i in bad)
    assert not found[0]["kept"] and found[0]["ratio"] is None


def test_keeps_good_texts_unlike_the_trusted_ones(spark):
    rng = random.Random(2)
    rows, trusted, junk = [], [], set()
    for language, share in (("en", 0.5), ("de", 0.05), (None, 0.5)):
        usual, rare = [f"{language}{i}" for i in range(300)], [f"{language}-rare{i}" for i in range(3000)]
        for i in range(200):
            bad = i % 10 == 0
            words = [f"{language}$junk{i}" for i in range(50)] if bad else usual
            # Every good text has words that few others have.
            text = rng.choices(words, k=150) + ([] if bad else rng.choices(rare, k=50))
            if bad:
                junk.add(len(rows))
            elif rng.random() < share:
                trusted.append((len(rows),))
            rows.append((len(rows), " ".join(text), language))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = judge_quality(docs, spark.createDataFrame(trusted, "doc_id long"), language_column="lang")
    assert {r["doc_id"] for r in judged.where("not kept").collect()} == junk


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert judge_quality(docs, spark.createDataFrame([], "doc_id long")).count() == 0
