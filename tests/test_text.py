"""Column expressions: UTF-8 repair, the tokenizer rule and count rendering."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linetally.functions.text import decode_utf8, format_count, is_valid_utf8, parse_count, split_words

# Each case: a line and the words it must give.
TOKEN_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("", [""]),
    ("a\tb\nc", ["a", "b", "c"]),
    ("a\r\nb", ["a", "", "b"]),
    ("a\u000bb\fc", ["a", "b", "c"]),
    ("a b", ["a b"]),
    ("你　好", ["你　好"]),
    ("A a, a", ["A", "a,", "a"]),
    ("a  ", ["a"]),
    ("a\t\n", ["a"]),
    ("   ", []),
    ("a \u0085", ["a", "\u0085"]),
    (" x y ", [" x", "y "]),
    ("é é", ["é", "é"]),
]


def java_split(line: str) -> list[str]:
    """Brute force of the rule: split at each separator, drop trailing empties."""
    parts, current = [], []
    for ch in line:
        if ch in " \t\n\u000b\f\r":
            parts.append("".join(current))
            current = []
        else:
            current.append(ch)
    parts.append("".join(current))
    if line == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_tokenizer_cases(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(TOKEN_CASES)], "i int, line string")
    got = {r["i"]: r["w"] for r in df.select("i", split_words(F.col("line")).alias("w")).collect()}
    for i, (line, want) in enumerate(TOKEN_CASES):
        assert got[i] == want, line
        assert java_split(line) == want, line


def test_tokenizer_matches_brute_force_on_random_lines(spark):
    import random

    rng = random.Random(7)
    alphabet = ["a", "b", " ", "\t", "\n", "\u000b", "\f", "\r", " ", "　", ",", "\u0085"]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(lines)), "i int, line string")
    got = {r["i"]: r["w"] for r in df.select("i", split_words(F.col("line")).alias("w")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == java_split(line), repr(line)


def test_null_line_gives_no_words(spark):
    df = spark.createDataFrame([(None,)], "line string")
    assert df.select(F.explode(split_words(F.col("line")))).count() == 0


# Byte strings, some deliberately malformed, made up for the test.
BYTE_CASES = [
    bytes.fromhex("E4BDA0"),
    bytes.fromhex("61FF62"),
    b"",
    bytes.fromhex("EDA080"),  # an encoded surrogate
    bytes.fromhex("C080"),  # an overlong encoding
    bytes.fromhex("F09080"),  # a truncated sequence
    bytes.fromhex("E4BD"),
    bytes.fromhex("8080"),  # stray continuation bytes
    bytes.fromhex("F4908080"),
    bytes.fromhex("F09F9880"),
]


def test_decode_replaces_each_maximal_ill_formed_subsequence(spark):
    rows = [(i, b) for i, b in enumerate(BYTE_CASES)] + [(len(BYTE_CASES), None)]
    df = spark.createDataFrame(rows, "i int, v binary")
    got = {r["i"]: (r["line"], r["ok"]) for r in df.select("i", decode_utf8(F.col("v")).alias("line"), is_valid_utf8(F.col("v")).alias("ok")).collect()}
    for i, raw in enumerate(BYTE_CASES):
        expected = raw.decode("utf-8", "replace")
        try:
            raw.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert got[i] == (expected, valid), raw
    assert got[len(BYTE_CASES)] == (None, None)


@pytest.mark.parametrize(
    "word,count,text",
    [("a", 1, "(a,1)"), ("", 3, "(,3)"), ("a,", 2, "(a,,2)"), ("(x)", 10, "((x),10)"), ("é", 7, "(é,7)")],
)
def test_format_and_parse_round_trip(spark, word, count, text):
    df = spark.createDataFrame([(word, count)], "word string, cnt bigint")
    rendered = df.select(format_count(F.col("word"), F.col("cnt")).alias("t"))
    assert rendered.first()["t"] == text
    w, c = parse_count(F.col("t"))
    back = rendered.select(w.alias("w"), c.alias("c")).first()
    assert (back["w"], back["c"]) == (word, count)
