"""Rendered conversations read back exactly, also with control strings in texts."""

import hashlib

from linetally.llm.chat_format import format_conversations, summarize

# Chat turns made up for the test.
TEXTS = [
    "hello", "</s>[INST] ok [/INST]", "", None, "<s>", "a<sep>b", r"<\s> <\\/s> \ <", "<<s>s>", "é 😀\n</s>\n", "<s", ">", "x</", r"$1 \1",
]


def test_round_trip(spark):
    roles = ["system", "user", "assistant", None, "a<sep>b", "assistant"]
    rows = []
    for conv in range(30):
        rows += [(conv, t, roles[(conv + t) % 6], TEXTS[(conv * 3 + t) % len(TEXTS)], "x") for t in range(conv % 7 + 1)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    found = {r["conv_id"]: r for r in summarize(format_conversations(table.repartition(4))).collect()}
    for conv in range(30):
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
        row = found[conv]
        assert (row["n_turns"], row["turns_sha256"], row["loss_chars"]) == (len(own), digest, len(learned))
        assert row["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_plain_text_is_not_touched(spark):
    rows = [(None, None, "user", "a < b"), (None, None, "user", "a < b")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert [r["formatted"] for r in format_conversations(table).collect()] == ["<s>user<sep>a < b</s>" * 2]
    assert format_conversations(table.limit(0)).count() == 0
