"""Render conversations as training text that reads back exactly, with a loss mask.

A turn is ``<s>role<sep>text</s>``.  Rendered text is parsed again with the grammar of the
template; where the turns found differ from the source, the control strings inside their
texts are escaped by one backslash after ``<``, which reading back takes away again.
Built-in column functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "<s>", "<sep>", "</s>"
LEARNED_ROLE = "assistant"

_CONTROL = r"<(\\*)(s|sep|/s)>"
_ESCAPED = r"<\\(\\*)(s|sep|/s)>"


def escape(text: Column) -> Column:
    """Mark control strings, and strings already marked, with one more backslash."""
    return F.regexp_replace(text, _CONTROL, r"<\\$1$2>")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, _ESCAPED, "<$1$2>")


def render(turns: Column) -> Column:
    """One text for an array of (role, text) turns."""
    return F.array_join(
        F.transform(turns, lambda t: F.concat(F.lit(OPEN), t["role"], F.lit(MIDDLE), t["text"], F.lit(CLOSE))), ""
    )


def parse(formatted: Column) -> Column:
    """The (role, text) turns of a rendered text: control strings split it, the rest is unescaped."""
    closed = F.split(formatted, CLOSE)
    parts = F.transform(F.slice(closed, 1, F.size(closed) - 1), lambda turn: F.split(F.substr(turn, F.lit(4)), MIDDLE, 2))
    return F.transform(
        parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(F.coalesce(F.get(p, F.lit(1)), F.lit(""))).alias("text"))
    )


def format_conversations(rows: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """Render each conversation of ``conv_id``, ``turn``, ``role``, ``text`` rows.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``: start and length, in characters,
    of each text of ``learned_role`` in ``formatted``.  Turns follow ``turn``, then role and
    text where it repeats or is null; null roles and texts are empty; rows with a null
    ``conv_id`` are one conversation.  Other columns are ignored.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    found = rows.select("conv_id", turn.alias("row")).groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    pair = F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text")))
    found = found.select("conv_id", pair.alias("turns"))

    whole = found.withColumn("plain", parse(render(F.col("turns"))) == F.col("turns"))
    written = F.when(F.col("plain"), F.col("turns")).otherwise(
        F.transform("turns", lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text")))
    )
    whole = whole.select("conv_id", "turns", written.alias("written"))
    whole = whole.withColumn("formatted", render(F.col("written")))
    before = F.lit(len(OPEN) + len(MIDDLE))
    frame = before + len(CLOSE)
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(s: Column, t: Column) -> Column:
        role, text = F.char_length(t["role"]), F.char_length(t["text"])
        span = F.array(F.struct((s["at"] + before + role).alias("start"), text.alias("length")))
        spans = F.when(t["role"] == learned_role, F.concat(s["spans"], span)).otherwise(s["spans"])
        return F.struct((s["at"] + frame + role + text).alias("at"), spans.alias("spans"))

    exact = F.assert_true(parse(F.col("formatted")) == F.col("turns"), F.lit("a conversation does not read back"))
    return whole.where(exact.isNull()).select(
        "conv_id", "formatted", F.aggregate("written", state, step)["spans"].alias("loss_spans")
    )


def summarize(formatted: DataFrame) -> DataFrame:
    """Digests of rendered conversations, read back from ``formatted`` and ``loss_spans``."""
    formatted = formatted.withColumn("turns", parse(F.col("formatted")))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["length"])))
    return formatted.withColumn("learned", F.array_join(learned, "")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
