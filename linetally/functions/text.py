"""Column expressions for message text.

All but ``words_of`` are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six characters that separate words: space, tab, line feed, vertical tab,
# form feed and carriage return (U+0020, U+0009, U+000A to U+000D).  No other
# character splits; non-breaking and ideographic spaces stay inside words.
SEPARATORS = " \t\n\u000b\f\r"
SEPARATOR_PATTERN = "[ \\t\\n\\x0B\\f\\r]"


def decode_utf8(value: Column) -> Column:
    """UTF-8 bytes to text, replacing each maximal ill-formed subsequence by U+FFFD.

    Valid bytes are kept unchanged (no normalization or trimming); zero bytes give
    the empty string and a null value (a tombstone) gives null.
    """
    return F.make_valid_utf8(value.cast("string"))


def is_valid_utf8(value: Column) -> Column:
    """True when the bytes are well-formed UTF-8 (null for null)."""
    return F.is_valid_utf8(value.cast("string"))


def split_words(line: Column) -> Column:
    """The words of a line, split at each separator character.

    Leading and inner empty words are kept, trailing ones are dropped: ``"a  b"``
    gives ``a, "", b`` and ``"a  "`` gives ``a``.  An empty line gives one empty
    word and a line of separators only gives none.  Spark's ``split`` keeps
    trailing empty strings, so trailing separators are trimmed first.
    """
    trimmed = F.rtrim(line, F.lit(SEPARATORS))
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, SEPARATOR_PATTERN, -1))
    )


def words_of(line: str) -> list[str]:
    """The words of one Python string, as ``split_words`` has them."""
    trimmed = line.rstrip(SEPARATORS)
    if not trimmed:
        return [] if line else [""]
    for separator in SEPARATORS[1:]:
        trimmed = trimmed.replace(separator, " ")
    return trimmed.split(" ")


def format_count(word: Column, count: Column) -> Column:
    """The text ``(word,count)``, with no escaping and the count in plain decimal."""
    return F.concat(F.lit("("), word, F.lit(","), count.cast("string"), F.lit(")"))


def to_bytes(text: Column) -> Column:
    """The UTF-8 bytes of a text."""
    return text.cast("binary")


def parse_count(text: Column) -> tuple[Column, Column]:
    """Split a rendered ``(word,count)`` into the word and the count.

    The word is everything between the first ``(`` and the last comma, so
    ``(a,,3)`` gives the word ``a,``.
    """
    tail = F.substring_index(text, ",", -1)
    word = text.substr(F.lit(2), F.length(text) - F.length(tail) - F.lit(2))
    count = F.rtrim(tail, F.lit(")")).cast("bigint")
    return word, count
