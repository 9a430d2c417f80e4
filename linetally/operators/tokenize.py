"""Lines to words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.text import split_words


def tokenize(
    lines: DataFrame,
    line: str = "line",
    keep: tuple[str, ...] = ("partition", "offset"),
    with_position: bool = True,
) -> DataFrame:
    """One row per word of every non-null line: ``keep`` columns, ``pos``
    (0-based position in the line, if asked), ``word`` and the weight ``n`` = 1."""
    words = split_words(F.col(line))
    if with_position:
        exploded = lines.select(*keep, F.posexplode(words).alias("pos", "word"))
        exploded = exploded.withColumn("pos", F.col("pos").cast("bigint"))
    else:
        exploded = lines.select(*keep, F.explode(words).alias("word"))
    return exploded.withColumn("n", F.lit(1).cast("bigint"))


def words_of(lines: DataFrame, line: str = "line") -> DataFrame:
    """Only the ``word`` column of every token, for counting."""
    return lines.select(F.explode(split_words(F.col(line))).alias("word"))
