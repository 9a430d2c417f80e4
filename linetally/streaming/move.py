"""Moving a word count to a new checkpoint, for instance to change its number of partitions.

Spark fixes a stream's number of state partitions in its checkpoint.  To change it, stop the
query, copy its state to a new checkpoint and start it there: the state is read as a table and
dealt out anew.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.session import path_exists


def state_table(spark: SparkSession, checkpoint: str, name: str) -> DataFrame | None:
    """The state variable ``name`` of the query checkpointed at ``checkpoint``, as of its last
    finished micro-batch; None if it keeps no such state."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    for row in operators.select("operatorId", "operatorProperties").distinct().collect():
        variables = json.loads(row["operatorProperties"] or "{}").get("stateVariables", [])
        if name in (variable["stateName"] for variable in variables):
            reader = spark.read.format("statestore").option("operatorId", row["operatorId"]).option("stateVarName", name)
            return reader.load(checkpoint)
    return None


def move_state(spark: SparkSession, old: str, new: str) -> None:
    """Let a query that starts with checkpoint ``new`` go on from the state in checkpoint ``old``.

    Stop the old query first, and not within a micro-batch: one that had written its output
    without finishing would be counted again.  ``run_until_idle`` ends between two.
    """
    counts = state_table(spark, old, "counts")
    words = counts.select(F.col("user_map_key.word").alias("word"), F.col("user_map_value.cnt").alias("cnt"))
    words.write.parquet(f"{new}/carried/counts")
    seen = state_table(spark, old, "seen")
    if seen is not None:
        seen.select("key.*", "value.bits").write.parquet(f"{new}/carried/seen")


def carried_state(spark: SparkSession, checkpoint: str) -> tuple[DataFrame | None, DataFrame | None]:
    """Counts and seen messages that ``move_state`` left for ``checkpoint``; None where there are none."""
    folders = (f"{checkpoint}/carried/{name}" for name in ("counts", "seen"))
    counts, seen = (spark.read.parquet(folder) if path_exists(spark, folder) else None for folder in folders)
    return counts, seen


def kafka_positions(spark: SparkSession, checkpoint: str) -> str:
    """Where the Kafka stream checkpointed at ``checkpoint`` stopped, as its successor's ``startingOffsets``."""
    finished = spark.read.format("binaryFile").load(f"{checkpoint}/commits").select("path").collect()
    last = max(int(row["path"].rsplit("/", 1)[1]) for row in finished)
    # The file holds a version, the settings of the micro-batch, then the end offsets of each source.
    return spark.read.text(f"{checkpoint}/offsets/{last}", wholetext=True).first()[0].splitlines()[2]
