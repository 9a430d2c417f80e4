"""A table that changes a few rows at a time: only the parts that hold them are written anew.

Rows belong to parts by a hash of their key.  A merge reads and writes the parts that its rows
fall into; a small file then names, for every part, the version that wrote it last.  A merge
counts once that file exists, so a failed one leaves the table as it was, and repeating it
replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.joins import broadcast_if_small
from linetally.session import list_names, read_text, write_text

# A table of many millions of rows needs more.
PARTS = 64


class PartedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str, key: tuple[str, ...], parts: int = PARTS):
        self.spark, self.path, self.schema, self.key = spark, path.rstrip("/"), schema, key
        self.parts = parts

    def _index(self, version: int) -> str:
        return f"{self.path}/index/{version}"

    def latest_version(self) -> int | None:
        return max(map(int, list_names(self.spark, f"{self.path}/index")), default=None)

    def versions(self, version: int) -> list[int]:
        """For each part the version that wrote it last, as of ``version``; -1 for parts without rows."""
        return list(map(int, read_text(self.spark, self._index(version)).split(",")))

    def _read(self, versions: list[int], parts: list[int]) -> DataFrame:
        paths = [f"{self.path}/data/version={versions[part]}/part={part}" for part in parts if versions[part] >= 0]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of a version, or as of the latest one."""
        version = self.latest_version() if version is None else version
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        versions = self.versions(version)
        return self._read(versions, list(range(len(versions))))

    def merge(self, rows: DataFrame, version: int, before: int | None) -> None:
        """Insert ``rows``, or replace those with the same key, on top of version ``before``."""
        versions = [-1] * self.parts if before is None else self.versions(before)
        part = F.pmod(F.xxhash64(*self.key), F.lit(len(versions))).cast("int")
        # Written first: the rows may come from a stream, which must run only once.
        changes = f"{self.path}/changes/version={version}"
        rows.withColumn("part", part).write.mode("overwrite").parquet(changes)
        changed = rows.sparkSession.read.schema(f"{self.schema}, part int").parquet(changes)
        touched = sorted(row["part"] for row in changed.select("part").distinct().collect())
        new_keys = broadcast_if_small(changed.select(*self.key), list(self.key))
        same = [F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in self.key]
        kept = self._read(versions, touched).alias("old").join(new_keys.alias("new"), same, "left_anti")
        merged = kept.withColumn("part", part).unionByName(changed)
        merged.repartition("part").write.mode("overwrite").partitionBy("part").parquet(f"{self.path}/data/version={version}")
        for number in touched:
            versions[number] = version
        write_text(self.spark, self._index(version), ",".join(map(str, versions)))
