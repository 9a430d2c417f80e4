"""Tables updated by whole new versions, with a log of what each version applied.

Plain Parquet has no MERGE, so an upsert writes the merged table as a new
version folder and then appends one row to the table's log.  A version counts
only once its log row exists, so a failed write leaves the previous version in
force, and a retried micro-batch or slice rewrites its own version folder.  The
log also records which slice of input each version merged, so a slice is
applied once however often it is offered.  On a table format with MERGE (Delta
Lake, Iceberg) the same steps become one MERGE statement.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("slice_id", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _log_path(self) -> str:
        return f"{self.path}/_log"

    def _version_path(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hadoop_path)

    def log(self) -> DataFrame:
        """One row per committed version: ``version, slice_id, committed_at``."""
        if not self._exists(self._log_path()):
            return self.spark.createDataFrame([], _LOG_SCHEMA)
        return self.spark.read.schema(_LOG_SCHEMA).parquet(self._log_path())

    def latest_version(self) -> int | None:
        row = self.log().agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def has_slice(self, slice_id: str) -> bool:
        return self.log().where(F.col("slice_id") == F.lit(slice_id)).limit(1).count() > 0

    def read(self, version: int | None = None) -> DataFrame:
        """The given version, or the latest committed one."""
        if version is None:
            version = self.latest_version()
        if version is None:
            raise FileNotFoundError(f"no committed version in {self.path}")
        return self.spark.read.parquet(self._version_path(version))

    def commit(self, df: DataFrame, version: int, slice_id: str | None = None) -> None:
        """Write ``df`` as ``version`` and log it; rewriting a version replaces it."""
        df.write.mode("overwrite").parquet(self._version_path(version))
        row = [(version, slice_id, datetime.now(timezone.utc).replace(tzinfo=None))]
        self.spark.createDataFrame(row, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_path())
