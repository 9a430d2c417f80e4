"""The input tables of a data folder, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from linetally.sources.topic import read_records

# A dump of the key-value store: whole lines as keys.
DIM_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("dim_key", T.StringType()),
        T.StructField("key_type", T.StringType()),
        T.StructField("dim_value", T.StringType()),
    ]
)

# Change events of the store, in the order they were received.
DIM_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("dim_key", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("key_type", T.StringType()),
        T.StructField("dim_value", T.StringType()),
    ]
)

# Offset commits of consumer groups.
GROUP_OFFSETS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

# Records the job published earlier, as read back from its output topic.
PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# The topic the word-count job consumes and the consumer group it commits as.
INPUT_TOPIC = "lines.raw"
JOB_GROUP = "wordcount-main"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def stream_location(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter for reading table ``name`` as a file stream.

    A table stored as a folder of part files streams that folder; a table
    stored as one file streams the data folder, keeping only that file's name.
    """
    path = table_path(data_dir, name)
    if is_directory(spark, path):
        return path, None
    return data_dir, f"{name}.parquet"


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, table_path(data_dir, "topic_records"))


def topic_records_later(spark: SparkSession, data_dir: str) -> DataFrame:
    """A later dump of the same topic; it may repeat messages of the earlier one."""
    return read_records(spark, table_path(data_dir, "topic_records_later"))


def output_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(table_path(data_dir, "output_records"))


def dim_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DIM_SNAPSHOT_SCHEMA).parquet(table_path(data_dir, "dim_snapshot"))


def dim_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DIM_CHANGES_SCHEMA).parquet(table_path(data_dir, "dim_changes"))


def group_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(GROUP_OFFSETS_SCHEMA).parquet(table_path(data_dir, "group_offsets"))
