"""Reading and writing topic records.

A topic is read either from Kafka or from files that hold records in the broker's
record schema (a dump of the topic).  The schema is always declared, never
inferred.  Readers start from the earliest offset and use no event-time
watermark, so late timestamps are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The record schema of Spark's Kafka source; topic dumps use the same columns.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Output records carry only a key and a value, both UTF-8 bytes.
OUTPUT_SCHEMA = T.StructType(
    [T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())]
)

RECORD_COLUMNS = [field.name for field in RECORD_SCHEMA.fields]


def kafka_options(
    bootstrap_servers: str, topic: str, group_id_prefix: str | None = None
) -> dict[str, str]:
    """Options that subscribe a Kafka reader to ``topic`` from its earliest offset.

    Spark keeps the consumed offsets in the query's checkpoint, so a group id is
    not needed for progress; a prefix only makes the consumers easy to find.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    if group_id_prefix:
        options["groupIdPrefix"] = group_id_prefix
    return options


def read_records(
    spark: SparkSession,
    path: str | None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read all records of a topic as a batch DataFrame with ``RECORD_SCHEMA``."""
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("startingOffsets", "earliest")
        options.setdefault("endingOffsets", "latest")
        return spark.read.format("kafka").options(**options).load().select(*RECORD_COLUMNS)
    reader = spark.read.schema(RECORD_SCHEMA).format(fmt).options(**options)
    return reader.load(path).select(*RECORD_COLUMNS)


def stream_records(
    spark: SparkSession,
    path: str | None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a topic as an unbounded stream from its earliest offset.

    For files, ``path`` is a folder; new files appearing in it are new records.
    ``file_glob`` keeps only matching file names, ``max_files_per_trigger``
    bounds each micro-batch.
    """
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("startingOffsets", "earliest")
        return spark.readStream.format("kafka").options(**options).load().select(*RECORD_COLUMNS)
    if file_glob:
        options["pathGlobFilter"] = file_glob
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    reader = spark.readStream.schema(RECORD_SCHEMA).format(fmt).options(**options)
    return reader.load(path).select(*RECORD_COLUMNS)


def of_topic(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic; the predicate reaches the file scan."""
    return records.where(F.col("topic") == F.lit(topic))


def write_records(
    records: DataFrame,
    path: str | None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Write ``key``/``value`` records to a folder, or to a Kafka topic.

    For Kafka pass ``kafka.bootstrap.servers`` and ``topic`` in ``options``.
    """
    options = dict(options or {})
    if fmt == "kafka":
        records.select("key", "value").write.format("kafka").options(**options).save()
        return
    records.write.format(fmt).options(**options).mode("errorifexists").save(path)


def read_output(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read back records written by ``write_records`` to a folder."""
    return spark.read.schema(OUTPUT_SCHEMA).format(fmt).load(path)
