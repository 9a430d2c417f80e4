"""Sources and sinks: Kafka options, store client factories, versioned tables, record files."""

from __future__ import annotations

import pickle

import pytest

from linetally.sources.store import RedisClientFactory
from linetally.sources.topic import OUTPUT_SCHEMA, kafka_options, read_output, write_records
from linetally.sources.versioned import VersionedTable
from linetally.streaming.jobs import TopicSource


def test_kafka_options_start_from_the_earliest_offset():
    options = kafka_options("broker:9092", "lines.raw", group_id_prefix="wordcount")
    assert options == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "lines.raw",
        "startingOffsets": "earliest",
        "groupIdPrefix": "wordcount",
    }
    source = TopicSource(None, fmt="kafka", options=options)
    assert source.fmt == "kafka" and source.options["subscribe"] == "lines.raw"


def test_redis_factory_pickles_and_imports_lazily():
    factory = pickle.loads(pickle.dumps(RedisClientFactory("localhost", 6379)))
    assert (factory.host, factory.port, factory.db) == ("localhost", 6379, 0)
    try:
        __import__("redis")
    except ImportError:
        with pytest.raises(ImportError):
            factory()


def test_records_round_trip_through_a_folder(spark, tmp_path):
    # Made-up records, including empty and non-ASCII payloads.
    rows = [(b"(a,1)", b"(a,1)"), (b"", b""), ("(é,2)".encode(), "(é,2)".encode())]
    df = spark.createDataFrame(rows, OUTPUT_SCHEMA)
    write_records(df, str(tmp_path / "out"))
    back = sorted((bytes(r["key"]), bytes(r["value"])) for r in read_output(spark, str(tmp_path / "out")).collect())
    assert back == sorted(rows)


def test_versioned_table_commits_and_rewrites(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.latest_version() is None and table.log().count() == 0
    table.commit(spark.createDataFrame([("a", 1)], "word string, cnt bigint"), 0, "initial")
    table.commit(spark.createDataFrame([("a", 2)], "word string, cnt bigint"), 1, "slice-1")
    table.commit(spark.createDataFrame([("a", 3)], "word string, cnt bigint"), 1, "slice-1")
    assert table.latest_version() == 1
    assert table.has_slice("slice-1") and not table.has_slice("slice-2")
    assert [tuple(r) for r in table.read().collect()] == [("a", 3)]
    assert [tuple(r) for r in table.read(0).collect()] == [("a", 1)]


def test_command_line_runner_writes_a_job_result(spark, smallest, tmp_path):
    from linetally.__main__ import main
    from linetally.plans.wordcount import word_totals

    main(["word_totals", smallest, "--output", str(tmp_path / "totals")])
    written = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "totals")).collect())
    assert written == sorted(tuple(r) for r in word_totals(spark, smallest).collect())
