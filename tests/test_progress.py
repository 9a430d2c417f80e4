"""The endless job: its numbers, a clean stop and going on after it."""

import collections
import threading

from linetally.__main__ import endless, jobs, parse
from linetally.sources.tables import DIM_SNAPSHOT_SCHEMA
from linetally.streaming.progress import read_records, total_progress
from test_streaming import write_lines


def test_endless_job_stops_and_goes_on(spark, tmp_path):
    source, store, output = (str(tmp_path / name) for name in ("in", "store", "out"))
    spark.createDataFrame([("a b a", "string", "1"), ("", "string", "1")], DIM_SNAPSHOT_SCHEMA).write.parquet(store)
    args = parse(["endless", "--folder", source, "--store", store, "--output", output, "--every", "1 second"])

    def run(batches):
        """Run in the background until so many progress rows exist, then stop."""
        stop = threading.Event()
        job = threading.Thread(target=endless, args=(spark, args, stop))
        job.start()
        while job.is_alive() and len(list((tmp_path / "out" / "progress").glob("batch=*/_SUCCESS"))) < batches:
            job.join(0.5)
        assert job.is_alive()
        stop.set()
        job.join()

    write_lines(spark, source, ["a b a", "x", None, ""], 0, copies=2)
    run(1)
    assert tuple(total_progress(spark, output).first()) == (4, 2, 2, 4)
    write_lines(spark, source, ["a b a", "x y"], 4)
    run(2)
    assert tuple(total_progress(spark, output).first()) == (6, 3, 3, 7)
    records = collections.Counter(bytes(row["value"]).decode() for row in read_records(spark, output).collect())
    assert records == collections.Counter(["(a,1)", "(a,2)", "(a,3)", "(a,4)", "(b,1)", "(b,2)", "(,1)"])


def test_every_job_has_a_command():
    assert {"filtered_word_count", "output_repair", "topic_scan", "word_count_progress_stream"} <= set(jobs())
    assert parse(["word_totals", "/data", "--output", "/out"]).data_dir == "/data"
