"""Run one job over a data folder, or the endless job over a topic.

    python -m linetally word_totals /data/dump --output /data/word_totals
    spark-submit --py-files linetally.zip linetally/__main__.py filtered_word_count /data/dump --output /data/out
    python -m linetally endless --kafka broker:9092 --topic lines --output-topic counts \\
        --store /data/dim_snapshot.parquet --output /data/live

A job's result is written as Parquet to ``--output``, below which nothing else is written.
Jobs that publish records also keep their own copy below ``spark.checkpoint.dir``.

The endless job runs until the process is told to end (SIGTERM or Ctrl-C) and goes on from
there when it is started again with the same ``--output``.  It prints a line for each
micro-batch: messages read, kept and rejected, and tokens counted.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import SparkSession

from linetally.operators.allowlist import allowed_keys
from linetally.plans import allowlist, archive, continuation, dimension, restatement, resume, topic, wordcount
from linetally.session import build_session
from linetally.sources.tables import DIM_SNAPSHOT_SCHEMA
from linetally.sources.topic import kafka_options
from linetally.streaming import jobs as streams
from linetally.streaming import progress

JOB_MODULES = (wordcount, topic, dimension, resume, allowlist, continuation, archive, restatement, streams, progress)


def jobs() -> dict[str, Callable]:
    """Every function of the job modules that turns a session and a data folder into a table."""
    found = {}
    for module in JOB_MODULES:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            first, rest = list(signature.parameters)[:2], list(signature.parameters.values())[2:]
            optional = all(parameter.default is not parameter.empty for parameter in rest)
            own = function.__module__ == module.__name__ and signature.return_annotation == "DataFrame"
            if own and first == ["spark", "data_dir"] and optional:
                found[name] = function
    return found


def endless(spark: SparkSession, args: argparse.Namespace, stop=None) -> None:
    """Count the words of a topic without end, or until ``stop`` is set."""
    if args.kafka:
        source = streams.TopicSource(None, fmt="kafka", options=kafka_options(args.kafka, args.topic), topic=args.topic)
    else:
        source = streams.TopicSource(args.folder, topic=args.topic)
    kafka = {"kafka.bootstrap.servers": args.kafka, "topic": args.output_topic} if args.output_topic else None
    keys = allowed_keys(spark.read.schema(DIM_SNAPSHOT_SCHEMA).parquet(args.store))
    writer = progress.watched_word_count_query(
        spark, source, keys, args.output, f"{args.output}/checkpoint", kafka, lambda *batch: print(*batch, flush=True)
    )
    progress.run_until_stopped(writer, stop or progress.stop_on_signals(), args.every)


def parse(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="linetally", description="Run one job over a data folder, or the endless job.")
    commands = parser.add_subparsers(dest="job", required=True, metavar="job")
    live = commands.add_parser("endless", help="count the words of a topic until told to stop")
    where = live.add_mutually_exclusive_group(required=True)
    where.add_argument("--kafka", help="servers of the topic")
    where.add_argument("--folder", help="folder of record files; new files are new messages")
    live.add_argument("--topic", default=streams.INPUT_TOPIC)
    live.add_argument("--store", required=True, help="dump of the store that holds the allow-list")
    live.add_argument("--output", required=True, help="folder for records, progress and the checkpoint")
    live.add_argument("--output-topic", help="publish records to this Kafka topic instead")
    live.add_argument("--every", default="10 seconds", help="time between micro-batches")
    for name, function in sorted(jobs().items()):
        job = commands.add_parser(name, help=inspect.getdoc(function).splitlines()[0].replace("%", "%%"))
        job.add_argument("data_dir", help="folder holding topic_records.parquet and the store tables")
        job.add_argument("--output", required=True, help="folder for the job's result (Parquet)")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse(argv)
    spark = build_session()
    if args.job == "endless":
        endless(spark, args)
    else:
        jobs()[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
