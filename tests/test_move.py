"""State that follows the input, and its move to another number of partitions."""

import collections

from linetally.operators.allowlist import allowed_keys
from linetally.sources.tables import DIM_SNAPSHOT_SCHEMA
from linetally.streaming.jobs import TopicSource, run_until_idle, running_counts_query
from linetally.streaming.move import kafka_positions, move_state, state_table
from test_streaming import pairs, write_lines


def _keys(spark, *lines):
    return allowed_keys(spark.createDataFrame([(line, "string", "1") for line in lines], DIM_SNAPSHOT_SCHEMA))


def test_a_small_batch_writes_only_its_own_words(spark, tmp_path):
    source, out, ckpt = (str(tmp_path / name) for name in ("in", "out", "ckpt"))
    many = " ".join(f"w{i}" for i in range(5000))
    keys = _keys(spark, many, "w7 w8 new")
    write_lines(spark, source, [many], 0)
    run_until_idle(running_counts_query(spark, TopicSource(source), keys, out, ckpt, as_records=False))
    write_lines(spark, source, ["w7 w8 new"], 1)
    query = run_until_idle(running_counts_query(spark, TopicSource(source), keys, out, ckpt, as_records=False))
    changed = [p.stateOperators for p in query.recentProgress if p.numInputRows]
    assert [sum(operator.numRowsUpdated for operator in batch) for batch in changed] == [4]  # three words, one bitmap
    assert state_table(spark, ckpt, "counts").count() == 5001


def test_repeats_cost_bits(spark, tmp_path):
    source, out, ckpt = (str(tmp_path / name) for name in ("in", "out", "ckpt"))
    write_lines(spark, source, ["a"] * 3000, 0, copies=2)
    run_until_idle(running_counts_query(spark, TopicSource(source), _keys(spark, "a"), out, ckpt, as_records=False))
    assert pairs(spark.read.parquet(out)) == collections.Counter(("a", i + 1) for i in range(3000))
    seen = state_table(spark, ckpt, "seen").selectExpr("sum(length(value.bits))", "count(*)").first()
    assert seen[0] < 3000 and seen[1] == 1


def test_counts_and_positions_go_on_after_a_move(spark, tmp_path):
    source, later, old, new = (str(tmp_path / name) for name in ("in", "later", "old", "new"))
    keys = _keys(spark, "a b", "b", "c")
    write_lines(spark, source, ["a b", "b"], 0)
    run_until_idle(running_counts_query(spark, TopicSource(source), keys, f"{old}-out", old, as_records=False))
    move_state(spark, old, new)
    write_lines(spark, later, ["b", "c"], 1)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    try:
        run_until_idle(running_counts_query(spark, TopicSource(later), keys, f"{new}-out", new, as_records=False))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert pairs(spark.read.parquet(f"{new}-out")) == collections.Counter([("c", 1)])
    # A word that the first micro-batch after the move did not have, and a restart.
    write_lines(spark, later, ["a b", "b"], 3)
    run_until_idle(running_counts_query(spark, TopicSource(later), keys, f"{new}-out", new, as_records=False))
    assert pairs(spark.read.parquet(f"{new}-out")) == collections.Counter([("c", 1), ("a", 2), ("b", 3), ("b", 4)])
    partitions = spark.read.format("state-metadata").load(new).select("numPartitions").distinct().collect()
    assert [row[0] for row in partitions] == [8]


def test_kafka_positions(spark, tmp_path):
    # Made-up checkpoint files in the form that Spark writes them.
    for folder in ("commits", "offsets"):
        (tmp_path / folder).mkdir()
    for batch in (9, 10, 11):
        (tmp_path / "offsets" / str(batch)).write_text(f'v1\n{{"batchWatermarkMs":0}}\n{{"lines":{{"0":{batch}}}}}')
    for batch in (9, 10):
        (tmp_path / "commits" / str(batch)).write_text('v1\n{"nextBatchWatermarkMs":0}')
    assert kafka_positions(spark, str(tmp_path)) == '{"lines":{"0":10}}'
