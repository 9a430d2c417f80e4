"""Partition summaries, offset gaps, resume positions and lag against brute force."""

from __future__ import annotations

import collections
import datetime as dt
import random

from linetally.operators.offsets import consumer_lag, offset_gaps, partition_summary, resume_positions
from linetally.sources.topic import RECORD_SCHEMA

T0 = dt.datetime(2026, 3, 2)


def make_records(seed: int = 5):
    """Records of two topics with gaps, repeated rows, tombstones and late times."""
    rng = random.Random(seed)
    rows = []
    for topic in ("lines.raw", "lines.audit"):
        for partition in range(3):
            offset = rng.randint(0, 5)
            for _ in range(rng.randint(20, 80)):
                offset += 1 if rng.random() < 0.8 else rng.randint(2, 5)
                ts = T0 + dt.timedelta(seconds=offset * 10 - (rng.randint(0, 300) if rng.random() < 0.1 else 0))
                value = None if rng.random() < 0.05 else b"x"
                row = (None, value, topic, partition, offset, ts, 0)
                rows.append(row)
                if rng.random() < 0.05:
                    rows.append(row)
    return rows


def test_partition_summary_and_gaps(spark):
    rows = make_records()
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    messages = {}
    copies = collections.Counter()
    for r in rows:
        messages[(r[2], r[3], r[4])] = r
        copies[(r[2], r[3])] += 1
    by_part = collections.defaultdict(list)
    for (topic, partition, offset), r in messages.items():
        by_part[(topic, partition)].append(r)
    got = {(r["topic"], r["partition"]): r for r in partition_summary(df, bucket_width=8).collect()}
    gaps = {(r["topic"], r["partition"], r["gap_start"]): r["gap_end"] for r in offset_gaps(df, bucket_width=8).collect()}
    want_gaps = {}
    for key, msgs in by_part.items():
        msgs.sort(key=lambda r: r[4])
        late = 0
        running = None
        for r in msgs:
            if running is not None and r[5] < running:
                late += 1
            running = r[5] if running is None else max(running, r[5])
        s = got[key]
        assert s["messages"] == len(msgs)
        assert s["row_count"] == copies[key]
        assert (s["first_offset"], s["last_offset"]) == (msgs[0][4], msgs[-1][4])
        assert (s["min_timestamp"], s["max_timestamp"]) == (min(r[5] for r in msgs), max(r[5] for r in msgs))
        assert s["tombstones"] == sum(1 for r in msgs if r[1] is None)
        assert s["late"] == late
        for a, b in zip(msgs, msgs[1:]):
            if b[4] > a[4] + 1:
                want_gaps[(key[0], key[1], a[4] + 1)] = b[4] - 1
    assert gaps == want_gaps


def test_resume_positions_and_lag(spark):
    rows = [(None, b"x", "lines.raw", p, o, T0, 0) for p in range(3) for o in range(10, 20)]
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    commits = spark.createDataFrame(
        [
            ("g", "lines.raw", 0, 15, T0, None),
            ("g", "lines.raw", 0, 17, T0, ""),  # same time: the larger offset wins
            ("g", "lines.raw", 1, 25, T0, None),  # beyond the end + 1
            ("g", "lines.raw", 1, 12, T0 - dt.timedelta(1), None),
            ("h", "lines.raw", 2, 20, T0, None),
            ("g", "lines.raw", 9, 3, T0, None),  # a partition with no records
        ],
        "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp, metadata string",
    )
    got = {r["partition"]: (r["resume_offset"], r["source"]) for r in resume_positions(records, commits, "g", "lines.raw").collect()}
    assert got == {0: (17, "commit"), 1: (10, "earliest"), 2: (10, "earliest")}
    lag = {(r["group_id"], r["partition"]): (r["committed_offset"], r["end_offset"], r["lag"]) for r in consumer_lag(records, commits).collect()}
    assert lag == {
        ("g", 0): (17, 20, 3),
        ("g", 1): (25, 20, -5),
        ("h", 2): (20, 20, 0),
        ("g", 9): (3, None, None),
    }


def test_late_message_lag_matches_brute_force(spark):
    from linetally.operators.offsets import late_message_lag

    rows = make_records(seed=8)
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    messages = {(r[2], r[3], r[4]): r for r in rows}
    lags = collections.defaultdict(list)
    by_part = collections.defaultdict(list)
    for (topic, partition, _), r in messages.items():
        by_part[(topic, partition)].append(r)
    for key, msgs in by_part.items():
        running = None
        for r in sorted(msgs, key=lambda r: r[4]):
            if running is not None and r[5] < running:
                lags[key].append((running - r[5]) / dt.timedelta(milliseconds=1))
            running = r[5] if running is None else max(running, r[5])
    got = {(r["topic"], r["partition"]): r for r in late_message_lag(df, bucket_width=8).collect()}
    assert set(got) == {k for k, v in lags.items() if v}
    for key, values in lags.items():
        if not values:
            continue
        values.sort()
        row = got[key]
        assert row["late"] == len(values) and row["max_lag_ms"] == values[-1]
        for q, name in ((0.5, "p50_lag_ms"), (0.9, "p90_lag_ms"), (0.99, "p99_lag_ms")):
            assert row[name] in values
            rank = values.index(row[name])
            assert abs(rank - q * (len(values) - 1)) <= 1 + 0.0001 * len(values), (key, name)
