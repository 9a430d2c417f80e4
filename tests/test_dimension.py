"""Applying change events and the store's history, against a brute-force replay."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from linetally.operators.dimension import allowed_intervals, dimension_at, load_dimension
from linetally.sources.tables import DIM_CHANGES_SCHEMA, DIM_SNAPSHOT_SCHEMA

T0 = dt.datetime(2026, 3, 2)


def make_store(seed: int = 9):
    rng = random.Random(seed)
    keys = ["a", "b", "a b", "", "   ", "hot"]
    snapshot = [("a", "string", "1"), ("b", "string", ""), ("   ", "list", None), ("z", "string", "0")]
    changes = []
    for change_id in range(1, 120):
        key = "hot" if rng.random() < 0.5 else rng.choice(keys)
        at = T0 + dt.timedelta(hours=rng.randint(0, 60))
        received = at + dt.timedelta(hours=rng.randint(0, 5))
        if rng.random() < 0.3:
            row = (change_id, at, received, key, "del", None, None)
        else:
            kind = rng.choice(["string", "string", "string", "hash"])
            value = rng.choice(["1", "", " ", "0"]) if kind == "string" else None
            row = (change_id, at, received, key, "set", kind, value)
        changes.append(row)
        if rng.random() < 0.1:
            changes.append(row)
    rng.shuffle(changes)
    return snapshot, changes


def replay(snapshot, changes, until=None):
    """The store after applying events in (changed_at, change_id) order."""
    store = {k: (t, v if t == "string" else None, None) for k, t, v in snapshot}
    events = sorted(set(changes), key=lambda r: (r[1], r[0]))
    for change_id, at, _, key, op, kind, value in events:
        if until is not None and at > until:
            continue
        if op == "set":
            store[key] = (kind, value if kind == "string" else None, at)
        else:
            store.pop(key, None)
    return store


def frames(spark, snapshot, changes):
    return (
        spark.createDataFrame(snapshot, DIM_SNAPSHOT_SCHEMA),
        spark.createDataFrame(changes, DIM_CHANGES_SCHEMA),
    )


def test_upsert_and_as_of_match_replay(spark):
    snapshot, changes = make_store()
    snap_df, changes_df = frames(spark, snapshot, changes)
    for until in (None, T0 + dt.timedelta(hours=30)):
        limit = None if until is None else F.lit(until)
        got = {r["dim_key"]: (r["key_type"], r["dim_value"], r["changed_at"]) for r in dimension_at(snap_df, changes_df, limit).collect()}
        assert got == replay(snapshot, changes, until)


def test_allowed_intervals_match_replay_at_every_instant(spark):
    snapshot, changes = make_store(seed=4)
    snap_df, changes_df = frames(spark, snapshot, changes)
    periods = allowed_intervals(snap_df, changes_df).collect()
    instants = sorted({r[1] for r in changes}) + [T0 - dt.timedelta(1), T0 + dt.timedelta(days=5)]
    probes = set(instants) | {t + dt.timedelta(microseconds=1) for t in instants} | {t - dt.timedelta(microseconds=1) for t in instants}
    epoch = dt.datetime(1970, 1, 1)
    for t in probes:
        micros = (t - epoch) // dt.timedelta(microseconds=1)
        store = replay(snapshot, changes, t)
        allowed = {k for k, (kind, value, _) in store.items() if kind == "string" and value}
        inside = {
            p["dim_key"]
            for p in periods
            if (p["valid_from"] is None or micros >= p["valid_from"]) and (p["valid_to"] is None or micros < p["valid_to"])
        }
        assert inside == allowed, t


def test_load_dimension_marks_allowing_keys(spark):
    snapshot, _ = make_store()
    got = {r["dim_key"]: (r["dim_value"], r["allowed"]) for r in load_dimension(spark.createDataFrame(snapshot, DIM_SNAPSHOT_SCHEMA)).collect()}
    assert got == {"a": ("1", True), "b": ("", False), "z": ("0", True)}


def test_period_hours_cover_every_message_time(spark):
    from linetally.operators.dimension import HOUR_MICROS, message_hour, period_hours

    first, last = 100, 103
    periods = spark.createDataFrame(
        [
            ("a", None, first * HOUR_MICROS),  # ends exactly where the change log starts
            ("b", first * HOUR_MICROS + 5, None),
            ("c", (first + 1) * HOUR_MICROS, (first + 2) * HOUR_MICROS + 1),
            ("d", None, None),
        ],
        "dim_key string, valid_from bigint, valid_to bigint",
    )
    hours = {}
    for r in period_hours(periods, first, last).collect():
        hours.setdefault(r["dim_key"], set()).add(r["hour"])
    assert "d" not in hours
    probes = [(first - 50) * HOUR_MICROS, first * HOUR_MICROS - 1, first * HOUR_MICROS + 5, (first + 2) * HOUR_MICROS, (last + 9) * HOUR_MICROS]
    probe_df = spark.createDataFrame([(t,) for t in probes], "at bigint")
    rows = probe_df.select("at", message_hour(F.col("at"), first, last).alias("h")).collect()
    spans = {"a": (None, first * HOUR_MICROS), "b": (first * HOUR_MICROS + 5, None), "c": ((first + 1) * HOUR_MICROS, (first + 2) * HOUR_MICROS + 1)}
    for r in rows:
        for key, (lo, hi) in spans.items():
            inside = (lo is None or r["at"] >= lo) and (hi is None or r["at"] < hi)
            if inside:
                assert r["h"] in hours[key], (key, r["at"])
