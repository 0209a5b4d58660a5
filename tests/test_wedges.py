"""Wedges of long failure runs, against a clock that is wound on poll by poll."""

import datetime as dt
import random
import time

import pytest
from pyspark.sql import functions as F

from plantlake.operators import events as EV

START = dt.datetime(2025, 3, 1)


def wound_clock(polls, limit=30):
    out, start = [], None
    for at, session, ok in sorted(polls):
        if ok:
            start = None
        elif start is None:
            start = at
        elif at - start >= limit:
            out.append((session, at, start))
            start = None
    return sorted(out)


def found(spark, polls, limit=30):
    rows = [("1.1", s, START + dt.timedelta(seconds=t), ok, "Run" if ok else None, 5 if ok else None, None if ok else "EOF") for t, s, ok in polls]
    df = spark.createDataFrame(rows, "net_id string, session bigint, ts timestamp, ok boolean, state_name string, state_id int, error string")
    got = EV.wedged_sessions(df, limit).collect()
    assert all(r.stuck_for_s == (r.ts - r.first_failure_ts).total_seconds() for r in got)
    return sorted((r.session, (r.ts - START).total_seconds(), (r.first_failure_ts - START).total_seconds()) for r in got)


def test_example(spark):
    assert [w[1] for w in found(spark, [(t, 1, False) for t in (0, 10, 31, 40, 60, 71, 75)])] == [31, 71]


@pytest.mark.parametrize("seed", [1, 2])
def test_random_histories(spark, seed):
    rng = random.Random(seed)
    polls, t = set(), 0
    for _ in range(400):
        t += rng.choice([0, 1, 5, 9, 15, 30, 90_000])
        polls.add((t, rng.randint(1, 3), rng.random() < 0.05))
    # one poll per session and time
    polls = {(t, s): ok for t, s, ok in polls}
    polls = [(t, s, ok) for (t, s), ok in polls.items()]
    assert found(spark, polls) == wound_clock(polls)


def test_a_run_of_many_failures(spark):
    n = 200_000
    failures = spark.range(n).select(
        F.lit("1.1").alias("net_id"), F.lit(1).cast("bigint").alias("session"), F.timestamp_seconds(F.col("id") * 2).alias("ts"), F.lit(False).alias("ok"),
        F.lit(None).cast("string").alias("state_name"), F.lit(None).cast("int").alias("state_id"), F.lit("EOF").alias("error"),
    )
    began = time.time()
    got = EV.wedged_sessions(failures)
    # a wedge after 30 s, the next clock 2 s later
    assert got.agg(F.count("*"), F.max(F.unix_seconds("ts"))).first()[:] == ((2 * n - 32) // 32 + 1, (2 * n - 32) // 32 * 32 + 30)
    assert time.time() - began < 300
