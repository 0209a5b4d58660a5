"""Clock drift against all pairs of readings, deliveries without replays, and case folding."""

import itertools
import os
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plantlake.operators import heartbeat as HB
from plantlake.operators import symbols as SY
from plantlake.plans import heartbeat_queries, jobs, ring_queries


def stretches(rows, step=30_000_000_000, least=10):
    """(net_id, ring, symbol, ts) of the readings -> [(us, ns)] of every stretch."""
    series = defaultdict(set)
    for r in rows:
        if r["heartbeat_ns"]:
            us = int(r["ts"].timestamp() * 1_000_000 + 0.5)
            series[r["net_id"], r["ring"], r["symbol"]].add((us, int(r["heartbeat_ns"])))
    out = {}
    for key, readings in series.items():
        ordered = sorted(readings)
        moving = [x for before, x in zip([(0, None), *ordered], ordered) if x[1] != before[1]]
        runs = []
        for us, ns in moving:
            skew = ns - 1000 * us
            if not runs or abs(skew - runs[-1][-1][1]) > step:
                runs.append([])
            runs[-1].append((us, skew))
        out |= {(*key, run[0][0]): run for run in runs if len(run) >= least and run[0][0] < run[-1][0]}
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_lies_among_the_slopes_of_all_pairs(spark, data_dir, folder, monkeypatch):
    monkeypatch.setattr(HB, "DRIFT_PAIRS", 2000)  # so that long stretches occur
    root = os.path.join(data_dir, folder)
    want = {}
    for table in ("heartbeats", "heartbeat_history"):
        want |= {(table, *k): v for k, v in stretches(pq.read_table(os.path.join(root, f"{table}.parquet")).to_pylist()).items()}
    rows = heartbeat_queries.heartbeat_clock_drift(spark, root).withColumn("us", F.unix_micros("start_ts")).collect()
    assert {(r.source, r.net_id, r.ring, r.symbol, r.us): r.readings for r in rows} == {k: len(v) for k, v in want.items()}
    for r in rows:
        slopes = [(b[1] - a[1]) / (b[0] - a[0]) * 1000 for a, b in itertools.combinations(want[r.source, r.net_id, r.ring, r.symbol, r.us], 2) if a[0] != b[0]]
        low, high = np.percentile(slopes, [45, 55])
        assert low - 0.01 <= r.drift_ppm <= high + 0.01


def test_planted_drift_despite_stray_readings(spark):
    hb = spark.range(3000).select(
        F.lit("1.1").alias("net_id"), F.lit("log").alias("ring"), F.lit("r").alias("symbol"), F.timestamp_seconds(F.col("id") * 60).alias("ts"),
        (F.col("id") * 60_000_000_000 + F.col("id") * 60 * 25_000 + F.when(F.col("id") % 7 == 0, 9_000_000_000).otherwise(0) + 1).cast("decimal(20,0)").alias("heartbeat_ns"),
    )
    (row,) = HB.clock_drift(hb).collect()
    assert row.readings == 3000 and abs(row.drift_ppm - 25) < 0.5


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_entry_is_delivered_once(spark, data_dir, folder):
    root, key = os.path.join(data_dir, folder), ["net_id", "symbol", "epoch", "snap_seq", "abs_index"]
    once, everything = jobs.log_ring_once(spark, root), jobs.log_ring_ingest(spark, root)
    replays = ring_queries.replay_duplicates(spark, root).filter("ring = 'log'").select(*key)
    keys = lambda df: sorted(map(tuple, df.select(*key).collect()))
    assert sorted(keys(once) + keys(replays)) == keys(everything) and replays.count() > 0
    body = ["ts", "observed_ts", "severity_number", "body"]
    assert once.select(*key, *body).exceptAll(everything.select(*key, *body)).isEmpty()


def test_search_ignores_case_in_all_scripts(spark):
    rows = [(i, 851, 0, f"s{i}", [("role", v)]) for i, v in enumerate(["ſIGMA Σ", "sigma ς", "SIGMA σ", "sigma s"])]
    symbols = spark.createDataFrame(rows, "net_id int, plc_port int, ord long, name string, attributes array<struct<name:string,value:string>>")
    assert sorted(r.net_id for r in SY.find_symbol(symbols, "role", "Sigma σ").filter("status = 'found'").collect()) == [0, 1, 2]
