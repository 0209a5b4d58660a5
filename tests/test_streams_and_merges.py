"""Streams and incremental merges end equal to the batch jobs over the same captures."""

import os
import tempfile
import time

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plantlake.plans import heartbeat_queries, jobs, ring_queries
from plantlake.streaming import event_stream, pull_stream, ring_stream, small_streams


def _canon(df):
    d = df
    for f in df.schema.fields:
        if f.dataType.typeName() == "map":
            d = d.withColumn(f.name, F.to_json(F.array_sort(F.map_entries(F.col(f.name)))))
    return d.select(*[F.col(c).cast("string") for c in d.columns])


def same_rows(a, b):
    a, b = _canon(a), _canon(b.select(*a.columns))
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize(
    "stream,batch",
    [
        (ring_stream.log_ring_stream, jobs.log_ring_ingest),
        (ring_stream.metric_ring_stream, jobs.metric_ring_ingest),
        (pull_stream.pull_metric_stream, jobs.pull_metric_ingest),
        (event_stream.state_event_stream, jobs.lifecycle_event_ingest),
        (small_streams.heartbeat_gauge_stream, heartbeat_queries.heartbeat_gauge),
        (small_streams.syslog_classify_stream, jobs.all_log_records),
        (small_streams.overflow_total_stream, ring_queries.overflow_totals),
    ],
)
def test_stream_equals_batch(spark, sf001, stream, batch):
    got = stream(spark, sf001)
    want = batch(spark, sf001)
    if batch is jobs.all_log_records:
        want = want.filter(F.col("record_source") == "logger")
    assert same_rows(got, want)
    # a second run over the same input resumes from the checkpoint and adds nothing
    assert same_rows(stream(spark, sf001), want)


def _split_table(src_root, name, order, parts, dest_root):
    """Copy a capture table into a folder of ``parts`` files in ``order`` (later files written later)."""
    t = pq.read_table(os.path.join(src_root, f"{name}.parquet")).sort_by([(c, "ascending") for c in order])
    folder = os.path.join(dest_root, f"{name}.parquet")
    os.makedirs(folder)
    n = t.num_rows
    for k in range(parts):
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        pq.write_table(t.slice(k * n // parts, (k + 1) * n // parts - k * n // parts), path)
        os.utime(path, (time.time() + k, time.time() + k))
    return dest_root


@pytest.mark.parametrize(
    "name,order,stream,batch",
    [
        ("heartbeats", ["ts"], small_streams.heartbeat_gauge_stream, heartbeat_queries.heartbeat_gauge),
        ("state_polls", ["ts"], event_stream.state_event_stream, jobs.lifecycle_event_ingest),
        ("symbol_samples", ["ts"], pull_stream.pull_metric_stream, jobs.pull_metric_ingest),
        ("ring_snapshots", ["observed_ts"], ring_stream.log_ring_stream, jobs.log_ring_ingest),
    ],
)
def test_stream_over_several_micro_batches(spark, sf001, name, order, stream, batch):
    root = _split_table(sf001, name, order, 4, tempfile.mkdtemp(prefix="plantlake-stream-"))
    for other in ("subscriptions",):
        os.symlink(os.path.join(sf001, f"{other}.parquet"), os.path.join(root, f"{other}.parquet"))
    got = stream(spark, root, max_files_per_trigger=1)
    assert same_rows(got, batch(spark, sf001))


def test_logger_stream_keeps_old_entries_and_resumes(spark, sf001):
    """Newest entries come first and the oldest after a stop, far beyond the lateness; one file is delivered twice."""
    t = pq.read_table(os.path.join(sf001, "syslog_entries.parquet")).sort_by([("observed_ts", "descending")])
    root = tempfile.mkdtemp(prefix="plantlake-stream-")
    folder = os.path.join(root, "syslog_entries.parquet")
    os.makedirs(folder)
    half = t.num_rows // 2
    for name, part in (("a", t.slice(0, half)), ("b", t.slice(0, half))):
        pq.write_table(part, os.path.join(folder, f"{name}.parquet"))
    small_streams.syslog_classify_stream(spark, root, max_files_per_trigger=1)
    pq.write_table(t.slice(half), os.path.join(folder, "c.parquet"))
    got = small_streams.syslog_classify_stream(spark, root, max_files_per_trigger=1)
    assert same_rows(got, jobs.all_log_records(spark, sf001).filter(F.col("record_source") == "logger"))


@pytest.mark.parametrize(
    "name,time,options,stream,batch",
    [
        ("heartbeats", "ts", {"lateness_s": 8 * 3600}, small_streams.heartbeat_gauge_stream, heartbeat_queries.heartbeat_gauge),
        ("state_polls", "ts", {"lateness_s": 8 * 3600}, event_stream.state_event_stream, jobs.lifecycle_event_ingest),
        ("symbol_samples", "ts", {}, pull_stream.pull_metric_stream, jobs.pull_metric_ingest),
        ("ring_snapshots", "observed_ts", {}, ring_stream.log_ring_stream, jobs.log_ring_ingest),
        ("ring_snapshots", "observed_ts", {}, small_streams.overflow_total_stream, ring_queries.overflow_totals),
    ],
)
def test_resumed_stream_uses_rows_within_the_lateness(spark, sf001, name, time, options, stream, batch):
    """After a stop, rows arrive that are older than the newest one before it, but within the lateness."""
    t = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
    us = np.array(t.column(time).cast("timestamp[us]").cast("int64"))
    middle = int(np.median(us))
    waiting = np.flatnonzero((us <= middle) & (us > middle - 7 * 3600 * 1_000_000))
    second = us > middle
    second[waiting[::2]] = True
    assert len(waiting) > 1
    root = tempfile.mkdtemp(prefix="plantlake-stream-")
    os.makedirs(os.path.join(root, f"{name}.parquet"))
    os.symlink(os.path.join(sf001, "subscriptions.parquet"), os.path.join(root, "subscriptions.parquet"))
    for part, rows in (("first", ~second), ("second", second)):
        pq.write_table(t.filter(rows), os.path.join(root, f"{name}.parquet", f"{part}.parquet"))
        got = stream(spark, root, **options)
        assert same_rows(got, batch(spark, root))


def test_ring_stream_waits_for_out_of_order_snapshots(spark, sf001):
    """Files arrive out of order; a lateness covering the swap lets the drain restore snap_seq order."""
    t = pq.read_table(os.path.join(sf001, "ring_snapshots.parquet")).sort_by([("observed_ts", "ascending")])
    root = tempfile.mkdtemp(prefix="plantlake-stream-")
    folder = os.path.join(root, "ring_snapshots.parquet")
    os.makedirs(folder)
    n = t.num_rows
    bounds = [(k * n // 4, (k + 1) * n // 4) for k in range(4)]
    for pos, k in enumerate([1, 0, 3, 2]):
        lo, hi = bounds[k]
        path = os.path.join(folder, f"part-{pos:03d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), path)
        os.utime(path, (time.time() + pos, time.time() + pos))
    got = ring_stream.log_ring_stream(spark, root, lateness_s=30 * 86400, max_files_per_trigger=1)
    assert same_rows(got, jobs.log_ring_ingest(spark, sf001))


def test_heartbeat_stream_waits_for_out_of_order_readings(spark, sf001):
    """Reading files arrive out of order; a lateness covering the swap restores ts order per series."""
    t = pq.read_table(os.path.join(sf001, "heartbeats.parquet")).sort_by([("ts", "ascending")])
    root = tempfile.mkdtemp(prefix="plantlake-stream-")
    folder = os.path.join(root, "heartbeats.parquet")
    os.makedirs(folder)
    n = t.num_rows
    bounds = [(k * n // 4, (k + 1) * n // 4) for k in range(4)]
    for pos, k in enumerate([1, 0, 3, 2]):
        lo, hi = bounds[k]
        path = os.path.join(folder, f"part-{pos:03d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), path)
        os.utime(path, (time.time() + pos, time.time() + pos))
    got = small_streams.heartbeat_gauge_stream(spark, root, lateness_s=30 * 86400, max_files_per_trigger=1)
    assert same_rows(got, heartbeat_queries.heartbeat_gauge(spark, sf001))


def test_pull_stream_waits_for_out_of_order_samples(spark, sf001):
    """Sample files arrive out of order; a lateness covering the swap restores ts order per series."""
    t = pq.read_table(os.path.join(sf001, "symbol_samples.parquet")).sort_by([("ts", "ascending")])
    root = tempfile.mkdtemp(prefix="plantlake-stream-")
    folder = os.path.join(root, "symbol_samples.parquet")
    os.makedirs(folder)
    os.symlink(os.path.join(sf001, "subscriptions.parquet"), os.path.join(root, "subscriptions.parquet"))
    n = t.num_rows
    bounds = [(k * n // 4, (k + 1) * n // 4) for k in range(4)]
    for pos, k in enumerate([1, 0, 3, 2]):
        lo, hi = bounds[k]
        path = os.path.join(folder, f"part-{pos:03d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), path)
        os.utime(path, (time.time() + pos, time.time() + pos))
    got = pull_stream.pull_metric_stream(spark, root, lateness_s=30 * 86400, max_files_per_trigger=1)
    assert same_rows(got, jobs.pull_metric_ingest(spark, sf001))


def test_event_stream_waits_for_out_of_order_polls(spark, sf001):
    """Poll files arrive out of order; a lateness covering the swap restores ts order per controller."""
    t = pq.read_table(os.path.join(sf001, "state_polls.parquet")).sort_by([("ts", "ascending")])
    root = tempfile.mkdtemp(prefix="plantlake-stream-")
    folder = os.path.join(root, "state_polls.parquet")
    os.makedirs(folder)
    n = t.num_rows
    bounds = [(k * n // 4, (k + 1) * n // 4) for k in range(4)]
    for pos, k in enumerate([1, 0, 3, 2]):
        lo, hi = bounds[k]
        path = os.path.join(folder, f"part-{pos:03d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), path)
        os.utime(path, (time.time() + pos, time.time() + pos))
    got = event_stream.state_event_stream(spark, root, lateness_s=30 * 86400, max_files_per_trigger=1)
    assert same_rows(got, jobs.lifecycle_event_ingest(spark, sf001))
