import math
import os
import struct

import pyarrow.parquet as pq
import pytest

from plantlake.plans import ring_queries as Q
from tests import ring_bruteforce as B


def _rows(path):
    return pq.read_table(os.path.join(path, "ring_snapshots.parquet")).to_pylist()


def _bits(x):
    return struct.pack("<d", x) if x is not None else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, B.drain_all(_rows(root))


def test_cursor_matches_consumer_model(spark, case):
    root, (cursors, _, _) = case
    got = {tuple(r[k] for k in ("net_id", "symbol", "epoch", "snap_seq", "head", "cursor_before", "cursor_after", "action", "pending"))
           for r in Q.ring_read_cursor(spark, root).collect()}
    want = {tuple(r[k] for k in ("net_id", "symbol", "epoch", "snap_seq", "head", "cursor_before", "cursor_after", "action", "pending"))
            for r in cursors}
    assert got == want
    assert Q.ring_read_cursor(spark, root).count() == len(cursors)


def test_slot_status_matches_consumer_model(spark, case):
    root, (_, slots, _) = case
    cols = ("net_id", "symbol", "epoch", "snap_seq", "ring", "read_order", "abs_index", "sequence", "expected", "status")
    got = sorted(tuple(r[c] for c in cols) for r in Q.ring_slot_status(spark, root).collect())
    want = sorted(tuple(r[c] for c in cols) for r in slots)
    assert got == want


def test_loss_report_matches_consumer_model(spark, case):
    root, (_, _, losses) = case
    cols = ("net_id", "symbol", "epoch", "snap_seq", "ring", "lost_count", "torn_reads", "capacity", "plc_overflow_total")
    got = sorted(tuple(r[c] for c in cols) for r in Q.ring_loss_report(spark, root).collect())
    want = sorted(tuple(r[c] for c in cols) for r in losses)
    assert got == want


def test_metric_decode_bit_exact(spark, case):
    root, (_, slots, _) = case
    want = {}
    for s in slots:
        if s["ring"] == "metric" and s["status"] == "committed":
            d = B.decode_metric(s["slot"])
            want[(s["net_id"], s["symbol"], s["epoch"], s["snap_seq"], s["abs_index"])] = (
                d["time_unix_nano"], d["kind"], d["attr_count"], d["name"], d["unit"], _bits(d["value"]), d["attrs"])
    got = {}
    for r in Q.metric_slot_decode(spark, root).collect():
        got[(r.net_id, r.symbol, r.epoch, r.snap_seq, r.abs_index)] = (
            int(r.time_unix_nano), r.kind, r.attr_count, r.name, r.unit, _bits(r.value), [(a.key, a.value) for a in r.attrs])
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        if math.isnan(struct.unpack("<d", w[5])[0]):
            assert math.isnan(struct.unpack("<d", g[5])[0])
            g, w = g[:5] + g[6:], w[:5] + w[6:]
        assert g == w, k


def test_log_decode_matches(spark, case):
    root, (_, slots, _) = case
    want = {}
    for s in slots:
        if s["ring"] == "log" and s["status"] == "committed":
            d = B.decode_log(s["slot"])
            want[(s["net_id"], s["symbol"], s["epoch"], s["snap_seq"], s["abs_index"])] = d
    rows = Q.log_slot_decode(spark, root).collect()
    assert len(rows) == len(want)
    for r in rows:
        w = want[(r.net_id, r.symbol, r.epoch, r.snap_seq, r.abs_index)]
        assert (int(r.time_unix_nano), r.severity, r.attr_count, r.message, r.source) == (
            w["time_unix_nano"], w["severity"], w["attr_count"], w["message"], w["source"])
        got_attrs = [(a.key, a.type, a.t, a.s, a.b, a.i, _bits(a.d)) for a in r.attrs]
        want_attrs = [(a[0], a[1], a[2], a[3], a[4], a[5], _bits(a[6])) for a in w["attrs"]]
        for ga, wa in zip(got_attrs, want_attrs):
            if wa[6] is not None and math.isnan(struct.unpack("<d", wa[6])[0]):
                assert math.isnan(struct.unpack("<d", ga[6])[0])
                ga, wa = ga[:6], wa[:6]
            assert ga == wa
        assert len(got_attrs) == len(want_attrs)


def _cap(raw, ring):
    c = struct.unpack_from("<I", raw, 4)[0]
    return c if c else {"metric": 2048, "log": 128}[ring]


def test_lap_headroom_matches_consumer_model(spark, case):
    root, (cursors, _, _) = case
    snaps = {(r["net_id"], r["symbol"], r["epoch"], r["snap_seq"]): r for r in _rows(root)}
    want = {}
    for c in cursors:
        if c["action"] != "drain":
            continue
        s = snaps[(c["net_id"], c["symbol"], c["epoch"], c["snap_seq"])]
        cap = _cap(bytes(s["raw"]), s["ring"])
        k = (c["net_id"], s["ring"], c["symbol"])
        w = want.setdefault(k, {"drains": 0, "lapped": 0, "back": 0, "max_pending": None})
        w["drains"] += 1
        if c["pending"] >= 1 << 31:
            w["back"] += 1
        else:
            w["lapped"] += c["pending"] > cap
            w["max_pending"] = max(w["max_pending"] or 0, c["pending"])
    got = {(r.net_id, r.ring, r.symbol): {"drains": r.drains, "lapped": r.lapped_drains, "back": r.backward_heads, "max_pending": r.max_pending}
           for r in Q.ring_lap_headroom(spark, root).collect()}
    assert got == want


def test_delivery_latency_counts_match_consumer_model(spark, case):
    import datetime as dt

    root, (_, slots, _) = case
    snaps = {(r["net_id"], r["symbol"], r["epoch"], r["snap_seq"]): r for r in _rows(root)}
    want = {}
    for s in slots:
        if s["status"] != "committed":
            continue
        d = B.decode_metric(s["slot"]) if s["ring"] == "metric" else B.decode_log(s["slot"])
        obs = snaps[(s["net_id"], s["symbol"], s["epoch"], s["snap_seq"])]["observed_ts"]
        obs_us = int(obs.timestamp() * 1_000_000) if obs.tzinfo else int(obs.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
        day = dt.datetime.fromtimestamp(obs_us // 1_000_000, dt.timezone.utc).date()
        k = (s["net_id"], s["ring"], s["symbol"], day)
        w = want.setdefault(k, [0, 0])
        w[0] += 1
        w[1] += d["time_unix_nano"] != 0
    got = {(r.net_id, r.ring, r.symbol, r.day): [r.delivered, r.timed] for r in Q.ring_delivery_latency(spark, root).collect()}
    assert got == want
