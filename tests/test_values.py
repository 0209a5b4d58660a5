"""Every value of the ring queries and the ingest jobs, against plain Python models of the captures."""

import os
import struct
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from plantlake import sources
from plantlake.operators import events as EV
from plantlake.operators import pull as P
from plantlake.plans import client_queries, heartbeat_queries, jobs, syslog_queries
from plantlake.plans import ring_queries as Q
from tests import ring_bruteforce as B
from tests.reference import _norm

SEVERITIES = {0: (5, "VERBOSE"), 1: (9, "INFO"), 2: (13, "WARNING"), 3: (17, "ERROR"), 4: (21, "FATAL")}
KINDS = {1: ("sum", True, "cumulative"), 2: ("sum", False, "cumulative")}
KEY = ("net_id", "symbol", "epoch", "snap_seq")
DAY = 86_400_000_000


def read(root, table):
    return pq.read_table(os.path.join(root, f"{table}.parquet")).to_pylist()


def got(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def want(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def day(ts):
    import datetime as dt

    return dt.date(1970, 1, 1) + dt.timedelta(days=_norm(ts) // DAY)


def typed(t=None, s=None, b=None, i=None, d=None):
    return t, s, b, i, d


class Rings:
    def __init__(self, root):
        self.root = root
        self.snaps = {tuple(r[k] for k in KEY): r for r in read(root, "ring_snapshots")}
        self.cursors, self.slots, self.losses = B.drain_all(self.snaps.values())
        self.drains = [c for c in self.cursors if c["action"] == "drain"]
        self.committed = [(self.key(s), s, (B.decode_metric if s["ring"] == "metric" else B.decode_log)(s["slot"])) for s in self.slots if s["status"] == "committed"]

    @staticmethod
    def key(row):
        return tuple(row[k] for k in KEY)

    def of(self, ring):
        return [x for x in self.committed if x[1]["ring"] == ring]

    def capacity(self, key):
        snap = self.snaps[key]
        return B.u32(snap["raw"], 4) or B.FALLBACK[snap["ring"]]

    def time(self, slot, nanos):
        """As microseconds."""
        return nanos // 1000 if nanos else _norm(slot["observed_ts"])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def rings(request, data_dir):
    return Rings(os.path.join(data_dir, request.param))


def attributes(decoded):
    out = {"ads.source": typed("string", decoded["source"])} if decoded["source"] else {}
    for key, _, t, s, b, i, d in decoded["attrs"]:
        if key:
            out[key] = typed(t, s, b, i, d)
    return out


def test_header_fields(spark, rings):
    rows = []
    for key, s in rings.snaps.items():
        raw, ring = s["raw"], s["ring"]
        if len(raw) < 64:
            rows.append((*key, ring, False, len(raw), *[None] * 6))
        else:
            fields = (B.u32(raw, 0), B.u32(raw, 4), B.u32(raw, 8), struct.unpack_from("<Q", raw, 16)[0])
            rows.append((*key, ring, True, len(raw), *fields, rings.capacity(key), (len(raw) - 64) // B.SLOT[ring]))
    assert got(Q.ring_header_fields(spark, rings.root)) == want(rows)


def test_pending_and_lap(spark, rings):
    rows = []
    for c in rings.drains:
        cap, pending, before = rings.capacity(rings.key(c)), c["pending"], c["cursor_before"]
        skipped = pending - cap // 2 if pending > cap else 0
        rows.append((*rings.key(c), rings.snaps[rings.key(c)]["ring"], cap, pending, skipped, (before + skipped) % 2**32, cap // 2 if skipped else pending, skipped > 0))
    assert got(Q.ring_pending_and_lap(spark, rings.root)) == want(rows)


def test_slot_positions(spark, rings):
    rows = []
    for s in rings.slots:
        position = s["abs_index"] % rings.capacity(rings.key(s))
        rows.append((*rings.key(s), s["ring"], s["read_order"], s["abs_index"], position, 64 + position * B.SLOT[s["ring"]]))
    assert got(Q.ring_slot_positions(spark, rings.root)) == want(rows)


def test_mappings_of_slots(spark, rings):
    logs, metrics = rings.of("log"), rings.of("metric")
    assert got(Q.ring_severity_mapping(spark, rings.root)) == want((*k, s["abs_index"], d["severity"], *SEVERITIES.get(d["severity"], (0, ""))) for k, s, d in logs)
    assert got(Q.metric_kind_mapping(spark, rings.root)) == want((*k, s["abs_index"], d["kind"], *KINDS.get(d["kind"], ("gauge", None, None))) for k, s, d in metrics)
    assert got(Q.log_attribute_map(spark, rings.root)) == want((*k, s["abs_index"], name, *value) for k, s, d in logs for name, value in attributes(d).items())


def test_totals_and_daily_counts(spark, rings):
    totals = defaultdict(list)
    for loss in rings.losses:
        totals[loss["net_id"], loss["ring"], loss["symbol"]].append(loss)
    last = lambda rows: max(rows, key=lambda r: (r["epoch"], r["snap_seq"]))["plc_overflow_total"]
    assert got(Q.overflow_totals(spark, rings.root)) == want((*k, "ring.overflow_total", "1", sum(r["lost_count"] for r in v), len(v), last(v)) for k, v in totals.items())

    status, lost = defaultdict(Counter), {rings.key(r): r["lost_count"] for r in rings.losses}
    for s in rings.slots:
        status[rings.key(s)][s["status"]] += 1
    days = defaultdict(Counter)
    for c in rings.drains:
        key, snap = rings.key(c), rings.snaps[rings.key(c)]
        cap = rings.capacity(key)
        to_read = cap // 2 if c["pending"] > cap else c["pending"]
        days[snap["net_id"], snap["ring"], snap["symbol"], day(snap["observed_ts"])] += Counter(drains=1, lost=lost.get(key, 0), cut=sum(status[key].values()) < to_read) + status[key]
    assert got(Q.torn_read_counts(spark, rings.root)) == want((*k, v["drains"], v["committed"], v["torn"], v["overwritten"], v["cut"]) for k, v in days.items())
    ratio = lambda v: v["lost"] / (v["lost"] + v["committed"]) if v["lost"] + v["committed"] else None
    assert got(Q.ring_loss_rate_daily(spark, rings.root)) == want((*k, v["committed"], v["lost"], ratio(v)) for k, v in days.items())


def test_replays(spark, rings):
    firsts, rows = {}, []
    for key, s, _ in sorted(rings.committed, key=lambda x: (x[1]["epoch"], x[1]["snap_seq"])):
        entry = s["net_id"], s["symbol"], s["abs_index"], s["slot"]
        if entry in firsts:
            rows.append((s["net_id"], s["symbol"], s["ring"], s["abs_index"], s["epoch"], s["snap_seq"], *firsts[entry]))
        firsts.setdefault(entry, (s["epoch"], s["snap_seq"]))
    assert got(Q.replay_duplicates(spark, rings.root)) == want(rows)


def test_ring_records(spark, rings):
    rows = []
    for (net_id, *key), s, d in rings.of("log"):
        body = (rings.time(s, d["time_unix_nano"]), s["observed_ts"], d["time_unix_nano"], *SEVERITIES.get(d["severity"], (0, "")), d["message"], attributes(d))
        rows.append(("own", net_id, "receiver/logs", "ring", *body, *key, s["abs_index"]))
    assert got(jobs.log_ring_ingest(spark, rings.root, "own")) == want(rows)


def push_points(rings, service):
    for (net_id, *key), s, d in rings.of("metric"):
        kind = KINDS.get(d["kind"], ("gauge", None, None))
        point = (d["name"], d["unit"], "", *kind, d["time_unix_nano"], rings.time(s, d["time_unix_nano"]), d["value"], {k: v for k, v in d["attrs"] if k})
        yield (service, net_id, "receiver/metrics/push", *point), (*key, s["abs_index"])


def pull_points(root, service):
    """Catalogue rows are paired with the samples one by one."""
    catalogue = {tuple(map(_norm, (dict(x) if isinstance(x, list) else x for x in r.values()))): r for r in read(root, "subscriptions")}
    by_symbol = defaultdict(list)
    for r in catalogue.values():
        if r["symbol"] and r["name"]:
            by_symbol[r["symbol"]].append(r)
    buckets = {}
    samples = {tuple(map(_norm, (r[c] for c in P.SAMPLE_COLUMNS))): r for r in read(root, "symbol_samples")}
    for r in samples.values():
        value = next((float(r[c]) for c in "diub" if r[c] is not None), None)
        for sub in by_symbol.get(r["symbol"], []) if value is not None else []:
            cycle = sub["cycle_time_ms"] if (sub["cycle_time_ms"] or 0) > 0 else 500
            us = _norm(r["ts"])
            bucket = r["net_id"], r["symbol"], sub["name"], cycle, us // (1000 * cycle)
            rank = (us, value != value, value if value == value else 0)
            if bucket not in buckets or rank > buckets[bucket][0]:
                buckets[bucket] = rank, value, sub
    last = {}
    for (net_id, symbol, name, *_), ((us, *_), value, sub) in sorted(buckets.items(), key=lambda x: x[1][0][0]):
        if sub["send_on_change"]:
            series = net_id, symbol, name
            if series in last and (value == last[series] or value != value and last[series] != last[series]):
                continue
            last[series] = value
        kind = {"counter": KINDS[1], "updowncounter": KINDS[2]}.get(sub["type"], ("gauge", None, None))
        labels = {k: v for k, v in dict(sub["attributes"]).items() if k}
        yield (service, net_id, "receiver/metrics", name, sub["unit"], sub["description"], *kind, us * 1000, us, value, labels), symbol


def test_metric_points(spark, rings):
    push, pull = list(push_points(rings, "own")), list(pull_points(rings.root, "own"))
    assert got(jobs.metric_ring_ingest(spark, rings.root, "own")) == want((*point, *key) for point, key in push)
    assert got(jobs.pull_metric_ingest(spark, rings.root, "own")) == want((*point, symbol) for point, symbol in pull)
    assert got(jobs.metric_table_build(spark, rings.root, "own")) == want(point for point, _ in push + pull)


def test_event_records(spark, rings):
    polls, rows = sources.state_polls(spark, rings.root), []
    text, number = (lambda x: typed("string", x)), (lambda x: typed("int", i=x))
    for e in [*EV.state_change_events(polls).collect(), *EV.connection_events(polls).collect(), *EV.reconnect_events(polls).collect()]:
        labels = {"event.name": text(e.event_name), "ads.event.source": text("otelcol")}
        if e.event_name == "ads.plc.state_change":
            labels |= {"ads.state.name": text(e.state_name), "ads.state.id": number(e.state_id)}
            if e.previous_name is not None or e.previous_id is not None:
                labels |= {"ads.state.previous": text(e.previous_name), "ads.state.previous_id": number(e.previous_id)}
        rows.append(("own", e.net_id, "receiver/logs", "event", e.ts, e.ts, _norm(e.ts) * 1000, e.severity_number, e.severity_text, e.body, labels))
    assert got(jobs.lifecycle_event_ingest(spark, rings.root, "own")) == want(rows)


def test_logger_client_and_heartbeat_records(spark, rings):
    entry = lambda r: (r.net_id, _norm(r.ts), _norm(r.observed_ts), r.body)
    bodies = Counter(entry(r) for r in syslog_queries.syslog_records(spark, rings.root).collect())
    records = syslog_queries.syslog_ingest(spark, rings.root).collect()
    assert Counter(map(entry, records)) == bodies
    classes = Counter((r.net_id, _norm(r.ts), r.pattern, r.category) for r in syslog_queries.classify_syslog(spark, rings.root).collect())
    named = lambda r, k: r.attributes[k].s if k in r.attributes else None
    assert Counter((r.net_id, _norm(r.ts), named(r, "tclogger_pattern"), named(r, "tclogger_category")) for r in records) == classes
    assert all(r.attributes["tclogger_matched"].b == ("tclogger_pattern" in r.attributes) and r.time_unix_nano == _norm(r.ts) * 1000 for r in records)

    renamed = client_queries.renamed_records(sources.client_logs(spark, rings.root), "plant-collector").select("service_name", "ts", "level_text", "body", "attributes")
    assert got(jobs.client_log_ingest(spark, rings.root)) == got(renamed)
    gauge = heartbeat_queries.heartbeat_gauge(spark, rings.root).collect()
    rows = [("own", r.net_id, "receiver/telemetry", "plc.heartbeat_epoch_s", "s", "gauge", r.ts, r.value, {"ring": r.ring, "symbol": r.symbol}) for r in gauge]
    assert got(jobs.heartbeat_ingest(spark, rings.root, "own")) == want(rows)


def test_hourly_volume(spark, rings):
    hour = lambda ts: _norm(ts) // 3_600_000_000 * 3_600_000_000
    rows = Counter((r.net_id, r.scope, hour(r.ts), r.severity_text) for r in jobs.all_log_records(spark, rings.root).select("net_id", "scope", "ts", "severity_text").collect())
    assert got(jobs.log_volume_hourly(spark, rings.root)) == want((*k, n) for k, n in rows.items())
