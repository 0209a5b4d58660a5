"""Sequential rules checked against plain-Python models of the same rules."""

import datetime as dt
import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from plantlake.operators import events as EV
from plantlake.operators import rename as RN
from plantlake.plans import client_queries, event_queries, jobs, syslog_queries


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _us(t):
    return int(t.timestamp() * 1_000_000) if t.tzinfo else int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def wedges_model(polls, limit_s=30.0):
    by_ctrl = defaultdict(list)
    for p in {tuple(sorted(r.items())) for r in polls}:
        d = dict(p)
        by_ctrl[d["net_id"]].append(d)
    out = set()
    for net_id, ps in by_ctrl.items():
        start = None
        for p in sorted(ps, key=lambda x: (_us(x["ts"]), x["session"])):
            if p["ok"]:
                start = None
                continue
            t = _us(p["ts"])
            if start is None:
                start = t
            elif t - start >= limit_s * 1_000_000:
                out.add((net_id, p["session"], t, start))
                start = None
    return out


def test_wedged_sessions_example(spark):
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [Row(net_id="1.2.3.4.1.1", session=7, ts=base + dt.timedelta(seconds=s), ok=False, state_name=None, state_id=None, error="EOF")
            for s in (0, 10, 31, 40, 60, 71, 75)]
    df = spark.createDataFrame(rows, "net_id string, session bigint, ts timestamp, ok boolean, state_name string, state_id int, error string")
    got = sorted(_us(r.ts) / 1e6 - _us(base) / 1e6 for r in EV.wedged_sessions(df).collect())
    assert got == [31.0, 71.0]


def test_wedged_sessions_match_model(spark, root):
    polls = pq.read_table(os.path.join(root, "state_polls.parquet")).to_pylist()
    got = {(r.net_id, r.session, _us(r.ts), _us(r.first_failure_ts)) for r in event_queries.wedged_sessions(spark, root).collect()}
    assert got == wedges_model(polls)


def test_attribute_rename_matches_model(spark, root):
    lines = pq.read_table(os.path.join(root, "client_logs.parquet")).to_pylist()
    renames = RN.rename_map()
    want = []
    seen = set()
    for ln in lines:
        key = json.dumps([ln["service_name"], str(ln["ts"]), ln["level"], ln["prefix"], ln["message"], sorted((ln["attributes"] or []))], default=str)
        if key in seen:
            continue
        seen.add(key)
        attrs = dict(ln["attributes"] or [])
        if ln["service_name"] == RN.DEFAULT_SERVICE:
            for camel, snake in renames.items():
                if camel in attrs:
                    v = attrs.pop(camel)
                    if v is not None:
                        attrs[snake] = v
        for k, v in attrs.items():
            want.append((ln["service_name"], _us(ln["ts"]), ln["prefix"] + ln["message"], k, v))
    got = [(r.service_name, _us(r.ts), r.body, r.key, r.value) for r in client_queries.attribute_key_rename(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_snake_case_rule():
    assert RN.snake_case("currentID") == "current_id"
    assert RN.snake_case("localAMS") == "local_ams"
    assert RN.snake_case("totalPacketLength") == "total_packet_length"


def test_log_table_is_union_of_the_three_sources(spark, root):
    from pyspark.sql import functions as F

    logs = jobs.log_table_build(spark, root)
    counts = {r.record_source: r["count"] for r in logs.groupBy("record_source").count().collect()}
    total = sum(counts.values())
    assert counts.get("ring", 0) == jobs.log_ring_ingest(spark, root).count()
    assert counts.get("logger", 0) == syslog_queries.distinct_entries(spark, root).count()
    assert counts.get("event", 0) == jobs.lifecycle_event_ingest(spark, root).count()
    # a rerun replaces the table instead of appending
    logs = jobs.log_table_build(spark, root)
    assert logs.count() == total
    logger = logs.filter(F.col("record_source") == "logger")
    assert logger.filter(F.col("attributes")["ads.logger.sender_port"]["t"] != "int").count() == 0
    assert logger.filter(F.col("attributes")["tclogger_matched"]["t"] != "bool").count() == 0


def test_nested_json_export_round_trip(spark, root):
    from pyspark.sql import functions as F

    lines = jobs.nested_json_export(spark, root)
    per_line = lines.select("signal", "records", F.get_json_object("json", "$.scopeRecords[0].scope.name").alias("scope"))
    assert per_line.filter(F.col("records") > jobs.EXPORT_BATCH).count() == 0
    total_logs = lines.filter(F.col("signal") == "logs").agg(F.sum("records")).first()[0]
    assert total_logs == jobs.all_log_records(spark, root).count()
    total_metrics = lines.filter(F.col("signal") == "metrics").agg(F.sum("records")).first()[0]
    assert total_metrics == jobs.all_metric_points(spark, root).count()


def test_site_resource_upsert(spark, root):
    r = jobs.site_resource_upsert(spark, root, site={"service.name": "site-override", "site": "plant-a"}).limit(50).collect()
    for row in r:
        assert row.resource == {"service.name": "site-override", "ads.net_id": row.net_id, "site": "plant-a"}


def test_activation_components_match_union_find(spark, root):
    acts = syslog_queries.activations(spark, root).select("net_id", "source_net_id").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a in acts:
        find(a.net_id)
        find(a.source_net_id)
        ra, rb = find(a.net_id), find(a.source_net_id)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    controllers = {a.net_id for a in acts}
    want = {}
    for ms in members.values():
        comp = min(ms)
        for n in ms:
            want[n] = (comp, len(ms), n in controllers)
    got = {r.node: (r.component, r.component_size, r.is_controller) for r in syslog_queries.activation_graph_components(spark, root).collect()}
    assert got == want


def test_fleet_health_summary_agrees_with_its_parts(spark, root):
    from pyspark.sql import functions as F

    from plantlake.plans import ring_queries

    got = {r.net_id: r for r in jobs.fleet_health_summary(spark, root).collect()}
    ids = set()
    for t in ("state_polls", "ring_snapshots", "heartbeats", "syslog_entries"):
        ids |= set(pq.read_table(os.path.join(root, f"{t}.parquet"), columns=["net_id"]).column(0).to_pylist())
    assert set(got) == ids
    outages = {r.net_id: r["count"] for r in event_queries.connection_events(spark, root).filter(F.col("event_name") == "ads.connection.lost").groupBy("net_id").count().collect()}
    down = {r.net_id: r.s for r in event_queries.plc_outage_durations(spark, root).groupBy("net_id").agg(F.sum("down_s").alias("s")).collect()}
    lost = {r.net_id: r.s for r in ring_queries.ring_loss_report(spark, root).groupBy("net_id").agg(F.sum("lost_count").alias("s")).collect()}
    errors = {r.net_id: r["count"] for r in syslog_queries.syslog_severity(spark, root).filter(F.col("severity_text") == "ERROR").groupBy("net_id").count().collect()}
    polls = pq.read_table(os.path.join(root, "state_polls.parquet")).to_pylist()
    last_state = {}
    for p in polls:
        if p["ok"]:
            k = (_us(p["ts"]), p["state_id"])
            if p["net_id"] not in last_state or k > last_state[p["net_id"]][0]:
                last_state[p["net_id"]] = (k, p["state_name"])
    for net_id, r in got.items():
        assert r.outages == outages.get(net_id, 0)
        assert abs(r.down_s - (down.get(net_id) or 0.0)) < 1e-6
        assert r.lost_entries == lost.get(net_id, 0)
        assert r.logger_errors == errors.get(net_id, 0)
        assert r.last_state_name == (last_state[net_id][1] if net_id in last_state else None)
