"""Builders of the output record layouts: log records and metric data points.

Every builder is a DataFrame -> DataFrame function; the jobs in
:mod:`plantlake.plans.jobs` write their results.  Log records carry typed
attributes, map<string, struct<t, s, b, i, d>>, where ``t`` names the used
value field; metric data points carry string attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlake.functions.severity import ring_severity_number, ring_severity_text
from plantlake.functions.timecols import ts_nanos
from plantlake.operators import events as EV
from plantlake.operators import heartbeat as HB
from plantlake.operators import pull as P
from plantlake.operators import records as REC
from plantlake.operators import ring as R
from plantlake.operators import slots as S
from plantlake.operators.joins import broadcast_if_small

RING_KEY_COLUMNS = ["symbol", "epoch", "snap_seq", "abs_index"]
PULL_COLUMNS = REC.METRIC_COLUMNS + ["symbol"]
HEARTBEAT_COLUMNS = ["service_name", "net_id", "scope", "name", "unit", "data_type", "ts", "value", "attributes"]


def drained_slots(snaps: DataFrame, ring: str) -> tuple[DataFrame, DataFrame]:
    """(drain plan, visited slots with bytes and status) of the snapshots of one ring kind."""
    s = snaps.filter(F.col("ring") == ring)
    plan = R.drain_plan(s)
    return plan, R.visited_slots(s, plan)


def ring_log_records(slots: DataFrame, service: str = REC.DEFAULT_SERVICE) -> DataFrame:
    """Committed log slots -> log records (with the ring key columns)."""
    d = S.log_attribute_entries(S.decode_log_slots(slots))
    return d.select(
        F.lit(service).alias("service_name"),
        "net_id",
        F.lit(REC.SCOPE_LOGS).alias("scope"),
        F.lit("ring").alias("record_source"),
        "ts",
        "observed_ts",
        "time_unix_nano",
        ring_severity_number(F.col("severity")).alias("severity_number"),
        ring_severity_text(F.col("severity")).alias("severity_text"),
        F.col("message").alias("body"),
        S.entries_to_attr_map(F.col("entries")).alias("attributes"),
        *RING_KEY_COLUMNS,
    )


def ring_metric_points(slots: DataFrame, service: str = REC.DEFAULT_SERVICE) -> DataFrame:
    """Committed metric slots -> push data points (with the ring key columns)."""
    d = S.with_metric_attribute_map(S.decode_metric_slots(slots))
    return d.select(
        F.lit(service).alias("service_name"),
        "net_id",
        F.lit(REC.SCOPE_PUSH).alias("scope"),
        "name",
        "unit",
        F.lit("").alias("description"),
        *S.metric_kind_columns(F.col("kind")),
        "time_unix_nano",
        "ts",
        "value",
        "attributes",
        *RING_KEY_COLUMNS,
    )


def pull_point_records(kept: DataFrame, service: str = REC.DEFAULT_SERVICE) -> DataFrame:
    """Cycle-sampled points joined with their catalogue row -> pull data point layout."""
    return kept.select(
        F.lit(service).alias("service_name"),
        "net_id",
        F.lit(P.SCOPE_PULL).alias("scope"),
        "name",
        "unit",
        "description",
        "data_type",
        "is_monotonic",
        "temporality",
        ts_nanos(F.col("ts")).alias("time_unix_nano"),
        "ts",
        "value",
        "attributes",
        "symbol",
    )


def _keyed_attributes() -> Column:
    """Attributes of a subscription without an empty key, worked out before its points take them over."""
    return F.map_filter("attributes", lambda k, v: k != "").alias("attributes")


def catalogue_details(catalogue: DataFrame) -> DataFrame:
    """Per catalogue row id: the columns a data point takes from its subscription (broadcast when small)."""
    return broadcast_if_small(
        catalogue.select("sub_id", "unit", "description", "data_type", "is_monotonic", "temporality", _keyed_attributes(), "on_change")
    )


def with_subscription(points: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Points of numbered series with symbol, metric name and the other columns of their subscription."""
    names = broadcast_if_small(catalogue.select("sub_id", "symbol", "name", "unit", "description", "data_type", "is_monotonic", "temporality", _keyed_attributes()))
    return points.join(names, "sub_id")


def pull_points(samples: DataFrame, subs: DataFrame, service: str = REC.DEFAULT_SERVICE) -> DataFrame:
    """Cycle-sampled pull data points; send-on-change subscriptions keep only changed values."""
    catalogue = P.valid_catalogue(subs).checkpoint()
    # computed once for the three passes over them below
    pts = P.latest_points(samples, P.numbered_series(catalogue)).checkpoint()
    kept = P.changed_only(pts.filter(F.col("on_change")), ["ts"], ["net_id", "series"]).unionByName(pts.filter(~F.col("on_change")))
    return pull_point_records(with_subscription(kept, catalogue), service)


STATE_COLUMNS = ["state_name", "state_id", "previous_name", "previous_id"]


def event_records(ev: DataFrame, service: str = REC.DEFAULT_SERVICE) -> DataFrame:
    """Events -> log records with typed attributes.

    ``ev`` has the event columns plus state_name, state_id, previous_name and
    previous_id (null for connection events).  Every record carries
    event.name and ads.event.source; state events add ads.state.name and
    ads.state.id, and ads.state.previous / ads.state.previous_id when a
    previous state exists.
    """
    is_state = F.col("event_name") == EV.STATE_CHANGE
    has_prev = F.col("previous_id").isNotNull() | F.col("previous_name").isNotNull()
    common = F.create_map(F.lit("event.name"), REC.s_attr(F.col("event_name")), F.lit("ads.event.source"), REC.s_attr(F.lit("otelcol")))
    state = F.create_map(F.lit("ads.state.name"), REC.s_attr(F.col("state_name")), F.lit("ads.state.id"), REC.i_attr(F.col("state_id")))
    prev = F.create_map(
        F.lit("ads.state.previous"), REC.s_attr(F.col("previous_name")),
        F.lit("ads.state.previous_id"), REC.i_attr(F.col("previous_id")),
    )
    attrs = (
        F.when(is_state & has_prev, F.map_concat(common, state, prev))
        .when(is_state, F.map_concat(common, state))
        .otherwise(common)
    )
    return ev.select(
        F.lit(service).alias("service_name"),
        "net_id",
        F.lit(REC.SCOPE_LOGS).alias("scope"),
        F.lit("event").alias("record_source"),
        "ts",
        F.col("ts").alias("observed_ts"),
        ts_nanos(F.col("ts")).alias("time_unix_nano"),
        F.col("severity_number").cast("int").alias("severity_number"),
        "severity_text",
        "body",
        attrs.alias("attributes"),
    )


def event_log_records(
    polls: DataFrame,
    service: str = REC.DEFAULT_SERVICE,
    plc_state_changes: bool = True,
    connection_events: bool = True,
) -> DataFrame:
    """State-change, connection and reconnect events of a poll history as log records."""
    states = EV.state_change_events(polls).select(*EV.EVENT_COLUMNS, *STATE_COLUMNS)
    timeline = EV.poll_timeline(polls)
    ce = EV.connection_events(polls, timeline).unionByName(EV.reconnect_events(polls, timeline).select(*EV.EVENT_COLUMNS))
    conns = ce.select(
        *EV.EVENT_COLUMNS,
        F.lit(None).cast("string").alias("state_name"),
        F.lit(None).cast("int").alias("state_id"),
        F.lit(None).cast("string").alias("previous_name"),
        F.lit(None).cast("int").alias("previous_id"),
    )
    # a disabled kind becomes an empty branch that the optimizer removes
    ev = states.filter(F.lit(plc_state_changes)).unionByName(conns.filter(F.lit(connection_events)))
    return event_records(ev, service)


def heartbeat_points(hb: DataFrame, service: str = REC.DEFAULT_SERVICE) -> DataFrame:
    """Heartbeat gauge readings as metric data points."""
    g = HB.gauge(hb)
    return g.select(
        F.lit(service).alias("service_name"),
        "net_id",
        F.lit(REC.SCOPE_TELEMETRY).alias("scope"),
        F.col("metric_name").alias("name"),
        "unit",
        F.lit("gauge").alias("data_type"),
        "ts",
        "value",
        F.create_map(F.lit("ring"), F.col("ring"), F.lit("symbol"), F.col("symbol")).alias("attributes"),
    )


def with_resource(records: DataFrame, site: dict[str, str] | None = None) -> DataFrame:
    """Add ``resource``: service.name and ads.net_id, then every site key set (replacing)."""
    base = F.create_map(F.lit("service.name"), F.col("service_name"), F.lit("ads.net_id"), F.col("net_id"))
    if not site:
        return records.withColumn("resource", base)
    keys = F.array(*[F.lit(k) for k in site])
    lit_site = F.create_map(*[F.lit(x) for kv in site.items() for x in kv])
    return records.withColumn("resource", F.map_concat(F.map_filter(base, lambda k, v: ~F.array_contains(keys, k)), lit_site))
