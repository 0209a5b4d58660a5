"""Queries that relate several capture tables: sampling quality, restarts, ring reads and ring coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake import sources
from plantlake.functions.timecols import MICROS_PER_DAY, MICROS_PER_HOUR, seconds_between
from plantlake.operators import events as EV
from plantlake.operators import heartbeat as HB
from plantlake.operators import pull as P
from plantlake.operators import symbols as SY
from plantlake.operators.selection import lower_median
from plantlake.operators.sequences import time_chunk, with_forward_fill, with_previous
from plantlake.plans import event_queries, pull_queries, symbol_queries, syslog_queries
from plantlake.sinks import read_back, table_location, write_table

RING = ["net_id", "symbol"]


def subscription_cycle_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per controller and subscription: how far the spacing of its samples is from the configured cycle time."""
    times = sources.symbol_samples(spark, root).select(*RING, "ts").distinct()
    subscribed = P.valid_catalogue(sources.subscriptions(spark, root)).select("symbol", "name", "cycle_ms", F.col("on_change").alias("send_on_change")).distinct()
    times = times.join(subscribed.select("symbol").distinct(), "symbol", "left_semi")
    p = with_previous(times, RING, ["ts"], ["ts"], time_chunk("ts", MICROS_PER_DAY)).filter(F.col("prev_ts").isNotNull())
    spacings = p.select(*RING, (F.unix_micros("ts") - F.unix_micros("prev_ts")).alias("us")).checkpoint()
    counted = spacings.groupBy(*RING, "us").agg(F.count(F.lit(1)).alias("n")).join(subscribed, "symbol")
    off = F.col("us") - F.col("cycle_ms") * 1000
    keys = [*RING, "name", "cycle_ms", "send_on_change"]
    # whole microseconds add up exactly; they become milliseconds at the end
    stats = counted.groupBy(*keys).agg(
        F.sum("n").alias("spacings"),
        F.sum(F.col("us") * F.col("n")).alias("total"),
        F.sum(off * F.col("n")).alias("drift"),
        F.sum(F.abs(off) * F.col("n")).alias("deviation"),
        F.max(F.abs(off)).alias("max_deviation"),
    )
    return stats.join(lower_median(spacings, RING, "us"), RING).select(
        *keys, "spacings",
        (F.col("total") / F.col("spacings") / 1000).alias("mean_spacing_ms"),
        (F.col("median") / 1000).alias("median_spacing_ms"),
        (F.col("drift") / F.col("spacings") / 1000).alias("drift_ms"),
        (F.col("deviation") / F.col("spacings") / 1000).alias("mean_deviation_ms"),
        (F.col("max_deviation") / 1000).alias("max_deviation_ms"),
    )


def fault_metric_context(spark: SparkSession, root: str, max_age_s: float = 300) -> DataFrame:
    """For every error in a controller's system log, what each of its metrics read last, at most ``max_age_s`` before.

    A fault asks only for series that have a point in the same or the previous
    period of ``max_age_s``.  These questions are sorted among the points of
    their series, so each finds its point in one pass over both.
    """
    age = int(round(max_age_s * 1_000_000))
    period = F.floor(F.unix_micros("ts") / age)
    faults = syslog_queries.syslog_severity(spark, root).filter("severity_text = 'ERROR'").groupBy("net_id", "ts", "message").agg(F.count(F.lit(1)).alias("equal"))
    points = P.binding(sources.symbol_samples(spark, root), sources.subscriptions(spark, root)).select(*P.SERIES, "ts", "value").checkpoint()
    active = points.select(*P.SERIES, period.alias("period")).distinct()
    asked = faults.withColumn("period", F.explode(F.array(period, period - 1))).join(active, ["net_id", "period"]).drop("period").distinct()
    rows = points.withColumns({"is_fault": F.lit(False), "point": F.struct("ts", "value")}).unionByName(asked.withColumn("is_fault", F.lit(True)), allowMissingColumns=True)
    found = with_forward_fill(rows, P.SERIES, ["ts", "is_fault", "value"], "point", time_chunk("ts", MICROS_PER_DAY), "last").filter("is_fault")
    found = found.filter(F.unix_micros("ts") - F.unix_micros("last.ts") <= age)
    path = table_location(spark, "fault_metric_context", "context")
    context = found.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("equal")))).select(
        "net_id", F.col("ts").alias("fault_ts"), "message", "symbol", "name", F.col("last.ts").alias("point_ts"), F.col("last.value").alias("value"),
        seconds_between(F.col("ts"), F.col("last.ts")).alias("age_s"),
    )
    write_table(context, path)
    return read_back(spark, path, context.columns)


def heartbeat_restart_detection(spark: SparkSession, root: str) -> DataFrame:
    """Controller restarts seen as a heartbeat set back, with the reconnect of the same outage if a poll noticed it.

    Outages of a controller follow each other, so the only candidate is the
    last one that began before the reading.
    """
    readings = HB.valid_readings(sources.read_table(spark, root, "heartbeat_history"))
    p = with_previous(readings, HB.SERIES, ["ts", "heartbeat_ns"], ["ts", "heartbeat_ns"], time_chunk("ts", MICROS_PER_DAY))
    restarts = p.filter(F.col("heartbeat_ns") < F.col("prev_heartbeat_ns")).withColumn("is_reading", F.lit(True))
    outages = EV.reconnect_events(sources.state_polls(spark, root)).select(
        "net_id", F.col("lost_ts").alias("ts"), F.lit(False).alias("is_reading"), F.struct("ts", "outage_s").alias("reconnect")
    )
    both = restarts.unionByName(outages, allowMissingColumns=True)
    order = ["ts", "is_reading", "ring", "symbol", "heartbeat_ns"]
    filled = with_forward_fill(both, ["net_id"], order, "reconnect", time_chunk("ts", MICROS_PER_DAY), "outage").filter("is_reading")
    same_outage = F.col("outage.ts") >= F.col("prev_ts")
    return filled.select(
        *HB.SERIES, "ts", "heartbeat_ns",
        F.col("prev_ts").alias("previous_ts"),
        F.col("prev_heartbeat_ns").alias("previous_ns"),
        ((F.col("prev_heartbeat_ns") - F.col("heartbeat_ns")).cast("double") / 1e9).alias("set_back_s"),
        F.when(same_outage, F.col("outage.ts")).alias("reconnect_ts"),
        F.when(same_outage, F.col("outage.outage_s")).alias("outage_s"),
    )


def metrics_by_plc_state(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of each pull metric by the controller's run state, from the latest poll before each point."""
    points = pull_queries.bound(spark, root).filter(~F.isnan("value") & (F.abs("value") != float("inf")))
    points = points.select("net_id", "ts", "name", "value", F.lit(True).alias("is_point"))
    polls = EV.distinct_polls(sources.state_polls(spark, root)).select(
        "net_id", "ts", "session", F.lit(False).alias("is_point"), F.struct("ok", "state_name").alias("poll")
    )
    both = points.unionByName(polls, allowMissingColumns=True)
    order = ["ts", "is_point", "session"]
    filled = with_forward_fill(both, ["net_id"], order, "poll", time_chunk("ts", MICROS_PER_HOUR), "latest").filter("is_point")
    state = F.when(~F.col("latest.ok"), F.lit("unreachable")).otherwise(F.coalesce("latest.state_name", F.lit("unknown")))
    per_controller = filled.groupBy("name", state.alias("state"), "net_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"), F.sum("value").alias("total")
    )
    return per_controller.groupBy("name", "state").agg(
        F.sum("n").alias("points"),
        F.count(F.lit(1)).alias("controllers"),
        F.min("lo").alias("min_value"),
        F.max("hi").alias("max_value"),
        (F.sum("total") / F.sum("n")).alias("mean_value"),
    )


def ring_read_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per ring read: the head notifications it answered and how long they had waited.

    A notification belongs to the first read at or after it.  Time runs
    backwards in the fill, so that each notification takes the nearest read
    that follows it.
    """
    snapshot_columns = [*RING, "ring", "epoch", "snap_seq", "observed_ts", "head"]
    reads = sources.ring_snapshots(spark, root).select(*snapshot_columns).distinct()
    notifications = sources.read_table(spark, root, "head_notifications").distinct()
    both = reads.select(
        *RING, F.lit(False).alias("is_notification"), F.col("observed_ts").alias("at"), "snap_seq", F.struct("snap_seq", "head").alias("read")
    ).unionByName(
        notifications.select(*RING, F.lit(True).alias("is_notification"), F.col("notified_ts").alias("at"), F.col("head").alias("notified_head")),
        allowMissingColumns=True,
    )
    both = both.withColumn("back", -F.unix_micros("at")).withColumn("back_seq", -F.col("snap_seq"))
    day = F.floor(F.col("back") / MICROS_PER_DAY)
    answered = with_forward_fill(both, RING, ["back", "is_notification", "back_seq"], "read", day, "by").filter("is_notification")
    per_read = answered.filter(F.col("by").isNotNull()).groupBy(*RING, F.col("by.snap_seq").alias("snap_seq")).agg(
        F.count(F.lit(1)).alias("notifications"),
        F.min("at").alias("first_notified_ts"),
        F.max(F.when(F.col("notified_head") == F.col("by.head"), F.col("at"))).alias("notified_ts"),
    )
    return reads.join(per_read, [*RING, "snap_seq"], "left").select(
        *RING, "ring", "epoch", "snap_seq", "observed_ts",
        F.coalesce("notifications", F.lit(0)).cast("bigint").alias("notifications"),
        "first_notified_ts",
        "notified_ts",
        seconds_between(F.col("observed_ts"), F.col("notified_ts")).alias("read_latency_s"),
        seconds_between(F.col("observed_ts"), F.col("first_notified_ts")).alias("waited_s"),
    )


def ring_capture_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rings found in symbol tables against rings captured: captured, silent or undiscovered."""
    symbols = sources.symbols(spark, root)
    found = [
        SY.find_ring(symbols, ring).filter(F.col("ring_symbol").isNotNull()).select("net_id", F.lit(ring).alias("ring"), F.col("ring_symbol").alias("symbol"))
        for ring in ("log", "metric")
    ]
    discovered = found[0].unionByName(found[1]).withColumn("discovered", F.lit(True))
    reads = sources.ring_snapshots(spark, root).select(*HB.SERIES, "snap_seq", F.col("observed_ts").alias("seen_ts")).distinct()
    beats = sources.heartbeats(spark, root).distinct()
    beats = beats.select(*HB.SERIES, F.when(F.coalesce(F.col("heartbeat_ns"), F.lit(0)) != 0, F.col("ts")).alias("seen_ts"))
    rows = (
        discovered.unionByName(reads.withColumn("snapshot", F.lit(True)), allowMissingColumns=True)
        .unionByName(beats.withColumn("reading", F.col("seen_ts").isNotNull()), allowMissingColumns=True)
    )
    rings = rows.groupBy(*HB.SERIES).agg(
        F.coalesce(F.max("discovered"), F.lit(False)).alias("discovered"),
        F.count_if("snapshot").alias("snapshots"),
        F.count_if("reading").alias("readings"),
        F.max("seen_ts").alias("last_seen_ts"),
    )
    status = F.when(~F.col("discovered"), "undiscovered").when(F.col("snapshots") > 0, "captured").otherwise("silent")
    return rings.withColumn("status", status)


# Reference SQL (DuckDB) of the queries above, used by the tests.

_CYCLE = "CASE WHEN cycle_time_ms > 0 THEN cycle_time_ms ELSE 500 END"

SUBSCRIPTION_CYCLE_DRIFT_SQL = f"""WITH
t AS (SELECT DISTINCT net_id, symbol, ts FROM symbol_samples),
d AS (SELECT net_id, symbol, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY net_id, symbol ORDER BY ts)) AS us FROM t),
c AS (SELECT DISTINCT symbol, name, {_CYCLE} AS cycle_ms, coalesce(send_on_change, false) AS send_on_change
      FROM subscriptions WHERE symbol <> '' AND name <> '')
SELECT net_id, symbol, name, cycle_ms, send_on_change, count(*) AS spacings, sum(us) / count(*) / 1000 AS mean_spacing_ms,
  quantile_disc(us, 0.5) / 1000 AS median_spacing_ms, sum(us - cycle_ms * 1000) / count(*) / 1000 AS drift_ms,
  sum(abs(us - cycle_ms * 1000)) / count(*) / 1000 AS mean_deviation_ms, max(abs(us - cycle_ms * 1000)) / 1000 AS max_deviation_ms
FROM d JOIN c USING (symbol) WHERE us IS NOT NULL GROUP BY net_id, symbol, name, cycle_ms, send_on_change
"""

HEARTBEAT_RESTART_DETECTION_SQL = f"""WITH
v AS (SELECT DISTINCT * FROM heartbeat_history WHERE heartbeat_ns IS NOT NULL AND heartbeat_ns <> 0),
l AS (SELECT *, lag(ts) OVER w AS previous_ts, lag(heartbeat_ns) OVER w AS previous_ns FROM v
      WINDOW w AS (PARTITION BY net_id, ring, symbol ORDER BY ts, heartbeat_ns)),
r AS (SELECT net_id AS n, ts AS back_ts, lost_ts, outage_s AS took FROM ({event_queries.RECONNECT_EVENTS_SQL}))
SELECT net_id, ring, symbol, ts, heartbeat_ns, previous_ts, previous_ns, CAST(previous_ns - heartbeat_ns AS DOUBLE) / 1e9 AS set_back_s,
  max(back_ts) AS reconnect_ts, max({{'ts': back_ts, 'took': took}}).took AS outage_s
FROM l LEFT JOIN r ON n = net_id AND lost_ts <= ts AND back_ts >= previous_ts
WHERE heartbeat_ns < previous_ns GROUP BY ALL
"""

METRICS_BY_PLC_STATE_SQL = f"""WITH
b AS (SELECT row_number() OVER () AS id, net_id, name, ts, value FROM ({pull_queries.SUBSCRIPTION_BINDING_SQL}) WHERE isfinite(value)),
p AS (SELECT DISTINCT net_id, ts, session, ok, state_name FROM state_polls),
q AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY net_id, ts ORDER BY session DESC) = 1)
SELECT name, CASE WHEN NOT ok THEN 'unreachable' ELSE coalesce(state_name, 'unknown') END AS state, count(*) AS points,
  count(DISTINCT b.net_id) AS controllers, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM b ASOF LEFT JOIN q ON b.net_id = q.net_id AND b.ts >= q.ts GROUP BY ALL
"""

RING_READ_LATENCY_SQL = """WITH
s AS (SELECT DISTINCT net_id, symbol, ring, epoch, snap_seq, observed_ts, head FROM ring_snapshots),
n AS (SELECT DISTINCT net_id, symbol, ring, notified_ts, head FROM head_notifications),
f AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY net_id, symbol, observed_ts ORDER BY snap_seq) = 1),
a AS (SELECT f.net_id, f.symbol, f.snap_seq, count(*) AS c, min(notified_ts) AS first_ts, max(notified_ts) FILTER (WHERE n.head = f.head) AS last_ts
      FROM n ASOF JOIN f ON n.net_id = f.net_id AND n.symbol = f.symbol AND n.notified_ts <= f.observed_ts GROUP BY ALL)
SELECT net_id, symbol, ring, epoch, snap_seq, observed_ts, coalesce(c, 0) AS notifications, first_ts AS first_notified_ts, last_ts AS notified_ts,
  (epoch_us(observed_ts) - epoch_us(last_ts)) / 1e6 AS read_latency_s, (epoch_us(observed_ts) - epoch_us(first_ts)) / 1e6 AS waited_s
FROM s LEFT JOIN a USING (net_id, symbol, snap_seq)
"""

RING_CAPTURE_COVERAGE_SQL = f"""WITH
d AS (SELECT DISTINCT net_id, 'log' AS ring, ring_symbol AS symbol FROM ({symbol_queries.FIND_LOG_RING_SQL}) WHERE ring_symbol IS NOT NULL
      UNION SELECT DISTINCT net_id, 'metric', ring_symbol FROM ({symbol_queries.FIND_METRIC_RING_SQL}) WHERE ring_symbol IS NOT NULL),
s AS (SELECT net_id, ring, symbol, count(DISTINCT snap_seq) AS snapshots, max(observed_ts) AS read_ts FROM ring_snapshots GROUP BY ALL),
h AS (SELECT net_id, ring, symbol, count(*) AS readings, max(ts) AS ts FROM
      (SELECT DISTINCT * FROM heartbeats WHERE heartbeat_ns IS NOT NULL AND heartbeat_ns <> 0) GROUP BY ALL),
k AS (SELECT * FROM d UNION SELECT net_id, ring, symbol FROM ring_snapshots UNION SELECT net_id, ring, symbol FROM heartbeats)
SELECT net_id, ring, symbol, d.net_id IS NOT NULL AS discovered, coalesce(snapshots, 0) AS snapshots, coalesce(readings, 0) AS readings,
  greatest(read_ts, ts) AS last_seen_ts,
  CASE WHEN d.net_id IS NULL THEN 'undiscovered' WHEN snapshots > 0 THEN 'captured' ELSE 'silent' END AS status
FROM k LEFT JOIN d USING (net_id, ring, symbol) LEFT JOIN s USING (net_id, ring, symbol) LEFT JOIN h USING (net_id, ring, symbol)
"""

FAULT_METRIC_CONTEXT_SQL = f"""
WITH points AS ({pull_queries.SUBSCRIPTION_BINDING_SQL}),
faults AS (SELECT row_number() OVER () AS id, net_id, ts, message FROM ({syslog_queries.SYSLOG_SEVERITY_SQL}) WHERE severity_text = 'ERROR'),
pairs AS (SELECT f.id, f.net_id, f.ts AS fault_ts, message, symbol, name, p.ts AS point_ts, value,
    row_number() OVER (PARTITION BY f.id, symbol, name ORDER BY p.ts DESC, value DESC) AS nth
  FROM faults f JOIN points p ON f.net_id = p.net_id AND p.ts <= f.ts AND epoch_us(p.ts) >= epoch_us(f.ts) - 300000000)
SELECT net_id, fault_ts, message, symbol, name, point_ts, value, (epoch_us(fault_ts) - epoch_us(point_ts)) / 1e6 AS age_s FROM pairs WHERE nth = 1
"""
