"""Whole batch jobs: read the captures, build the output tables and write them.

Each job writes under the session's output root (see :mod:`plantlake.sinks`),
replacing its previous output, and returns the written main table read back.
Record tables are partitioned by the UTC date of ``ts``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlake import sources
from plantlake.functions.timecols import MICROS_PER_HOUR, utc_trunc
from plantlake.operators import events as EV
from plantlake.operators import heartbeat as HB
from plantlake.operators import outputs as O
from plantlake.operators import pull as P
from plantlake.operators import records as REC
from plantlake.operators import ring as R
from plantlake.operators import symbols as SY
from plantlake.plans import client_queries, syslog_queries
from plantlake.sinks import LONG_ROWS, read_back, table_location, write_by_day, write_table

SERVICE = REC.DEFAULT_SERVICE
LOSS_COLUMNS = ["net_id", "symbol", "epoch", "snap_seq", "ring", "lost_count", "torn_reads", "capacity", "plc_overflow_total"]
LOG_RING_COLUMNS = REC.LOG_COLUMNS + O.RING_KEY_COLUMNS
METRIC_RING_COLUMNS = REC.METRIC_COLUMNS + O.RING_KEY_COLUMNS


def _ring_job(spark: SparkSession, root: str, ring: str, job: str, build, columns: list[str], service: str) -> DataFrame:
    """Drain one ring kind: records partitioned by day, loss rows to the loss table.

    The visited slots are computed once and kept on executor disk for the two
    writes (records and loss rows); a lost block is recomputed from lineage.
    """
    plan, slots = O.drained_slots(sources.ring_snapshots(spark, root), ring)
    plan = plan.persist(StorageLevel.MEMORY_AND_DISK)
    slots = slots.persist(StorageLevel.DISK_ONLY)
    try:
        path = table_location(spark, job, "records")
        schema = write_by_day(build(slots, service), path)
        write_table(R.loss_report(plan, slots).select(*LOSS_COLUMNS), table_location(spark, job, "ring_loss"))
    finally:
        slots.unpersist()
        plan.unpersist()
    return read_back(spark, path, columns, schema)


def log_ring_ingest(spark: SparkSession, root: str, service: str = SERVICE) -> DataFrame:
    """Drain log-ring snapshots into log records and ring-loss rows."""
    return _ring_job(spark, root, "log", "log_ring_ingest", O.ring_log_records, LOG_RING_COLUMNS, service)


def log_ring_once(spark: SparkSession, root: str, service: str = SERVICE) -> DataFrame:
    """Log records of the log rings, each entry once although every reconnect reads its ring from the start."""
    once = lambda slots, name: O.ring_log_records(R.first_deliveries(slots), name)
    return _ring_job(spark, root, "log", "log_ring_once", once, LOG_RING_COLUMNS, service)


def metric_ring_ingest(spark: SparkSession, root: str, service: str = SERVICE) -> DataFrame:
    """Drain metric-ring snapshots into push data points and ring-loss rows."""
    return _ring_job(spark, root, "metric", "metric_ring_ingest", O.ring_metric_points, METRIC_RING_COLUMNS, service)


def pull_metric_ingest(spark: SparkSession, root: str, service: str = SERVICE) -> DataFrame:
    """Samples -> pull data points; invalid catalogue rows reported, rejects quarantined."""
    samples, subs = sources.symbol_samples(spark, root), sources.subscriptions(spark, root)
    write_table(P.invalid_catalogue(subs), table_location(spark, "pull_metric_ingest", "invalid_subscriptions"))
    write_by_day(P.rejects(samples, subs), table_location(spark, "pull_metric_ingest", "rejects"))
    path = table_location(spark, "pull_metric_ingest", "points")
    schema = write_by_day(O.pull_points(samples, subs, service), path)
    return read_back(spark, path, O.PULL_COLUMNS, schema)


def lifecycle_event_ingest(
    spark: SparkSession, root: str, service: str = SERVICE, plc_state_changes: bool = True, connection_events: bool = True
) -> DataFrame:
    """Poll history -> state-change, connection and reconnect events as log records."""
    path = table_location(spark, "lifecycle_event_ingest", "records")
    schema = write_by_day(O.event_log_records(sources.state_polls(spark, root), service, plc_state_changes, connection_events), path)
    return read_back(spark, path, REC.LOG_COLUMNS, schema)


def client_log_ingest(spark: SparkSession, root: str, service: str = SERVICE) -> DataFrame:
    """Client-library lines -> diagnostics records with normalised attribute keys."""
    r = client_queries.renamed_records(sources.client_logs(spark, root), service)
    cols = ["service_name", "ts", "level_text", "body", "attributes"]
    path = table_location(spark, "client_log_ingest", "records")
    schema = write_by_day(r.select(*cols), path)
    return read_back(spark, path, cols, schema)


def heartbeat_ingest(spark: SparkSession, root: str, service: str = SERVICE) -> DataFrame:
    """Heartbeat readings -> heartbeat gauge points in the metric table."""
    path = table_location(spark, "heartbeat_ingest", "points")
    schema = write_by_day(O.heartbeat_points(sources.heartbeats(spark, root), service), path)
    return read_back(spark, path, O.HEARTBEAT_COLUMNS, schema)


def ring_discovery_job(spark: SparkSession, root: str) -> DataFrame:
    """Log and metric ring variables of every uploaded symbol table."""
    path = table_location(spark, "ring_discovery_job", "discovery")
    write_table(SY.discovery(sources.symbols(spark, root)), path)
    cols = ["net_id", "plc_port", "log_ring_symbol", "log_method", "metric_ring_symbol", "metric_method", "total_symbols", "status"]
    return read_back(spark, path, cols)


def all_log_records(spark: SparkSession, root: str, service: str = SERVICE) -> DataFrame:
    """Ring, logger and event records of all controllers as one DataFrame (union all)."""
    _, slots = O.drained_slots(sources.ring_snapshots(spark, root), "log")
    ring = O.ring_log_records(slots, service).select(*REC.LOG_COLUMNS)
    logger = syslog_queries.syslog_log_records(sources.syslog_entries(spark, root), service).select(*REC.LOG_COLUMNS)
    events = O.event_log_records(sources.state_polls(spark, root), service).select(*REC.LOG_COLUMNS)
    return ring.unionByName(logger).unionByName(events)


def all_metric_points(spark: SparkSession, root: str, service: str = SERVICE) -> DataFrame:
    """Pull and push data points of all controllers as one DataFrame (union all)."""
    _, slots = O.drained_slots(sources.ring_snapshots(spark, root), "metric")
    push = O.ring_metric_points(slots, service).select(*REC.METRIC_COLUMNS)
    pull = O.pull_points(sources.symbol_samples(spark, root), sources.subscriptions(spark, root), service).select(*REC.METRIC_COLUMNS)
    return pull.unionByName(push)


def log_table_build(spark: SparkSession, root: str, service: str = SERVICE) -> DataFrame:
    """One log table of ring, logger and event records, partitioned by day."""
    path = table_location(spark, "log_table_build", "logs")
    schema = write_by_day(all_log_records(spark, root, service), path)
    return read_back(spark, path, REC.LOG_COLUMNS, schema)


def metric_table_build(spark: SparkSession, root: str, service: str = SERVICE) -> DataFrame:
    """One metric table of pull and push data points, partitioned by day."""
    path = table_location(spark, "metric_table_build", "metrics")
    schema = write_by_day(all_metric_points(spark, root, service), path)
    return read_back(spark, path, REC.METRIC_COLUMNS, schema)


DEFAULT_SITE = {"site": "plant-a", "deployment.environment": "prod"}


def site_resource_upsert(spark: SparkSession, root: str, site: dict[str, str] | None = None, service: str = SERVICE) -> DataFrame:
    """Log records with a resource map: identity keys, then the site keys set."""
    return O.with_resource(all_log_records(spark, root, service), DEFAULT_SITE if site is None else site)


def log_volume_hourly(spark: SparkSession, root: str, service: str = SERVICE) -> DataFrame:
    """Records per controller, scope, UTC hour and severity over the unified log records."""
    logs = all_log_records(spark, root, service)
    return logs.groupBy("net_id", "scope", utc_trunc(F.col("ts"), MICROS_PER_HOUR).alias("hour"), "severity_text").agg(
        F.count(F.lit(1)).alias("records")
    )


# records per exported batch line, the batch size of the collector's example pipeline
EXPORT_BATCH = 1000


def _typed_value(v):
    return F.struct(v["s"].alias("stringValue"), v["b"].alias("boolValue"), v["i"].cast("string").alias("intValue"), v["d"].alias("doubleValue"))


def _string_value(v):
    return F.struct(v.alias("stringValue"))


def _otlp_attributes(attrs, typed: bool):
    """Attribute map as an OTLP-style list of {key, value: {stringValue | boolValue | intValue | doubleValue}}."""
    value = _typed_value if typed else _string_value
    return F.transform(F.map_entries(attrs), lambda e: F.struct(e["key"].alias("key"), value(e["value"]).alias("value")))


def _nested_lines(df: DataFrame, signal: str, record) -> DataFrame:
    """Group records into resource/scope batches of at most EXPORT_BATCH records, one JSON line each.

    Batches are cut per (resource, scope, UTC hour) by a hash of the record,
    so no group grows with the history of one controller.
    """
    hour = utc_trunc(F.col("ts"), MICROS_PER_HOUR)
    d = df.withColumn("hour", hour).withColumn("_rec", record)
    # counted where the hour's records are collected, so that they are built and moved once
    n = F.count(F.lit(1)).over(Window.partitionBy("service_name", "net_id", "scope", "hour"))
    d = d.select("service_name", "net_id", "scope", "hour", "_rec", n.alias("_n"))
    nb = F.ceil(F.col("_n") / F.lit(EXPORT_BATCH)).cast("bigint")
    d = d.withColumn("batch", F.pmod(F.xxhash64(F.to_json(F.col("_rec"))), nb))
    g = d.groupBy("service_name", "net_id", "scope", "hour", "batch").agg(F.collect_list("_rec").alias("records"))
    resource = F.array(
        F.struct(F.lit("service.name").alias("key"), F.struct(F.col("service_name").alias("stringValue")).alias("value")),
        F.struct(F.lit("ads.net_id").alias("key"), F.struct(F.col("net_id").alias("stringValue")).alias("value")),
    )
    body_key = "logRecords" if signal == "logs" else "dataPoints"
    line = F.to_json(
        F.struct(
            F.struct(resource.alias("attributes")).alias("resource"),
            F.array(F.struct(F.struct(F.col("scope").alias("name")).alias("scope"), F.col("records").alias(body_key))).alias("scopeRecords"),
        )
    )
    return g.select(
        F.lit(signal).alias("signal"), "net_id", "scope", "hour", "batch", F.size("records").cast("bigint").alias("records"), line.alias("json")
    )


def nested_json_export(spark: SparkSession, root: str, service: str = SERVICE) -> DataFrame:
    """Logs and metrics as nested resource -> scope -> records JSON lines, written as text."""
    logs = all_log_records(spark, root, service)
    log_rec = F.struct(
        F.col("time_unix_nano").cast("string").alias("timeUnixNano"),
        F.unix_micros("observed_ts").cast("decimal(20,0)").__mul__(F.lit(1000)).cast("decimal(20,0)").cast("string").alias("observedTimeUnixNano"),
        F.col("severity_number").alias("severityNumber"),
        F.col("severity_text").alias("severityText"),
        F.struct(F.col("body").alias("stringValue")).alias("body"),
        _otlp_attributes(F.col("attributes"), True).alias("attributes"),
    )
    metrics = all_metric_points(spark, root, service)
    pt_rec = F.struct(
        F.col("name").alias("name"),
        F.col("unit").alias("unit"),
        F.col("description").alias("description"),
        F.col("data_type").alias("dataType"),
        F.col("is_monotonic").alias("isMonotonic"),
        F.col("temporality").alias("aggregationTemporality"),
        F.col("time_unix_nano").cast("string").alias("timeUnixNano"),
        F.when(F.isnan("value") | (F.abs("value") == float("inf")), F.col("value").cast("string")).alias("asDoubleText"),
        F.when(~(F.isnan("value") | (F.abs("value") == float("inf"))), F.col("value")).alias("asDouble"),
        _otlp_attributes(F.col("attributes"), False).alias("attributes"),
    )
    lines = _nested_lines(logs, "logs", log_rec).unionByName(_nested_lines(metrics, "metrics", pt_rec))
    path = table_location(spark, "nested_json_export", "lines")
    lines.write.mode("overwrite").options(**LONG_ROWS).partitionBy("signal").parquet(path)
    out = spark.read.parquet(path)
    out.select("json").write.mode("overwrite").text(table_location(spark, "nested_json_export", "json"))
    return out.select("signal", "net_id", "scope", "hour", "batch", "records", "json")


def fleet_health_summary(spark: SparkSession, root: str) -> DataFrame:
    """One health line per controller from polls, ring loss, heartbeats and logger errors."""
    polls = sources.state_polls(spark, root)
    timeline = EV.poll_timeline(polls)
    null_s, null_d, null_l = F.lit(None).cast("string"), F.lit(None).cast("double"), F.lit(None).cast("bigint")

    def part(df, state=None, outages=None, down=None, lost=None, skew=None, errors=None):
        return df.select(
            "net_id",
            (state if state is not None else F.lit(None).cast("struct<ts:timestamp,state_id:int,state_name:string>")).alias("state"),
            (outages if outages is not None else null_l).alias("outages"),
            (down if down is not None else null_d).alias("down_s"),
            (lost if lost is not None else null_l).alias("lost_entries"),
            (skew if skew is not None else F.lit(None).cast("struct<ts:timestamp,ns:decimal(20,0),skew:double>")).alias("skew"),
            (errors if errors is not None else null_l).alias("logger_errors"),
        )

    d = EV.distinct_polls(polls)
    st = d.groupBy("net_id").agg(F.max(F.when(F.col("ok"), F.struct("ts", "state_id", "state_name"))).alias("s"))
    ep = EV.episodes(timeline).groupBy("net_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.unix_micros("first_ok_ts") - F.unix_micros("lost_ts")).alias("down_us"),
    )
    snaps = sources.ring_snapshots(spark, root)
    loss = R.loss_rows(snaps).groupBy("net_id").agg(F.sum("lost_count").alias("lost"))
    hb = HB.valid_readings(sources.heartbeats(spark, root))
    sk = hb.groupBy("net_id").agg(
        F.max(F.struct("ts", F.col("heartbeat_ns").alias("ns"), HB.skew_seconds(F.col("heartbeat_ns"), F.col("ts")).alias("skew"))).alias("k")
    )
    sev = sources.syslog_entries(spark, root).distinct()
    errs = sev.groupBy("net_id").agg(F.count_if(REC.logger_severity_text(F.col("types")) == "ERROR").alias("e"))
    present = [
        polls.select("net_id"), snaps.select("net_id"), sources.heartbeats(spark, root).select("net_id"), sources.syslog_entries(spark, root).select("net_id"),
    ]
    ids = present[0].unionByName(present[1]).unionByName(present[2]).unionByName(present[3]).distinct()
    u = (
        part(ids)
        .unionByName(part(st, state=F.col("s")))
        .unionByName(part(ep, outages=F.col("n"), down=F.coalesce(F.col("down_us"), F.lit(0)) / F.lit(1e6)))
        .unionByName(part(loss, lost=F.col("lost")))
        .unionByName(part(sk, skew=F.col("k")))
        .unionByName(part(errs, errors=F.col("e")))
    )
    g = u.groupBy("net_id").agg(
        F.max("state").alias("state"),
        F.max("outages").alias("outages"),
        F.max("down_s").alias("down_s"),
        F.max("lost_entries").alias("lost_entries"),
        F.max("skew").alias("skew"),
        F.max("logger_errors").alias("logger_errors"),
    )
    return g.select(
        "net_id",
        F.col("state.state_name").alias("last_state_name"),
        F.coalesce("outages", F.lit(0)).cast("bigint").alias("outages"),
        F.coalesce("down_s", F.lit(0.0)).alias("down_s"),
        F.coalesce("lost_entries", F.lit(0)).cast("bigint").alias("lost_entries"),
        F.col("skew.skew").alias("last_skew_s"),
        F.coalesce("logger_errors", F.lit(0)).cast("bigint").alias("logger_errors"),
    )


def syslog_outage_precursors(spark: SparkSession, root: str, window_s: float = 600) -> DataFrame:
    """Per logger category: messages, those in the window before a connection loss, and losses preceded.

    The range condition ts in [lost_ts - window, lost_ts) is joined on
    (net_id, time bucket of width window): each loss is matched to the two
    buckets its window touches, so only genuinely close pairs are formed.
    """
    polls = sources.state_polls(spark, root)
    polled = EV.distinct_polls(polls).select("net_id").distinct()
    e = syslog_queries.classified(sources.syslog_entries(spark, root))
    e = e.join(polled, "net_id", "left_semi")
    e = e.select(
        "net_id",
        "ts",
        F.struct(*syslog_queries.ENTRY_COLS).alias("entry"),
        F.coalesce(F.col("category"), F.lit("unmatched")).alias("category"),
    )
    w_us = int(round(window_s * 1_000_000))
    losses = EV.poll_timeline(polls).filter(F.col("is_lost")).select("net_id", F.col("ts").alias("lost_ts"))
    eb = e.withColumn("bucket", F.floor(F.unix_micros("ts") / F.lit(w_us)).cast("bigint"))
    lb = losses.withColumn(
        "bucket",
        F.explode(
            F.array_distinct(
                F.array(
                    F.floor((F.unix_micros("lost_ts") - F.lit(w_us)) / F.lit(w_us)).cast("bigint"),
                    F.floor((F.unix_micros("lost_ts") - F.lit(1)) / F.lit(w_us)).cast("bigint"),
                )
            )
        ),
    )
    pairs = eb.join(lb, ["net_id", "bucket"]).filter(
        (F.unix_micros("ts") >= F.unix_micros("lost_ts") - F.lit(w_us)) & (F.col("ts") < F.col("lost_ts"))
    )
    pre = pairs.select("category", "entry").distinct().groupBy("category").agg(F.count(F.lit(1)).alias("precursor_messages"))
    ow = pairs.select("category", "net_id", "lost_ts").distinct().groupBy("category").agg(F.count(F.lit(1)).alias("outages_with"))
    allm = e.groupBy("category").agg(F.count(F.lit(1)).alias("all_messages"))
    total = losses.agg(F.count(F.lit(1)).alias("total_outages")).withColumn("_k", F.lit(1))
    out = allm.join(pre, "category", "left").join(ow, "category", "left").withColumn("_k", F.lit(1)).join(total, "_k").drop("_k")
    return out.select(
        "category",
        F.col("all_messages").cast("bigint"),
        F.coalesce("precursor_messages", F.lit(0)).cast("bigint").alias("precursor_messages"),
        F.coalesce("outages_with", F.lit(0)).cast("bigint").alias("outages_with"),
        F.col("total_outages").cast("bigint"),
    )


# Reference SQL (DuckDB) of the outage precursor and discovery jobs, used by the tests.

def _precursors_sql() -> str:
    from plantlake.plans.event_queries import _TIMELINE
    from plantlake.plans.syslog_queries import _classified_cte

    return f"""WITH {_TIMELINE}, {_classified_cte()},
losses AS (SELECT net_id, ts AS lost_ts FROM l WHERE is_lost),
ent AS (SELECT c.*, coalesce(category, 'unmatched') AS cat, row_number() OVER () AS eid FROM c
        WHERE net_id IN (SELECT DISTINCT net_id FROM state_polls)),
pairs AS (SELECT ent.eid, ent.cat, losses.net_id, losses.lost_ts FROM ent JOIN losses
          ON ent.net_id = losses.net_id AND epoch_us(ent.ts) >= epoch_us(losses.lost_ts) - 600000000 AND ent.ts < losses.lost_ts)
SELECT a.cat AS category, a.n AS all_messages, coalesce(p.n, 0) AS precursor_messages, coalesce(o.n, 0) AS outages_with,
  (SELECT count(*) FROM losses) AS total_outages
FROM (SELECT cat, count(*) AS n FROM ent GROUP BY cat) a
LEFT JOIN (SELECT cat, count(DISTINCT eid) AS n FROM pairs GROUP BY cat) p USING (cat)
LEFT JOIN (SELECT cat, count(*) AS n FROM (SELECT DISTINCT cat, net_id, lost_ts FROM pairs) GROUP BY cat) o USING (cat)"""


SYSLOG_OUTAGE_PRECURSORS_SQL = _precursors_sql()


def _discovery_sql() -> str:
    from plantlake.plans.symbol_queries import FIND_LOG_RING_SQL, FIND_METRIC_RING_SQL, SYMBOL_TABLE_TOTALS_SQL

    return f"""WITH lr AS ({FIND_LOG_RING_SQL}), mr AS ({FIND_METRIC_RING_SQL}), tt AS ({SYMBOL_TABLE_TOTALS_SQL})
SELECT tt.net_id, tt.plc_port, lr.ring_symbol AS log_ring_symbol, lr.method AS log_method, mr.ring_symbol AS metric_ring_symbol,
  mr.method AS metric_method, tt.total_symbols,
  CASE (lr.ring_symbol IS NOT NULL)::INT + (mr.ring_symbol IS NOT NULL)::INT WHEN 2 THEN 'complete' WHEN 1 THEN 'partial' ELSE 'none' END AS status
FROM tt JOIN lr USING (net_id, plc_port) JOIN mr USING (net_id, plc_port)"""


RING_DISCOVERY_JOB_SQL = _discovery_sql()
