"""Queries over captured ring-buffer snapshots: drain steps, decoded slots, loss accounting.

Each function takes (spark, data_dir) and returns a DataFrame; the drain
itself lives in :mod:`plantlake.operators.ring` and :mod:`plantlake.operators.slots`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlake import sources
from plantlake.functions.severity import ring_severity_number, ring_severity_text
from plantlake.functions.timecols import utc_day
from plantlake.operators import ring as R
from plantlake.operators import slots as S

SNAP_KEY = R.SNAP_KEY


def _snaps(spark: SparkSession, root: str, ring: str | None = None) -> DataFrame:
    return sources.ring_snapshots(spark, root, ring)


def ring_header_fields(spark: SparkSession, root: str) -> DataFrame:
    """Parsed 64-byte header of every distinct snapshot; blobs shorter than the header flagged."""
    h = R.snapshot_headers(_snaps(spark, root))
    return h.select(
        *SNAP_KEY,
        "ring",
        "valid",
        "raw_length",
        "header_index",
        "capacity",
        "overflow_cnt",
        "header_heartbeat_ns",
        "effective_capacity",
        "slots_in_blob",
    )


def ring_read_cursor(spark: SparkSession, root: str) -> DataFrame:
    """Consumer read cursor before and after every snapshot, restarting at 0 per epoch."""
    c = R.with_cursor(R.snapshot_headers(_snaps(spark, root)))
    return c.select(*SNAP_KEY, "head", "cursor_before", "cursor_after", "action", "pending")


def ring_pending_and_lap(spark: SparkSession, root: str) -> DataFrame:
    """Lap decision, skipped entries, start index and read length of every draining snapshot."""
    p = R.drain_plan(_snaps(spark, root))
    return p.select(*SNAP_KEY, "ring", "cap", "pending", "skipped", "start_index", "to_read", "lapped")


def ring_slot_positions(spark: SparkSession, root: str) -> DataFrame:
    """Every slot a drain visits, honouring wrap-around and stopping at a cut blob."""
    pos = R.slot_positions(R.drain_plan(_snaps(spark, root)))
    return pos.select(*SNAP_KEY, "ring", "read_order", "abs_index", "slot_position", "byte_offset")


def _visited(spark: SparkSession, root: str, ring: str | None = None, with_bytes: bool = True) -> DataFrame:
    snaps = _snaps(spark, root, ring)
    return R.visited_slots(snaps, R.drain_plan(snaps), with_bytes=with_bytes)


def ring_slot_status(spark: SparkSession, root: str) -> DataFrame:
    """Committed / torn / overwritten status of every visited slot."""
    v = _visited(spark, root, with_bytes=False)
    return v.select(*SNAP_KEY, "ring", "read_order", "abs_index", "sequence", "expected", "status")


def decoded_metric_slots(spark: SparkSession, root: str) -> DataFrame:
    return S.decode_metric_slots(_visited(spark, root, "metric"))


def decoded_log_slots(spark: SparkSession, root: str) -> DataFrame:
    return S.decode_log_slots(_visited(spark, root, "log"))


def metric_slot_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every committed metric slot decoded: time, kind, name, unit, value, string attributes."""
    m = decoded_metric_slots(spark, root)
    return m.select(*S.SLOT_KEY, "time_unix_nano", "ts", "kind", "attr_count", "name", "unit", "value", "attrs")


def log_slot_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every committed log slot decoded: time, severity, message, source, typed attributes."""
    m = decoded_log_slots(spark, root)
    return m.select(*S.SLOT_KEY, "time_unix_nano", "ts", "severity", "attr_count", "message", "source", "attrs")


def log_attribute_map(spark: SparkSession, root: str) -> DataFrame:
    """Keyed attribute set of each committed log slot, one row per resulting key."""
    m = decoded_log_slots(spark, root)
    # explode() would first filter on the size of the list, and so decode the attributes of each slot several more times
    e = S.log_attribute_entries(m).select(*S.SLOT_KEY, F.explode_outer("entries").alias("e")).filter(F.col("e").isNotNull())
    return e.select(*S.SLOT_KEY, "e.key", "e.t", "e.s", "e.b", "e.i", "e.d")


def ring_severity_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Severity number and text of each committed log slot."""
    m = decoded_log_slots(spark, root)
    return m.select(
        *S.SLOT_KEY,
        "severity",
        ring_severity_number(F.col("severity")).alias("severity_number"),
        ring_severity_text(F.col("severity")).alias("severity_text"),
    )


def metric_kind_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Data type, monotonicity and temporality of each committed metric slot."""
    m = decoded_metric_slots(spark, root)
    return m.select(*S.SLOT_KEY, "kind", *S.metric_kind_columns(F.col("kind")))


def ring_loss_report(spark: SparkSession, root: str) -> DataFrame:
    """Lost entries, torn reads, capacity and controller overflow total of each lossy drain."""
    lr = R.loss_rows(_snaps(spark, root))
    return lr.select(*SNAP_KEY, "ring", "lost_count", "torn_reads", "capacity", "plc_overflow_total")


def overflow_parts(loss: DataFrame) -> DataFrame:
    """Loss report rows reduced per ring to what :func:`overflow_totals_of` can add up."""
    return loss.groupBy("net_id", "ring", "symbol").agg(
        F.sum("lost_count").cast("bigint").alias("lost_total"),
        F.count(F.lit(1)).alias("reports"),
        F.max(F.struct("epoch", "snap_seq", "plc_overflow_total")).alias("last"),
    )


def overflow_totals_of(parts: DataFrame) -> DataFrame:
    """Cumulative lost entries per ring (net_id, ring, symbol) from one or more sets of parts."""
    return parts.groupBy("net_id", "ring", "symbol").agg(
        F.lit("ring.overflow_total").alias("metric_name"),
        F.lit("1").alias("unit"),
        F.sum("lost_total").cast("bigint").alias("lost_total"),
        F.sum("reports").cast("bigint").alias("reports"),
        F.max("last").getField("plc_overflow_total").cast("bigint").alias("last_plc_overflow_total"),
    )


def overflow_totals(spark: SparkSession, root: str) -> DataFrame:
    """The collector's ring-overflow counter: lost entries per ring over all epochs."""
    return overflow_totals_of(overflow_parts(R.loss_rows(_snaps(spark, root))))


def torn_read_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily visited-slot counts by status per ring, with drains cut short by a cut blob."""
    snaps = _snaps(spark, root)
    plan = R.drain_plan(snaps).withColumn("day", utc_day(F.col("observed_ts")))
    slots = R.visited_slots(snaps, plan, with_bytes=False)
    per_snap = slots.groupBy(*SNAP_KEY).agg(
        F.count_if(F.col("status") == "committed").alias("committed"),
        F.count_if(F.col("status") == "torn").alias("torn"),
        F.count_if(F.col("status") == "overwritten").alias("overwritten"),
    )
    d = plan.join(per_snap, SNAP_KEY, "left")
    return d.groupBy("net_id", "ring", "symbol", "day").agg(
        F.count(F.lit(1)).alias("drains"),
        F.coalesce(F.sum("committed"), F.lit(0)).cast("bigint").alias("committed"),
        F.coalesce(F.sum("torn"), F.lit(0)).cast("bigint").alias("torn"),
        F.coalesce(F.sum("overwritten"), F.lit(0)).cast("bigint").alias("overwritten"),
        F.count_if(F.col("n_visit") < F.col("to_read")).alias("cut_drains"),
    )


def ring_loss_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of ring entries lost versus delivered per ring."""
    snaps = _snaps(spark, root)
    plan = R.drain_plan(snaps)
    slots = R.visited_slots(snaps, plan, with_bytes=False)
    loss = R.loss_report(plan, slots).select(*SNAP_KEY, "lost_count")
    delivered = slots.groupBy(*SNAP_KEY).agg(F.count_if(F.col("status") == "committed").alias("delivered"))
    d = (
        plan.select(*SNAP_KEY, "ring", utc_day(F.col("observed_ts")).alias("day"))
        .join(delivered, SNAP_KEY, "left")
        .join(loss, SNAP_KEY, "left")
    )
    g = d.groupBy("net_id", "ring", "symbol", "day").agg(
        F.coalesce(F.sum("delivered"), F.lit(0)).cast("bigint").alias("delivered"),
        F.coalesce(F.sum("lost_count"), F.lit(0)).cast("bigint").alias("lost"),
    )
    total = F.col("lost") + F.col("delivered")
    return g.withColumn("loss_ratio", F.when(total > 0, F.col("lost") / total))


def snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Capture completeness per ring epoch: snapshots, redeliveries, missing numbers, unparsable blobs."""
    s = _snaps(spark, root).select(
        "net_id", "symbol", "epoch", "ring", "snap_seq", "observed_ts", (F.length("raw") < R.HEADER_SIZE).alias("short")
    )
    g = s.groupBy("net_id", "symbol", "epoch").agg(
        F.first("ring").alias("ring"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("snap_seq").alias("snapshots"),
        F.min("snap_seq").alias("lo"),
        F.max("snap_seq").alias("hi"),
        F.countDistinct(F.when(F.col("short"), F.col("snap_seq"))).alias("unparsable"),
        F.min("observed_ts").alias("first_observed"),
        F.max("observed_ts").alias("last_observed"),
    )
    return g.select(
        "net_id",
        "symbol",
        "epoch",
        "ring",
        "rows",
        "snapshots",
        (F.col("rows") - F.col("snapshots")).alias("repeated_rows"),
        (F.col("hi") - F.col("lo") + 1 - F.col("snapshots")).cast("bigint").alias("missing"),
        "unparsable",
        "first_observed",
        "last_observed",
    )


def replay_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Ring entries delivered again, byte-identical, after a reconnect restarted the cursor."""
    v = _visited(spark, root).filter(F.col("status") == "committed")
    w = Window.partitionBy("net_id", "symbol", "abs_index", "slot").orderBy("epoch", "snap_seq")
    firsts = v.select(
        "net_id",
        "symbol",
        "ring",
        "abs_index",
        "epoch",
        "snap_seq",
        F.row_number().over(w).alias("nth"),
        F.first("epoch").over(w).alias("first_epoch"),
        F.first("snap_seq").over(w).alias("first_snap_seq"),
    )
    return firsts.filter(F.col("nth") > 1).select(
        "net_id", "symbol", "ring", "abs_index", "epoch", "snap_seq", "first_epoch", "first_snap_seq"
    )


# Reference SQL (DuckDB) of the cursor and completeness queries, used by the tests.

RING_READ_CURSOR_SQL = """
WITH s AS (SELECT DISTINCT net_id, symbol, epoch, snap_seq, head, octet_length(raw) >= 64 AS valid FROM ring_snapshots),
c AS (SELECT *, coalesce(last_value(CASE WHEN valid THEN head END IGNORE NULLS) OVER (
        PARTITION BY net_id, symbol, epoch ORDER BY snap_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cursor_before FROM s),
a AS (SELECT *, CASE WHEN head = cursor_before THEN 'noop' WHEN NOT valid THEN 'invalid' ELSE 'drain' END AS action FROM c)
SELECT net_id, symbol, epoch, snap_seq, head, cursor_before,
  CASE WHEN action = 'invalid' THEN cursor_before ELSE head END AS cursor_after, action,
  CASE WHEN action = 'drain' THEN (head - cursor_before + 4294967296) % 4294967296 ELSE 0 END AS pending
FROM a
"""

SNAPSHOT_GAPS_SQL = """
SELECT net_id, symbol, epoch, any_value(ring) AS ring, count(*) AS rows, count(DISTINCT snap_seq) AS snapshots,
  count(*) - count(DISTINCT snap_seq) AS repeated_rows, max(snap_seq) - min(snap_seq) + 1 - count(DISTINCT snap_seq) AS missing,
  count(DISTINCT snap_seq) FILTER (WHERE octet_length(raw) < 64) AS unparsable, min(observed_ts) AS first_observed, max(observed_ts) AS last_observed
FROM ring_snapshots GROUP BY net_id, symbol, epoch
"""


def ring_delivery_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per ring and UTC day: delivered entries and quantiles of the delay from entry time to the read that delivered it.

    Entries whose own timestamp is 0 carry no time of their own and are
    counted as delivered but left out of the delay figures.
    """
    from plantlake.operators.sketches import approx_quantiles

    snaps = _snaps(spark, root)
    slots = R.visited_slots(snaps, R.drain_plan(snaps))
    cols = [*S.SLOT_KEY, "observed_ts", "ts", "time_unix_nano"]
    dec = S.decode_metric_slots(slots).select(*cols, F.lit("metric").alias("ring")).unionByName(
        S.decode_log_slots(slots).select(*cols, F.lit("log").alias("ring"))
    )
    timed = F.col("time_unix_nano") != 0
    delay = F.when(timed, (F.unix_micros("observed_ts") - F.unix_micros("ts")) / F.lit(1e6))
    g = dec.groupBy("net_id", "ring", "symbol", utc_day(F.col("observed_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count(delay).alias("timed"),
        approx_quantiles(delay, [0.5, 0.9, 0.99]).alias("q"),
        F.max(delay).alias("max_delay_s"),
    )
    return g.select(
        "net_id", "ring", "symbol", "day", "delivered", "timed",
        F.col("q")[0].alias("p50_delay_s"), F.col("q")[1].alias("p90_delay_s"), F.col("q")[2].alias("p99_delay_s"), "max_delay_s",
    )


def ring_lap_headroom(spark: SparkSession, root: str) -> DataFrame:
    """Per ring: how close drains come to lapping (pending versus capacity) and how often they lapped.

    A drain laps when more entries are pending than the ring holds; the
    ratio of the largest pending to the capacity shows the remaining margin.
    Heads that moved backwards (pending near 2^32) are counted apart.
    """
    plan = R.drain_plan(_snaps(spark, root))
    backwards = F.col("pending") >= F.lit(R.TWO_32 // 2)
    return plan.groupBy("net_id", "ring", "symbol").agg(
        F.count(F.lit(1)).alias("drains"),
        F.count_if(F.col("lapped") & ~backwards).alias("lapped_drains"),
        F.count_if(backwards).alias("backward_heads"),
        F.max(F.when(~backwards, F.col("pending"))).alias("max_pending"),
        F.max("cap").alias("capacity"),
        F.max(F.when(~backwards, F.col("pending") / F.col("cap"))).alias("max_fill"),
        F.avg(F.when(~backwards, F.col("pending") / F.col("cap"))).alias("avg_fill"),
    )
