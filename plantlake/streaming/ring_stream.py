"""Streaming ring drain with a read cursor per ring kept across micro-batches.

Snapshots arrive out of snap_seq order (some hours late), so a snapshot is
not drained when it arrives: it waits, as a narrow reference (key,
snap_seq, observed_ts), until the greatest observed_ts seen is more than
``lateness`` past it.  By then every earlier snapshot of its ring that is
not itself late has arrived, and the released snapshots of a ring are
drained in snap_seq order by the batch operators, seeded with the ring's
carried cursor (a carried row acts as the latest earlier parsable
snapshot).  Blobs of released snapshots are re-read from the capture files
(an observed_ts range plus a semi-join on the references), so no blob is
held in state.

Snapshots whose observed_ts is more than ``lateness`` behind the greatest
observed_ts of earlier batches, or at or below their ring's last drained
snap_seq, go to the late table.  When the available input is processed,
everything still waiting is drained provisionally.
State per version: cursors (last snap_seq and cursor per ring key), the
waiting references, and the greatest observed_ts seen.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantlake import sources
from plantlake.operators import outputs as O
from plantlake.operators import records as REC
from plantlake.operators import ring as R
from plantlake.operators.joins import broadcast_if_small
from plantlake.plans.jobs import LOG_RING_COLUMNS, LOSS_COLUMNS, METRIC_RING_COLUMNS
from plantlake.schemas import RING_SNAPSHOTS
from plantlake.streaming import common as C

DEFAULT_LATENESS_S = 8 * 3600

CURSOR_STATE = T.StructType(
    [
        T.StructField("net_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField("cursor", T.LongType()),
    ]
)
SEEN_STATE = T.StructType([T.StructField("max_observed_ts", T.TimestampType())])
PENDING_STATE = T.StructType(
    [
        T.StructField("net_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("snap_seq", T.LongType()),
        T.StructField("observed_ts", T.TimestampType()),
    ]
)


def drain_batch(spark: SparkSession, snaps: DataFrame, cursors: DataFrame, max_seen, lateness_s: float):
    """One micro-batch: (plan, slots, late rows, new cursor rows) given the carried cursors."""
    late_ts = F.col("observed_ts") < F.lit(max_seen) - F.expr(f"INTERVAL {int(lateness_s)} SECONDS") if max_seen is not None else F.lit(False)
    tagged = snaps.join(cursors, R.RING_KEY, "left")
    behind = F.col("last_seq").isNotNull() & (F.col("snap_seq") <= F.col("last_seq"))
    tagged = tagged.withColumn("late_reason", F.when(late_ts, F.lit("late")).when(behind, F.lit("behind_cursor")))
    late = tagged.filter(F.col("late_reason").isNotNull()).select(*RING_SNAPSHOTS.fieldNames(), "late_reason")
    fresh = tagged.filter(F.col("late_reason").isNull()).select(*RING_SNAPSHOTS.fieldNames())
    headers = R.snapshot_headers(fresh).checkpoint().withColumn("_carried", F.lit(False))
    carried = cursors.join(fresh.select(*R.RING_KEY, "ring").distinct(), R.RING_KEY).select(
        *[
            (F.col("last_seq").alias("snap_seq") if c == "snap_seq" else
             F.col("cursor").alias("head") if c == "head" else
             F.lit(True).alias("valid") if c == "valid" else
             F.col(c) if c in R.RING_KEY + ["ring"] else
             F.lit(None).cast(headers.schema[c].dataType).alias(c))
            for c in headers.columns if c != "_carried"
        ],
        F.lit(True).alias("_carried"),
    )
    cur = R.with_cursor(headers.unionByName(carried))
    new_cursors = cur.groupBy(*R.RING_KEY).agg(F.max(F.struct("snap_seq", "cursor_after")).alias("_l")).select(
        *R.RING_KEY, F.col("_l.snap_seq").alias("last_seq"), F.col("_l.cursor_after").alias("cursor")
    )
    plan = R.with_read_plan(cur.filter(~F.col("_carried")).drop("_carried"))
    slots = R.visited_slots(fresh, plan)
    return plan, slots, late, new_cursors


def _reread(spark: SparkSession, root: str, ring: str, refs: DataFrame) -> DataFrame:
    """Snapshot rows of the capture table for the given references (any copy of a snapshot will do)."""
    lo, hi = refs.agg(F.min("observed_ts"), F.max("observed_ts")).first()
    src = sources.ring_snapshots(spark, root, ring)
    if lo is None:
        return src.limit(0)
    src = src.filter((F.col("observed_ts") >= F.lit(lo)) & (F.col("observed_ts") <= F.lit(hi)))
    return src.join(broadcast_if_small(refs.select(*R.SNAP_KEY).distinct()), R.SNAP_KEY, "left_semi")


def _release(spark, root, ring, build, service, released, cursors, write):
    """Drain the released references in snap_seq order per ring; ``write(rows, table)`` the records and loss; return new cursors."""
    # blobs are read again for each use: kept, they would fill the executors
    plan, slots, _, new_cursors = drain_batch(spark, _reread(spark, root, ring, released), cursors, None, 0)
    slots = slots.persist(StorageLevel.DISK_ONLY)
    try:
        write(build(slots, service), "records")
        write(R.loss_report(plan, slots).select(*LOSS_COLUMNS), "ring_loss")
        kept = cursors.join(new_cursors.select(*R.RING_KEY), R.RING_KEY, "left_anti").unionByName(new_cursors)
        return kept.checkpoint()
    finally:
        slots.unpersist()


def drain_stream(spark: SparkSession, root: str, ring: str, job: str, build, columns: list[str], service: str, lateness_s: float, max_files_per_trigger: int | None) -> DataFrame:
    out = C.job_root(spark, job, root)
    stream = sources.read_stream(spark, root, "ring_snapshots", max_files_per_trigger).filter(F.col("ring") == ring)
    lateness = F.expr(f"INTERVAL {int(lateness_s)} SECONDS")

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        cursors = C.read_state(s, out, "cursors", batch_id, CURSOR_STATE)
        pending = C.read_state(s, out, "pending", batch_id, PENDING_STATE)
        seen = C.read_state(s, out, "seen", batch_id, SEEN_STATE).first()
        max_seen = seen[0] if seen else None
        refs = batch.select(*R.SNAP_KEY, "observed_ts").join(cursors, R.RING_KEY, "left")
        too_old = (F.col("observed_ts") < F.lit(max_seen) - lateness) if max_seen is not None else F.lit(False)
        behind = F.col("last_seq").isNotNull() & (F.col("snap_seq") <= F.col("last_seq"))
        refs = refs.withColumn("late_reason", F.when(too_old, F.lit("late")).when(behind, F.lit("behind_cursor"))).persist()
        late = batch.join(broadcast_if_small(refs.filter(F.col("late_reason").isNotNull()).select(*R.SNAP_KEY, "late_reason").distinct()), R.SNAP_KEY)
        C.write_batch(late, out, "late", batch_id)
        batch_max = batch.agg(F.max("observed_ts")).first()[0]
        top = max([t for t in (max_seen, batch_max) if t is not None], default=None)
        waiting = pending.unionByName(refs.filter(F.col("late_reason").isNull()).select(*PENDING_STATE.fieldNames())).distinct()
        if top is not None:
            ready = F.col("observed_ts") < F.lit(top) - lateness
            released = waiting.filter(ready).checkpoint()
            waiting = waiting.filter(~ready)
        else:
            released = waiting.limit(0)
        cursors = _release(s, root, ring, build, service, released, cursors, lambda df, table: C.write_batch(df, out, table, batch_id))
        C.write_state(waiting, out, "pending", batch_id)
        C.write_state(cursors, out, "cursors", batch_id)
        C.write_state(s.createDataFrame([(top,)], SEEN_STATE), out, "seen", batch_id)
        refs.unpersist()

    C.run_available(stream, process, out, f"{job}-{abs(hash(out)) % 100000}")
    pending = C.read_state(spark, out, "pending", None, PENDING_STATE)
    cursors = C.read_state(spark, out, "cursors", None, CURSOR_STATE)
    _release(spark, root, ring, build, service, pending, cursors, lambda df, table: C.write_provisional(df, out, table, "seen"))
    return C.read_with_provisional(spark, out, "records", "seen", columns)


def log_ring_stream(spark: SparkSession, root: str, service: str = REC.DEFAULT_SERVICE, lateness_s: float = DEFAULT_LATENESS_S, max_files_per_trigger: int | None = None) -> DataFrame:
    """Log records of the log rings, drained as snapshot files arrive."""
    return drain_stream(spark, root, "log", "log_ring_stream", O.ring_log_records, LOG_RING_COLUMNS, service, lateness_s, max_files_per_trigger)


def metric_ring_stream(spark: SparkSession, root: str, service: str = REC.DEFAULT_SERVICE, lateness_s: float = DEFAULT_LATENESS_S, max_files_per_trigger: int | None = None) -> DataFrame:
    """Push data points of the metric rings, drained as snapshot files arrive."""
    return drain_stream(spark, root, "metric", "metric_ring_stream", O.ring_metric_points, METRIC_RING_COLUMNS, service, lateness_s, max_files_per_trigger)
