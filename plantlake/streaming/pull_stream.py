"""Streaming pull metrics: samples bound to the static catalogue, cycle-sampled and change-filtered.

Bound samples wait until the greatest ts seen in earlier micro-batches and this
one is more than the lateness past the end of their subscription cycle.  Every
cycle is therefore complete when it is used, and the cycles of a series are
used in order.  State, as versioned tables:

* ``waiting``: bound samples not used yet;
* ``last``: the last point sent per send-on-change series, which the next one
  is compared with;
* ``seen``: the greatest ts seen.

Samples more than the lateness behind the greatest ts of earlier micro-batches
go to the late table; samples without a numeric value to the rejects table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantlake import sources
from plantlake.operators import outputs as O
from plantlake.operators import pull as P
from plantlake.operators import records as REC
from plantlake.operators.joins import broadcast_if_small
from plantlake.streaming import common as C

DEFAULT_LATENESS_S = 8 * 3600

SERIES_FIELDS = [T.StructField(name, T.StringType()) for name in P.SERIES]
LAST_STATE = T.StructType(SERIES_FIELDS + [T.StructField("ts", T.TimestampType()), T.StructField("value", T.DoubleType())])
WAITING_STATE = T.StructType(
    LAST_STATE.fields
    + [
        T.StructField("sub_id", T.LongType()),
        T.StructField("cycle_ms", T.LongType()),
        T.StructField("plc_type", T.StringType()),
        T.StructField("s", T.StringType()),
    ]
)
SEEN_STATE = T.StructType([T.StructField("max_us", T.LongType())])


def _use(released: DataFrame, last: DataFrame, details: DataFrame, service: str) -> tuple[DataFrame, DataFrame]:
    """(data points, last sent points) of bound samples that fill whole cycles."""
    # points and changes are each computed once for all that follows from them
    points = P.cycle_sampled(released.filter(F.col("value").isNotNull())).checkpoint().join(details, "sub_id").withColumn("_sent", F.lit(False))
    on_change = points.filter(F.col("on_change"))
    sent = last.join(on_change.select(*P.SERIES).distinct(), P.SERIES).withColumn("_sent", F.lit(True))
    changed = P.changed_only(on_change.unionByName(sent, allowMissingColumns=True), ["ts"]).filter(~F.col("_sent")).checkpoint()
    newest = changed.groupBy(*P.SERIES).agg(F.max(F.struct("ts", "value")).alias("_l")).select(*P.SERIES, "_l.ts", "_l.value")
    kept = changed.unionByName(points.filter(~F.col("on_change")))
    last = last.join(newest.select(*P.SERIES), P.SERIES, "left_anti").unionByName(newest)
    return O.pull_point_records(kept, service), last


def pull_metric_stream(
    spark: SparkSession,
    root: str,
    service: str = REC.DEFAULT_SERVICE,
    lateness_s: float = DEFAULT_LATENESS_S,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Pull data points from samples as they arrive; the catalogue is a static table."""
    out = C.job_root(spark, "pull_metric_stream", root)
    catalogue = P.valid_catalogue(sources.subscriptions(spark, root)).persist()
    details = O.catalogue_details(catalogue)
    cat = broadcast_if_small(catalogue)
    stream = sources.read_stream(spark, root, "symbol_samples", max_files_per_trigger)
    lateness_us = int(lateness_s * 1_000_000)
    cycle_us = F.col("cycle_ms") * 1000
    cycle_end = (F.floor(F.unix_micros("ts") / cycle_us) + 1) * cycle_us

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        last = C.read_state(s, out, "last", batch_id, LAST_STATE)
        waiting = C.read_state(s, out, "waiting", batch_id, WAITING_STATE)
        seen = C.read_state(s, out, "seen", batch_id, SEEN_STATE).first()
        arrived = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
        before = seen.max_us if seen else None
        top = max((us for us in (before, arrived) if us is not None), default=0)
        bound = P.bound_samples(batch, cat).select(*WAITING_STATE.fieldNames())
        is_late = F.lit(False) if before is None else F.unix_micros("ts") < before - lateness_us
        C.write_batch(bound.filter(is_late), out, "late", batch_id)
        pool = waiting.unionByName(bound.filter(~is_late)).distinct().persist()
        ready = cycle_end <= top - lateness_us
        points, last = _use(pool.filter(ready), last, details, service)
        C.write_batch(points, out, "records", batch_id)
        C.write_batch(P.rejects_of_bound(pool.filter(ready)), out, "rejects", batch_id)
        C.write_state(last, out, "last", batch_id)
        C.write_state(pool.filter(~ready), out, "waiting", batch_id)
        C.write_state(s.createDataFrame([(top,)], SEEN_STATE), out, "seen", batch_id)
        pool.unpersist()

    C.run_available(stream, process, out, "pull_metric_stream")
    waiting = C.read_state(spark, out, "waiting", None, WAITING_STATE)
    points, _ = _use(waiting, C.read_state(spark, out, "last", None, LAST_STATE), details, service)
    C.write_provisional(points, out, "records", "seen")
    C.write_provisional(P.rejects_of_bound(waiting), out, "rejects", "seen")
    catalogue.unpersist()
    return C.read_with_provisional(spark, out, "records", "seen", O.PULL_COLUMNS)
