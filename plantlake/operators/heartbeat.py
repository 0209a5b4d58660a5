"""Heartbeat readings of controller rings: liveness gauge, clock skew and stalls.

Each ring carries a heartbeat counter, the controller clock in nanoseconds
since 1970.  The collector publishes it as a gauge in seconds, skipping
uninitialised readings (0) and sending only changes; its latest value shows
liveness, its distance to the capture clock shows clock skew, and a value
that stops advancing while readings keep arriving shows a stalled task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlake.functions.timecols import MICROS_PER_DAY, seconds_between, ts_nanos
from plantlake.operators.sequences import time_chunk, with_forward_fill, with_position, with_previous

SERIES = ["net_id", "ring", "symbol"]
GAUGE_NAME = "plc.heartbeat_epoch_s"
GAUGE_UNIT = "s"


def valid_readings(hb: DataFrame) -> DataFrame:
    """Distinct readings with an initialised counter (not null, not 0)."""
    d = hb.select(*SERIES, "ts", "heartbeat_ns").distinct()
    return d.filter(F.col("heartbeat_ns").isNotNull() & (F.col("heartbeat_ns") != 0))


def seconds_of(ns: Column) -> Column:
    return ns.cast("double") / F.lit(1e9)


def skew_seconds(ns: Column, ts: Column) -> Column:
    """Controller clock minus capture clock, in seconds (positive when the controller is ahead)."""
    return seconds_of(ns) - F.unix_micros(ts) / F.lit(1e6)


def _chunk() -> Column:
    return time_chunk("ts", MICROS_PER_DAY)


def gauge(hb: DataFrame) -> DataFrame:
    """Readings whose seconds value differs from the previous valid reading of the series."""
    v = valid_readings(hb).withColumn("value", seconds_of(F.col("heartbeat_ns"))).withColumn("_seen", F.lit(True))
    p = with_previous(v, SERIES, ["ts", "heartbeat_ns"], ["value", "_seen"], _chunk())
    kept = p.filter(F.col("prev__seen").isNull() | (F.col("value") != F.col("prev_value")))
    return kept.select(*SERIES, "ts", "value", F.lit(GAUGE_NAME).alias("metric_name"), F.lit(GAUGE_UNIT).alias("unit"))


def latest(gauge_points: DataFrame) -> DataFrame:
    """Last gauge value per series (greatest ts, ties by greater value) and the number of points."""
    g = gauge_points.groupBy(*SERIES).agg(
        F.max(F.struct(F.col("ts").alias("ts"), F.col("value").alias("value"))).alias("_l"), F.count(F.lit(1)).alias("readings")
    )
    return g.select(*SERIES, F.col("_l.ts").alias("ts"), F.col("_l.value").alias("value"), "readings")


def clock_skew(hb: DataFrame) -> DataFrame:
    """Skew summary per series: readings, min, max, mean and latest skew."""
    v = valid_readings(hb).withColumn("skew_s", skew_seconds(F.col("heartbeat_ns"), F.col("ts")))
    g = v.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("skew_s").alias("min_skew_s"),
        F.max("skew_s").alias("max_skew_s"),
        F.avg("skew_s").alias("avg_skew_s"),
        F.max(F.struct("ts", "heartbeat_ns", "skew_s")).getField("skew_s").alias("last_skew_s"),
    )
    return g


def stalls(hb: DataFrame, min_readings: int = 3) -> DataFrame:
    """Maximal runs of at least ``min_readings`` consecutive valid readings with the same counter."""
    order = ["ts", "heartbeat_ns"]
    v = valid_readings(hb).withColumn("_seen", F.lit(True))
    p = with_previous(v, SERIES, order, ["heartbeat_ns", "_seen"], _chunk())
    starts = F.col("prev__seen").isNull() | (F.col("heartbeat_ns") != F.col("prev_heartbeat_ns"))
    p = p.withColumn("_start", F.when(starts, F.struct(F.col("ts").alias("ts"), F.col("heartbeat_ns").alias("ns"))))
    runs = with_forward_fill(p, SERIES, order, "_start", _chunk(), "run")
    g = runs.groupBy(*SERIES, "run").agg(F.count(F.lit(1)).alias("readings"), F.max("ts").alias("end_ts"))
    g = g.filter(F.col("readings") >= min_readings)
    return g.select(
        *SERIES,
        F.col("run.ts").alias("start_ts"),
        "end_ts",
        "readings",
        F.col("run.ns").alias("stalled_ns"),
        seconds_between(F.col("end_ts"), F.col("run.ts")).alias("stall_s"),
    )


#: Pairs of readings that the drift of a long stretch is taken from; the median of so many is off by 1% of the ranks.
DRIFT_PAIRS = 5000


def clock_drift(hb: DataFrame, step_s: float = 30.0, min_readings: int = 10) -> DataFrame:
    """How fast a controller's clock runs, per stretch between two settings of the clock.

    The skew of a reading is its counter minus its time of capture.  Where it
    changes by more than ``step_s`` the clock was set and a new stretch begins.
    The drift is the median slope over pairs of readings, so stray readings
    don't move it: over all pairs of a short stretch; in a long one every
    reading is paired with a few others, drawn by a hash, so the work grows
    with the readings and not with their square.
    """
    order = ["ts", "heartbeat_ns"]
    moving = with_previous(valid_readings(hb), SERIES, order, ["heartbeat_ns"], _chunk()).filter(~F.col("heartbeat_ns").eqNullSafe(F.col("prev_heartbeat_ns")))
    skew = (F.col("heartbeat_ns") - ts_nanos(F.col("ts"))).alias("skew")
    r = with_previous(moving.select(*SERIES, *order, skew), SERIES, order, ["skew"], _chunk())
    is_set = F.col("prev_skew").isNull() | (F.abs(F.col("skew") - F.col("prev_skew")) > int(step_s * 1_000_000_000))
    r = r.withColumn("_start", F.when(is_set, F.struct(*order)))
    stretch = [*SERIES, "stretch"]
    r = with_forward_fill(r, SERIES, order, "_start", _chunk(), "stretch").select(*stretch, *order, "skew")
    r = with_position(r, stretch, order, _chunk(), "at").checkpoint()
    sizes = r.groupBy(*stretch).agg(F.count(F.lit(1)).alias("readings"), F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"))
    sizes = sizes.filter((F.col("readings") >= min_readings) & (F.col("start_ts") < F.col("end_ts"))).checkpoint()
    n, at = F.col("readings"), F.col("at")
    draws = F.sequence(F.lit(1).cast("bigint"), F.ceil(F.lit(DRIFT_PAIRS) / n))
    # one of the n - 1 other readings
    drawn = F.transform(draws, lambda k: (at + 1 + F.pmod(F.xxhash64(at, k), n - 1)) % n)
    earlier = F.when(at > 0, F.sequence(F.lit(0).cast("bigint"), at - 1))
    pairs = r.join(sizes, stretch).select(*stretch, "ts", "skew", F.explode(F.when(n * (n - 1) / 2 <= DRIFT_PAIRS, earlier).otherwise(drawn)).alias("at"))
    others = r.select(*stretch, "at", F.col("ts").alias("_ts"), F.col("skew").alias("_skew"))
    apart = (F.unix_micros("ts") - F.unix_micros("_ts")).cast("double")
    slope = (F.col("skew") - F.col("_skew")).cast("double") / 1000 / apart * 1_000_000
    slopes = pairs.join(others, [*stretch, "at"]).filter("ts <> _ts").groupBy(*stretch).agg(F.percentile_approx(slope, 0.5, 10_000).alias("drift_ppm"))
    return sizes.join(slopes, stretch).select(*SERIES, "start_ts", "end_ts", "readings", "drift_ppm")
