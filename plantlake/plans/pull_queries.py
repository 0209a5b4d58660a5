"""Queries over sampled PLC variables and the subscription catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake import sources
from plantlake.functions.timecols import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, seconds_between, utc_trunc
from plantlake.operators import pull as P
from plantlake.operators.sequences import time_chunk, with_previous

BINDING_COLUMNS = [
    "net_id", "symbol", "name", "unit", "description", "ts", "value", "data_type", "is_monotonic", "temporality", "scope", "attributes",
]


def bound(spark: SparkSession, root: str) -> DataFrame:
    return P.binding(sources.symbol_samples(spark, root), sources.subscriptions(spark, root))


def subscription_binding(spark: SparkSession, root: str) -> DataFrame:
    """One data point per distinct sample and matching valid subscription."""
    return bound(spark, root).select(*BINDING_COLUMNS)


def sample_value_coercion(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct sample's value as a double, and whether it converted."""
    s = P.with_value(P.distinct_samples(sources.symbol_samples(spark, root)))
    return s.select("net_id", "symbol", "ts", "plc_type", "value", F.col("value").isNotNull().alias("accepted"))


def sample_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Samples of subscribed variables without a numeric value, with the reason."""
    return P.rejects(sources.symbol_samples(spark, root), sources.subscriptions(spark, root))


def pull_cycle_sampling(spark: SparkSession, root: str) -> DataFrame:
    """At most one point per series and subscription cycle."""
    return P.cycle_sampled(bound(spark, root)).drop("sub_id")


def pull_send_on_change(spark: SparkSession, root: str) -> DataFrame:
    """Samples of send-on-change subscriptions whose value changed."""
    return P.send_on_change(bound(spark, root)).select("net_id", "symbol", "name", "ts", "value")


def subscription_check(spark: SparkSession, root: str, push_ring_enabled: bool = True) -> DataFrame:
    """Catalogue rows without symbol or name; an empty catalogue without the push ring."""
    return P.invalid_catalogue(sources.subscriptions(spark, root), push_ring_enabled)


def subscription_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Samples and controllers per catalogue pair, plus sampled symbols no subscription covers."""
    samples = P.distinct_samples(sources.symbol_samples(spark, root))
    per_symbol = samples.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("samples"),
        F.countDistinct("net_id").alias("controllers"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    pairs = P.valid_catalogue(sources.subscriptions(spark, root)).select("symbol", "name").distinct()
    covered = pairs.join(per_symbol, "symbol", "left").select(
        "symbol",
        "name",
        F.lit(True).alias("covered"),
        F.coalesce(F.col("samples"), F.lit(0)).cast("bigint").alias("samples"),
        F.coalesce(F.col("controllers"), F.lit(0)).cast("bigint").alias("controllers"),
        "first_ts",
        "last_ts",
    )
    uncovered = per_symbol.join(pairs.select("symbol").distinct(), "symbol", "left_anti").select(
        "symbol",
        F.lit(None).cast("string").alias("name"),
        F.lit(False).alias("covered"),
        F.col("samples").cast("bigint"),
        F.col("controllers").cast("bigint"),
        "first_ts",
        "last_ts",
    )
    return covered.unionByName(uncovered)


def sample_gaps(spark: SparkSession, root: str, gap_s: float = 60) -> DataFrame:
    """Silent periods longer than gap_s in each sampled variable's series."""
    ts = sources.symbol_samples(spark, root).select("net_id", "symbol", "ts").distinct()
    p = with_previous(ts, ["net_id", "symbol"], ["ts"], ["ts"], time_chunk("ts", MICROS_PER_DAY))
    p = p.withColumn("gap_seconds", seconds_between(F.col("ts"), F.col("prev_ts")))
    return p.filter(F.col("gap_seconds") > F.lit(float(gap_s))).select(
        "net_id", "symbol", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"), "gap_seconds"
    )


def metric_minute_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per series and UTC minute: count, NaN count, min, max, mean over non-NaN values, last value."""
    b = bound(spark, root)
    finite = F.when(~F.isnan("value"), F.col("value"))
    return b.groupBy(*P.SERIES, utc_trunc(F.col("ts"), MICROS_PER_MINUTE).alias("minute")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.isnan("value")).alias("nan_samples"),
        F.min(finite).alias("min_value"),
        F.max(finite).alias("max_value"),
        F.avg(finite).alias("avg_value"),
        F.max(F.struct("ts", "value")).getField("value").alias("last_value"),
    )


def counter_increase(spark: SparkSession, root: str) -> DataFrame:
    """Hourly increase of monotonic counters per series; a drop counts as a reset from 0."""
    b = bound(spark, root).filter((F.col("data_type") == "sum") & F.col("is_monotonic") & ~F.isnan("value"))
    b = b.select(*P.SERIES, "ts", "value").withColumn("_seen", F.lit(True))
    p = with_previous(b, P.SERIES, ["ts", "value"], ["value", "_seen"], time_chunk("ts", MICROS_PER_DAY)).filter(F.col("prev__seen"))
    reset = F.col("value") < F.col("prev_value")
    add = F.when(reset, F.col("value")).otherwise(F.col("value") - F.col("prev_value"))
    return p.groupBy(*P.SERIES, utc_trunc(F.col("ts"), MICROS_PER_HOUR).alias("hour")).agg(
        F.sum(add).alias("increase"), F.count_if(reset).alias("resets"), F.count(F.lit(1)).alias("points")
    )


def approx_series_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimates: distinct symbols per controller, distinct metric series fleet-wide."""
    from plantlake.operators.sketches import approx_distinct

    samples = sources.symbol_samples(spark, root)
    per_ctrl = samples.groupBy("net_id").agg(approx_distinct(F.col("symbol")).alias("estimate"), F.count(F.lit(1)).alias("samples"))
    per_ctrl = per_ctrl.select(F.lit("controller").alias("scope"), "net_id", F.col("estimate").cast("double"), F.col("samples").cast("bigint"))
    fleet = bound(spark, root).agg(
        approx_distinct(F.struct("net_id", "symbol", "name")).alias("estimate"), F.count(F.lit(1)).alias("samples")
    )
    fleet = fleet.select(F.lit("fleet").alias("scope"), F.lit(None).cast("string").alias("net_id"), F.col("estimate").cast("double"), F.col("samples").cast("bigint"))
    return per_ctrl.unionByName(fleet)


def approx_metric_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Greenwald-Khanna p50, p90 and p99 of each pull metric's finite values."""
    from plantlake.operators.sketches import approx_quantiles

    b = bound(spark, root).filter(~F.isnan("value") & (F.abs("value") != float("inf")))
    g = b.groupBy("name").agg(F.count(F.lit(1)).alias("points"), approx_quantiles(F.col("value"), [0.5, 0.9, 0.99]).alias("q"))
    return g.select("name", F.col("points").cast("bigint"), F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def metric_outliers(spark: SparkSession, root: str, threshold: float = 6.0) -> DataFrame:
    """Points whose distance to the series median exceeds threshold robust deviations (1.4826 MAD).

    Medians are exact lower medians found by distributed bucket selection, so
    no series is ever gathered into one task.
    """
    from plantlake.operators.selection import lower_median

    b = bound(spark, root).filter(~F.isnan("value") & (F.abs("value") != float("inf"))).select(*P.SERIES, "ts", "value")
    b = b.checkpoint()
    med = lower_median(b, P.SERIES, "value", "median")
    d = b.join(med, P.SERIES).withColumn("_dev", F.abs(F.col("value") - F.col("median"))).checkpoint()
    mad = lower_median(d, P.SERIES, "_dev", "mad")
    s = d.join(mad.filter(F.col("mad") > 0), P.SERIES).withColumn("score", F.col("_dev") / (F.lit(1.4826) * F.col("mad")))
    return s.filter(F.col("score") > F.lit(threshold)).select(*P.SERIES, "ts", "value", "median", "mad", "score")


# Reference SQL (DuckDB) of the queries above, used by the tests.

_VALUE = "coalesce(d, CAST(i AS DOUBLE), CAST(u AS DOUBLE), CASE WHEN b THEN 1.0 WHEN NOT b THEN 0.0 END)"
_BOUND = f"""cat AS (
  SELECT DISTINCT symbol, name, unit, description, type, cycle_time_ms, send_on_change, attributes FROM subscriptions
  WHERE symbol IS NOT NULL AND symbol <> '' AND name IS NOT NULL AND name <> ''),
smp AS (SELECT DISTINCT net_id, symbol, ts, plc_type, i, u, d, b, s FROM symbol_samples),
bnd AS (
  SELECT smp.*, {_VALUE} AS value, cat.name, cat.unit, cat.description, cat.type, cat.attributes AS cat_attributes,
    CASE WHEN cat.cycle_time_ms > 0 THEN cat.cycle_time_ms ELSE 500 END AS cycle_ms, coalesce(cat.send_on_change, false) AS on_change,
    CASE WHEN cat.type IN ('counter', 'updowncounter') THEN 'sum' ELSE 'gauge' END AS data_type,
    CASE WHEN cat.type = 'counter' THEN true WHEN cat.type = 'updowncounter' THEN false END AS is_monotonic
  FROM smp JOIN cat USING (symbol)),
pts AS (SELECT * FROM bnd WHERE value IS NOT NULL)"""

SAMPLE_VALUE_COERCION_SQL = f"""
SELECT net_id, symbol, ts, plc_type, {_VALUE} AS value, {_VALUE} IS NOT NULL AS accepted
FROM (SELECT DISTINCT * FROM symbol_samples)
"""

SAMPLE_REJECTS_SQL = f"""WITH {_BOUND}
SELECT net_id, symbol, name, ts, plc_type, s, CASE WHEN s IS NOT NULL THEN 'string' ELSE 'missing' END AS reason FROM bnd WHERE value IS NULL
"""

PULL_CYCLE_SAMPLING_SQL = f"""WITH {_BOUND},
k AS (SELECT *, CAST(floor(epoch_us(ts) / 1000 / cycle_ms) AS BIGINT) AS bucket FROM pts)
SELECT net_id, symbol, name, make_timestamp(bucket * cycle_ms * 1000) AS bucket_start,
  max({{'ts': ts, 'value': value}}).ts AS ts, max({{'ts': ts, 'value': value}}).value AS value, count(*) AS samples, cycle_ms
FROM k GROUP BY net_id, symbol, name, cycle_ms, bucket
"""

PULL_SEND_ON_CHANGE_SQL = f"""WITH {_BOUND},
o AS (SELECT *, lag(value) OVER w AS prev, row_number() OVER w AS rn FROM pts WHERE on_change
      WINDOW w AS (PARTITION BY net_id, symbol, name ORDER BY ts, value))
SELECT net_id, symbol, name, ts, value FROM o WHERE rn = 1 OR value <> prev
"""

SUBSCRIPTION_CHECK_SQL = """
SELECT symbol, name, CASE WHEN symbol IS NULL OR symbol = '' THEN 'symbol is required' ELSE 'name is required' END AS reason
FROM (SELECT DISTINCT * FROM subscriptions)
WHERE symbol IS NULL OR symbol = '' OR name IS NULL OR name = ''
"""

SUBSCRIPTION_COVERAGE_SQL = f"""WITH {_BOUND},
per AS (SELECT symbol, count(*) AS samples, count(DISTINCT net_id) AS controllers, min(ts) AS first_ts, max(ts) AS last_ts FROM smp GROUP BY symbol),
pairs AS (SELECT DISTINCT symbol, name FROM cat)
SELECT pairs.symbol, pairs.name, true AS covered, coalesce(samples, 0) AS samples, coalesce(controllers, 0) AS controllers, first_ts, last_ts
FROM pairs LEFT JOIN per USING (symbol)
UNION ALL
SELECT symbol, NULL, false, samples, controllers, first_ts, last_ts FROM per WHERE symbol NOT IN (SELECT symbol FROM pairs)
"""

SAMPLE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT net_id, symbol, ts FROM symbol_samples),
g AS (SELECT *, lag(ts) OVER (PARTITION BY net_id, symbol ORDER BY ts) AS prev FROM t)
SELECT net_id, symbol, prev AS gap_start, ts AS gap_end, (epoch_us(ts) - epoch_us(prev)) / 1e6 AS gap_seconds
FROM g WHERE (epoch_us(ts) - epoch_us(prev)) / 1e6 > 60
"""

METRIC_MINUTE_ROLLUP_SQL = f"""WITH {_BOUND}
SELECT net_id, symbol, name, make_timestamp(CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) * 60000000) AS minute,
  count(*) AS samples, count(*) FILTER (WHERE isnan(value)) AS nan_samples,
  min(value) FILTER (WHERE NOT isnan(value)) AS min_value, max(value) FILTER (WHERE NOT isnan(value)) AS max_value,
  avg(value) FILTER (WHERE NOT isnan(value)) AS avg_value, max({{'ts': ts, 'value': value}}).value AS last_value
FROM pts GROUP BY ALL
"""

COUNTER_INCREASE_SQL = f"""WITH {_BOUND},
c AS (SELECT *, lag(value) OVER (PARTITION BY net_id, symbol, name ORDER BY ts, value) AS prev
      FROM pts WHERE data_type = 'sum' AND is_monotonic AND NOT isnan(value))
SELECT net_id, symbol, name, make_timestamp(CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) * 3600000000) AS hour,
  sum(CASE WHEN value < prev THEN value ELSE value - prev END) AS increase, count(*) FILTER (WHERE value < prev) AS resets, count(*) AS points
FROM c WHERE prev IS NOT NULL GROUP BY ALL
"""

METRIC_OUTLIERS_SQL = f"""WITH {_BOUND},
f AS (SELECT net_id, symbol, name, ts, value FROM pts WHERE NOT isnan(value) AND abs(value) <> 'inf'::DOUBLE),
m AS (SELECT net_id, symbol, name, quantile_disc(value, 0.5) AS median FROM f GROUP BY ALL),
d AS (SELECT f.*, m.median, abs(f.value - m.median) AS dev FROM f JOIN m USING (net_id, symbol, name)),
a AS (SELECT net_id, symbol, name, quantile_disc(dev, 0.5) AS mad FROM d GROUP BY ALL)
SELECT net_id, symbol, name, ts, value, median, mad, dev / (1.4826 * mad) AS score
FROM d JOIN a USING (net_id, symbol, name) WHERE mad > 0 AND dev / (1.4826 * mad) > 6
"""

SUBSCRIPTION_BINDING_SQL = f"""WITH {_BOUND}
SELECT net_id, symbol, name, unit, description, ts, value, data_type, is_monotonic,
  CASE WHEN data_type = 'sum' THEN 'cumulative' END AS temporality, 'receiver/metrics' AS scope, cat_attributes AS attributes
FROM pts
"""
