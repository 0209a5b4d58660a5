"""Pull metrics: sampled PLC variables bound to a catalogue of metric subscriptions.

A subscription names a PLC variable (``symbol``) and the metric it feeds
(``name``, ``unit``, ``description``, ``type``), how often the controller
samples it (``cycle_time_ms``, 500 ms by default) and whether only changed
values are sent (``send_on_change``; an absent setting means false).  This
module turns captured samples into metric data points:

* value coercion: numbers and booleans become doubles, strings and missing
  values are quarantined as rejects;
* binding: an equi-join on the symbol (one symbol may feed several metrics);
  the catalogue is broadcast only after its row count has been checked;
* cycle sampling: at most one point per subscription cycle, the latest;
* send-on-change: a point is kept only when its value differs from the
  previous point of its series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlake.functions.timecols import MICROS_PER_DAY
from plantlake.operators.joins import broadcast_if_small, dealt
from plantlake.operators.records import distinct_rows
from plantlake.operators.sequences import time_chunk, with_previous

DEFAULT_CYCLE_MS = 500
SCOPE_PULL = "receiver/metrics"
SERIES = ["net_id", "symbol", "name"]
SAMPLE_COLUMNS = ["net_id", "symbol", "ts", "plc_type", "i", "u", "d", "b", "s"]
CATALOGUE_COLUMNS = ["symbol", "name", "unit", "description", "type", "cycle_time_ms", "send_on_change", "attributes"]


def distinct_samples(samples: DataFrame) -> DataFrame:
    return dealt(samples.select(*SAMPLE_COLUMNS), samples.count(), ["net_id", "symbol", "ts"]).distinct()


def coerced_value(df: DataFrame) -> Column:
    """d, else i, else u (nearest double), else 1.0/0.0 for booleans, else null; strings never convert."""
    return F.coalesce(
        F.col("d"),
        F.col("i").cast("double"),
        F.col("u").cast("double"),
        F.when(F.col("b"), F.lit(1.0)).when(~F.col("b"), F.lit(0.0)),
    )


def with_value(samples: DataFrame) -> DataFrame:
    return samples.withColumn("value", coerced_value(samples))


def data_type_columns(type_col: Column) -> list[Column]:
    """Catalogue type -> data_type, is_monotonic, temporality (exact, case-sensitive)."""
    is_sum = type_col.isin("counter", "updowncounter")
    return [
        F.when(is_sum, F.lit("sum")).otherwise(F.lit("gauge")).alias("data_type"),
        F.when(type_col == "counter", F.lit(True)).when(type_col == "updowncounter", F.lit(False)).alias("is_monotonic"),
        F.when(is_sum, F.lit("cumulative")).alias("temporality"),
    ]


def valid_catalogue(subs: DataFrame) -> DataFrame:
    """Distinct catalogue rows with a non-empty symbol and name, with a stable row id ``sub_id``."""
    v = subs.select(*CATALOGUE_COLUMNS).filter(
        F.col("symbol").isNotNull() & (F.col("symbol") != "") & F.col("name").isNotNull() & (F.col("name") != "")
    )
    v = distinct_rows(v, ["attributes"])
    ident = F.to_json(F.struct(*[F.col(c) if c != "attributes" else F.array_sort(F.map_entries(F.col(c))) for c in CATALOGUE_COLUMNS]))
    return v.select(
        F.xxhash64(ident).alias("sub_id"),
        *CATALOGUE_COLUMNS,
        F.when(F.col("cycle_time_ms") > 0, F.col("cycle_time_ms")).otherwise(F.lit(DEFAULT_CYCLE_MS)).cast("bigint").alias("cycle_ms"),
        F.coalesce(F.col("send_on_change"), F.lit(False)).alias("on_change"),
        *data_type_columns(F.col("type")),
    )


def invalid_catalogue(subs: DataFrame, push_ring_enabled: bool = True) -> DataFrame:
    """Offending catalogue rows with the reason; an empty catalogue needs the push ring."""
    d = distinct_rows(subs.select(*CATALOGUE_COLUMNS), ["attributes"])
    no_symbol = F.col("symbol").isNull() | (F.col("symbol") == "")
    no_name = F.col("name").isNull() | (F.col("name") == "")
    bad = d.filter(no_symbol | no_name).select(
        "symbol", "name", F.when(no_symbol, F.lit("symbol is required")).otherwise(F.lit("name is required")).alias("reason")
    )
    empty = (
        subs.agg(F.count(F.lit(1)).alias("n"))
        .filter((F.col("n") == 0) & F.lit(not push_ring_enabled))
        .select(
            F.lit(None).cast("string").alias("symbol"),
            F.lit(None).cast("string").alias("name"),
            F.lit("no subscriptions and push ring disabled").alias("reason"),
        )
    )
    return bad.unionByName(empty)


def bound_samples(samples: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Distinct samples joined to every valid catalogue row of their symbol (value may be null)."""
    s = with_value(distinct_samples(samples))
    return s.join(broadcast_if_small(catalogue), "symbol", "inner")


def binding(samples: DataFrame, subs: DataFrame) -> DataFrame:
    """One data point per distinct sample with a value and matching subscription."""
    b = bound_samples(samples, valid_catalogue(subs)).filter(F.col("value").isNotNull())
    return b.select(
        "net_id",
        "symbol",
        "name",
        "unit",
        "description",
        "ts",
        "value",
        "data_type",
        "is_monotonic",
        "temporality",
        F.lit(SCOPE_PULL).alias("scope"),
        "attributes",
        "sub_id",
        "cycle_ms",
        "on_change",
    )


def rejects(samples: DataFrame, subs: DataFrame) -> DataFrame:
    """Samples of subscribed variables whose value cannot become a number, per subscription."""
    return rejects_of_bound(bound_samples(with_value(samples).filter(F.col("value").isNull()), valid_catalogue(subs)))


def rejects_of_bound(bound: DataFrame) -> DataFrame:
    """Reject rows (with reason) of already bound samples."""
    b = bound.filter(F.col("value").isNull())
    return b.select(
        "net_id",
        "symbol",
        "name",
        "ts",
        "plc_type",
        "s",
        F.when(F.col("s").isNotNull(), F.lit("string")).otherwise(F.lit("missing")).alias("reason"),
    )


def cycle_sampled(points: DataFrame) -> DataFrame:
    """At most one point per series and cycle bucket: the latest, ties by greater value (NaN highest).

    A grouped aggregation with map-side partial aggregation, so a hot series
    is pre-reduced before the shuffle.
    """
    bucket = F.floor(F.unix_micros("ts") / F.lit(1000) / F.col("cycle_ms")).cast("bigint")
    last = F.max(F.struct(F.col("ts").alias("ts"), F.col("value").alias("value"), F.col("sub_id").alias("sub_id")))
    g = points.groupBy(*SERIES, "cycle_ms", bucket.alias("bucket")).agg(last.alias("_last"), F.count(F.lit(1)).alias("samples"))
    return g.select(
        *SERIES,
        F.timestamp_millis(F.col("bucket") * F.col("cycle_ms")).alias("bucket_start"),
        F.col("_last.ts").alias("ts"),
        F.col("_last.value").alias("value"),
        F.col("samples").cast("bigint").alias("samples"),
        F.col("cycle_ms").cast("bigint").alias("cycle_ms"),
        F.col("_last.sub_id").alias("sub_id"),
    )


def numbered_series(catalogue: DataFrame) -> DataFrame:
    """One row per symbol, metric name and cycle of a catalogue.

    ``sub_id`` is the subscription that points of this cycle belong to, and
    ``series`` a number that stands for symbol and name.
    """
    owner = F.max(F.struct("sub_id", "on_change")).alias("_owner")
    s = catalogue.groupBy("symbol", "name", "cycle_ms").agg(owner).select("symbol", "name", "cycle_ms", "_owner.*")
    return s.withColumn("series", F.min("sub_id").over(Window.partitionBy("symbol", "name")))


def latest_points(samples: DataFrame, series: DataFrame) -> DataFrame:
    """The points of :func:`cycle_sampled`, straight from samples and :func:`numbered_series`.

    A repeated sample can't change the latest one of its cycle, so copies need
    not be dropped first.  Numbers stand for the series while samples are moved
    and sorted, and the cycle leads the sort, as it tells most rows apart.
    """
    s = with_value(samples).filter(F.col("value").isNotNull()).select("net_id", "symbol", "ts", "value")
    bucket = F.floor(F.unix_micros("ts") / F.lit(1000) / F.col("cycle_ms")).cast("bigint")
    s = s.join(broadcast_if_small(series.select("symbol", "cycle_ms", "sub_id")), "symbol").select(bucket.alias("bucket"), "sub_id", "net_id", "ts", "value")
    cycle = ["bucket", "sub_id", "net_id"]
    last = dealt(s, samples.count(), cycle).groupBy(*cycle).agg(F.max(F.struct("ts", "value")).alias("_last"))
    return last.select("net_id", "sub_id", "_last.*").join(broadcast_if_small(series.select("sub_id", "series", "on_change")), "sub_id")


def changed_only(points: DataFrame, order: list[str], series: list[str] = SERIES) -> DataFrame:
    """Points whose value differs from the previous point of their series (first kept; NaN equals NaN)."""
    p = points.withColumn("_seen", F.lit(True))
    p = with_previous(p, series, order, ["value", "_seen"], time_chunk("ts", MICROS_PER_DAY))
    keep = F.col("prev__seen").isNull() | ~F.col("value").eqNullSafe(F.col("prev_value"))
    return p.filter(keep).drop("prev_value", "prev__seen", "_seen")


def send_on_change(points: DataFrame) -> DataFrame:
    """Bound samples of send-on-change subscriptions, only when the value changed (ts order, ties by value)."""
    return changed_only(points.filter(F.col("on_change")), ["ts", "value"])
