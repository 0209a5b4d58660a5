"""Decoding of committed ring slots into typed columns.

Metric slot (672 bytes): u64 time (ns) @0, u32 kind @8, u32 attr count @12
(clamped to 5), name char[128] @16, unit char[32] @144, f64 value @176, five
{key char[32], value char[64]} pairs @184, u32 sequence @668.

Log slot (1280 bytes): u64 time (ns) @0, u32 severity @8, u32 attr count @12
(clamped to 10), message char[192] @16, source char[64] @208, ten
{key char[32], type u8, value byte[63]} entries @272, u32 sequence @1276.

Attribute type codes of log entries: 0 u8, 1 u16, 2 u32, 3 u64, 4 i8, 5 i16,
6 i32, 7 i64, 8 bool, 9 f32, 10 f64, 11 string; any other code is a string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlake.functions.binary import le_f32, le_f64, le_i64, le_int, le_u64, le_uint, nt_string, ns_to_timestamp

METRIC_MAX_ATTRS = 5
LOG_MAX_ATTRS = 10
METRIC_ATTR_BASE = 184
LOG_ATTR_BASE = 272
ATTR_STRIDE = 96

SLOT_KEY = ["net_id", "symbol", "epoch", "snap_seq", "abs_index"]


def _field(blob: Column, offset: int, nbytes: int) -> Column:
    """Hex text of just the ``nbytes`` bytes at ``offset`` (so no field pays for hexing a whole slot)."""
    return F.hex(F.substring(blob, offset + 1, nbytes))


def _u(blob: Column, offset: int, nbytes: int) -> Column:
    return le_uint(_field(blob, offset, nbytes), 0, nbytes)


def _entry(slot: Column, base: int, j: int) -> Column:
    return F.substring(slot, base + j * ATTR_STRIDE + 1, ATTR_STRIDE)


def _first_entries(slot: Column, base: int, count: Column, limit: int, build) -> Column:
    """The first ``count`` (at most ``limit``) fixed-stride entries, each built by ``build(entry_bytes)``.

    Unrolled into ``limit`` guarded expressions, so decoding stays inside
    generated code rather than an interpreted lambda.
    """
    items = [F.when(F.lit(j) < count, build(_entry(slot, base, j))) for j in range(limit)]
    return F.slice(F.array(*items), 1, count)


def _entry_list(slot: Column, base: int, count: Column) -> Column:
    """The first ``count`` fixed-stride entries as an array of binaries (typed decoding then maps over it).

    The typed log attribute decoder is large; mapping it over this array keeps
    one copy of it instead of one per possible entry.
    """
    idx = F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1)
    arr = F.transform(idx, lambda j: F.substring(slot, (j * ATTR_STRIDE + base + 1).cast("int"), F.lit(ATTR_STRIDE)))
    return F.slice(arr, 1, count)


def decode_metric_slots(slots: DataFrame) -> DataFrame:
    """Committed metric slots -> time, kind, name, unit, value and string attributes."""
    s = slots.filter((F.col("ring") == "metric") & (F.col("status") == "committed"))
    slot = F.col("slot")
    attr_count = F.least(_u(slot, 12, 4), F.lit(METRIC_MAX_ATTRS)).cast("int")

    def pair(e: Column) -> Column:
        return F.struct(nt_string(e, 0, 32).alias("key"), nt_string(e, 32, 64).alias("value"))

    out = s.select(
        *SLOT_KEY,
        "observed_ts",
        le_u64(_field(slot, 0, 8), 0).alias("time_unix_nano"),
        _u(slot, 8, 4).alias("kind"),
        attr_count.alias("attr_count"),
        nt_string(slot, 16, 128).alias("name"),
        nt_string(slot, 144, 32).alias("unit"),
        le_f64(_field(slot, 176, 8), 0).alias("value"),
        _first_entries(slot, METRIC_ATTR_BASE, attr_count, METRIC_MAX_ATTRS, pair).alias("attrs"),
    )
    return out.withColumn("ts", ns_to_timestamp(F.col("time_unix_nano"), F.col("observed_ts")))


def _log_attr(entry: Column) -> Column:
    """One 96-byte log attribute entry -> typed struct (key, type, t, s, b, i, d)."""
    code = le_uint(_field(entry, 32, 1), 0, 1).cast("int")
    vh = _field(entry, 33, 8)
    as_int = (
        F.when(code == 0, le_uint(vh, 0, 1))
        .when(code == 1, le_uint(vh, 0, 2))
        .when(code == 2, le_uint(vh, 0, 4))
        .when(code == 3, le_i64(vh, 0))
        .when(code == 4, le_int(vh, 0, 1))
        .when(code == 5, le_int(vh, 0, 2))
        .when(code == 6, le_int(vh, 0, 4))
        .when(code == 7, le_i64(vh, 0))
    )
    is_int = code.between(0, 7)
    is_bool = code == 8
    is_double = code.isin(9, 10)
    t = F.when(is_int, F.lit("int")).when(is_bool, F.lit("bool")).when(is_double, F.lit("double")).otherwise(F.lit("string"))
    return F.struct(
        nt_string(entry, 0, 32).alias("key"),
        code.alias("type"),
        t.alias("t"),
        F.when(~(is_int | is_bool | is_double), nt_string(entry, 33, 63)).alias("s"),
        F.when(is_bool, le_uint(vh, 0, 1) != 0).alias("b"),
        as_int.cast("bigint").alias("i"),
        F.when(code == 9, le_f32(vh, 0)).when(code == 10, le_f64(vh, 0)).alias("d"),
    )


def decode_log_slots(slots: DataFrame) -> DataFrame:
    """Committed log slots -> time, severity, message, source and typed attributes."""
    s = slots.filter((F.col("ring") == "log") & (F.col("status") == "committed"))
    slot = F.col("slot")
    attr_count = F.least(_u(slot, 12, 4), F.lit(LOG_MAX_ATTRS)).cast("int")
    out = s.select(
        *SLOT_KEY,
        "observed_ts",
        le_u64(_field(slot, 0, 8), 0).alias("time_unix_nano"),
        _u(slot, 8, 4).alias("severity"),
        attr_count.alias("attr_count"),
        nt_string(slot, 16, 192).alias("message"),
        nt_string(slot, 208, 64).alias("source"),
        F.transform(_entry_list(slot, LOG_ATTR_BASE, attr_count), _log_attr).alias("attrs"),
    )
    return out.withColumn("ts", ns_to_timestamp(F.col("time_unix_nano"), F.col("observed_ts")))


def last_wins(entries: Column) -> Column:
    """Keep, of an ordered array of structs with a ``key`` field, the last entry per key.

    Few lists repeat a key, so only those pay for the check of every entry
    against the later ones.  The result doesn't depend on the session's map-key
    policy.
    """
    keys = F.transform(entries, lambda x: x["key"])
    last = F.filter(
        entries,
        lambda x, i: ~F.exists(F.slice(entries, i + 2, F.greatest(F.size(entries) - i - 1, F.lit(1))), lambda y: y["key"] == x["key"])
        | (i + 1 == F.size(entries)),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(entries), entries).otherwise(last)


def log_attribute_entries(decoded: DataFrame) -> DataFrame:
    """Add ``entries``: keyed attribute set of each decoded log slot, ordered (key, t, s, b, i, d).

    'ads.source' is set first when source is not empty; the slot's attributes
    follow in order, empty keys skipped, the last value of a key winning.
    """
    src = F.when(
        F.col("source") != "",
        F.array(
            F.struct(
                F.lit("ads.source").alias("key"),
                F.lit("string").alias("t"),
                F.col("source").alias("s"),
                F.lit(None).cast("boolean").alias("b"),
                F.lit(None).cast("bigint").alias("i"),
                F.lit(None).cast("double").alias("d"),
            )
        ),
    ).otherwise(F.array().cast("array<struct<key:string,t:string,s:string,b:boolean,i:bigint,d:double>>"))
    own = F.transform(
        F.filter(F.col("attrs"), lambda a: a["key"] != ""),
        lambda a: F.struct(a["key"].alias("key"), a["t"].alias("t"), a["s"].alias("s"), a["b"].alias("b"), a["i"].alias("i"), a["d"].alias("d")),
    )
    return decoded.withColumn("_entries", F.concat(src, own)).withColumn("entries", last_wins(F.col("_entries"))).drop("_entries")


def attr_struct(e: Column) -> Column:
    return F.struct(e["t"].alias("t"), e["s"].alias("s"), e["b"].alias("b"), e["i"].alias("i"), e["d"].alias("d"))


def entries_to_attr_map(entries: Column) -> Column:
    """Array of distinct-key entries -> map<string, struct<t,s,b,i,d>>."""
    return F.map_from_entries(F.transform(entries, lambda e: F.struct(e["key"], attr_struct(e))))


def with_metric_attribute_map(decoded: DataFrame, out: str = "attributes") -> DataFrame:
    """Add ``out``: metric slot pairs as map<string,string>, empty keys dropped, last value of a key wins."""
    d = decoded.withColumn("_kv", F.filter(F.col("attrs"), lambda a: a["key"] != ""))
    kept = last_wins(F.col("_kv"))
    return d.withColumn(out, F.map_from_entries(F.transform(kept, lambda a: F.struct(a["key"], a["value"])))).drop("_kv")


def metric_kind_columns(kind: Column) -> list[Column]:
    """kind 1 -> cumulative monotonic sum, 2 -> cumulative non-monotonic sum, other -> gauge."""
    is_sum = kind.isin(1, 2)
    return [
        F.when(is_sum, F.lit("sum")).otherwise(F.lit("gauge")).alias("data_type"),
        F.when(kind == 1, F.lit(True)).when(kind == 2, F.lit(False)).alias("is_monotonic"),
        F.when(is_sum, F.lit("cumulative")).alias("temporality"),
    ]
