"""Discovery of telemetry variables in uploaded controller symbol tables.

A symbol table is one upload per (net_id, plc_port), its symbols numbered by
``ord``.  Ring variables are found by a role attribute on the symbol (exact
attribute name, value compared ignoring case) or, only when no symbol has
the attribute, by the type name suffix of the appender block, whose ring
member is ``<name>.ring``.  "First" always means least ``ord``.

Every search is one grouped aggregation per table: ``min`` over
``struct(ord, name)`` candidates, with the attribute and type candidates
computed side by side, so a table is scanned once whatever is searched.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE = ["net_id", "plc_port"]
ROLE_ATTRIBUTE = "otelcol_role"
# role value and type-name suffix (lower case) of each ring kind
RING_MARKERS = {"log": ("log_ring", "otellogappender"), "metric": ("metric_ring", "otelmetriccore")}


@cache
def _fold_pairs() -> tuple[str, str]:
    """Characters that simple case folding maps to another one than lower-casing does, and what it maps them to."""
    chars = [c for c in map(chr, range(0x80, 0x20000)) if len(c.casefold()) == 1 and c.casefold() != c.lower()]
    return "".join(chars), "".join(c.casefold() for c in chars)


def case_folded(text: Column) -> Column:
    """``text`` so that strings which differ in case only become equal (simple Unicode case folding)."""
    return F.translate(F.lower(text), *_fold_pairs())


def has_attribute(attr_name: str, attr_value: str) -> Column:
    """Does the symbol carry attribute ``attr_name`` (exact) with a value equal to ``attr_value`` ignoring case."""
    want = case_folded(F.lit(attr_value))
    return F.exists(F.col("attributes"), lambda a: (a["name"] == F.lit(attr_name)) & a["value"].isNotNull() & (case_folded(a["value"]) == want))


def first_where(cond: Column) -> Column:
    return F.min(F.when(cond, F.struct(F.col("ord").alias("ord"), F.col("name").alias("name"))))


def find_symbol(symbols: DataFrame, attr_name: str, attr_value: str) -> DataFrame:
    g = symbols.groupBy(*TABLE).agg(first_where(has_attribute(attr_name, attr_value)).alias("_f"))
    return g.select(
        *TABLE,
        F.col("_f.name").alias("name"),
        F.col("_f.ord").alias("ord"),
        F.when(F.col("_f").isNotNull(), F.lit("found")).otherwise(F.lit("not_found")).alias("status"),
    )


def _ring_candidates(kind: str) -> list[Column]:
    role, suffix = RING_MARKERS[kind]
    return [
        first_where(has_attribute(ROLE_ATTRIBUTE, role)).alias(f"_{kind}_attr"),
        first_where(F.lower(F.col("type")).endswith(suffix)).alias(f"_{kind}_type"),
    ]


def _ring_pick(kind: str) -> list[Column]:
    a, t = F.col(f"_{kind}_attr"), F.col(f"_{kind}_type")
    symbol = F.when(a.isNotNull(), a["name"]).when(t.isNotNull(), F.concat(t["name"], F.lit(".ring")))
    method = F.when(a.isNotNull(), F.lit("attribute")).when(t.isNotNull(), F.lit("type"))
    return [symbol.alias(f"{kind}_ring_symbol"), method.alias(f"{kind}_method")]


def find_ring(symbols: DataFrame, kind: str) -> DataFrame:
    """Ring variable of the given kind ('log' or 'metric') per table, with method and status."""
    g = symbols.groupBy(*TABLE).agg(*_ring_candidates(kind))
    s, m = _ring_pick(kind)
    g = g.select(*TABLE, s.alias("ring_symbol"), m.alias("method"))
    return g.withColumn("status", F.when(F.col("ring_symbol").isNotNull(), F.lit("found")).otherwise(F.lit("not_found")))


def table_totals(symbols: DataFrame) -> DataFrame:
    """Symbol count, distinct names, symbols with attributes and names listed more than once."""
    per_name = symbols.groupBy(*TABLE, "name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.size("attributes") > 0).alias("wa")
    )
    return per_name.groupBy(*TABLE).agg(
        F.sum("n").cast("bigint").alias("total_symbols"),
        F.count(F.lit(1)).alias("distinct_names"),
        F.sum("wa").cast("bigint").alias("with_attributes"),
        F.count_if(F.col("n") > 1).alias("repeated_names"),
    )


def discovery(symbols: DataFrame) -> DataFrame:
    """Log and metric ring of every table plus its symbol count, in one aggregation."""
    g = symbols.groupBy(*TABLE).agg(*_ring_candidates("log"), *_ring_candidates("metric"), F.count(F.lit(1)).alias("total_symbols"))
    g = g.select(*TABLE, *_ring_pick("log"), *_ring_pick("metric"), "total_symbols")
    found = F.col("log_ring_symbol").isNotNull().cast("int") + F.col("metric_ring_symbol").isNotNull().cast("int")
    status = F.when(found == 2, F.lit("complete")).when(found == 1, F.lit("partial")).otherwise(F.lit("none"))
    return g.select(
        *TABLE,
        F.col("log_ring_symbol"),
        F.col("log_method"),
        F.col("metric_ring_symbol"),
        F.col("metric_method"),
        F.col("total_symbols").cast("bigint").alias("total_symbols"),
        status.alias("status"),
    )


def report(symbols: DataFrame) -> DataFrame:
    """Telemetry-related symbols (name contains 'otel' or 'ring'), one row per attribute."""
    s = symbols.filter(F.lower(F.col("name")).contains("otel") | F.lower(F.col("name")).contains("ring"))
    x = s.select("net_id", "plc_port", "ord", "name", "type", "flags", F.posexplode_outer("attributes").alias("attr_pos", "a"))
    return x.select(
        "net_id",
        "plc_port",
        "ord",
        "name",
        "type",
        F.concat(F.lit("0x"), F.lpad(F.upper(F.hex(F.col("flags"))), 8, "0")).alias("flags_hex"),
        F.col("attr_pos").cast("int").alias("attr_pos"),
        F.col("a.name").alias("attr_name"),
        F.col("a.value").alias("attr_value"),
    )
