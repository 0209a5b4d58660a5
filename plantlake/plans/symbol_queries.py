"""Queries over uploaded controller symbol tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantlake import sources
from plantlake.operators import symbols as SY

DEFAULT_ATTR_NAME = "otelcol_role"
DEFAULT_ATTR_VALUE = "log_ring"


def find_symbol_by_attribute(spark: SparkSession, root: str, attr_name: str = DEFAULT_ATTR_NAME, attr_value: str = DEFAULT_ATTR_VALUE) -> DataFrame:
    """First symbol per table carrying attribute attr_name with value attr_value (ignoring case)."""
    return SY.find_symbol(sources.symbols(spark, root), attr_name, attr_value)


def find_log_ring(spark: SparkSession, root: str) -> DataFrame:
    """Log ring variable per table: role attribute first, then appender type suffix."""
    return SY.find_ring(sources.symbols(spark, root), "log")


def find_metric_ring(spark: SparkSession, root: str) -> DataFrame:
    """Metric ring variable per table: role attribute first, then metric-core type suffix."""
    return SY.find_ring(sources.symbols(spark, root), "metric")


def symbol_report(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry-related symbols with type, flags and every attribute."""
    return SY.report(sources.symbols(spark, root))


def symbol_table_totals(spark: SparkSession, root: str) -> DataFrame:
    """Size and quality of each uploaded symbol table."""
    return SY.table_totals(sources.symbols(spark, root))


# Reference SQL (DuckDB) of the queries above, used by the tests.

def _has_attr(name: str, value: str) -> str:
    return f"len(list_filter(attributes, lambda a: a.name = '{name}' AND a.value IS NOT NULL AND lower(a.value) = '{value.lower()}')) > 0"


def _ring_sql(role: str, suffix: str) -> str:
    return f"""WITH g AS (
  SELECT net_id, plc_port,
    min({{'ord': ord, 'name': name}}) FILTER (WHERE {_has_attr('otelcol_role', role)}) AS a,
    min({{'ord': ord, 'name': name}}) FILTER (WHERE ends_with(lower(type), '{suffix}')) AS t
  FROM symbols GROUP BY net_id, plc_port)
SELECT net_id, plc_port,
  CASE WHEN a IS NOT NULL THEN a.name WHEN t IS NOT NULL THEN t.name || '.ring' END AS ring_symbol,
  CASE WHEN a IS NOT NULL THEN 'attribute' WHEN t IS NOT NULL THEN 'type' END AS method,
  CASE WHEN a IS NOT NULL OR t IS NOT NULL THEN 'found' ELSE 'not_found' END AS status
FROM g"""


FIND_SYMBOL_BY_ATTRIBUTE_SQL = f"""WITH g AS (
  SELECT net_id, plc_port, min({{'ord': ord, 'name': name}}) FILTER (WHERE {_has_attr(DEFAULT_ATTR_NAME, DEFAULT_ATTR_VALUE)}) AS f
  FROM symbols GROUP BY net_id, plc_port)
SELECT net_id, plc_port, f.name AS name, f.ord AS ord, CASE WHEN f IS NULL THEN 'not_found' ELSE 'found' END AS status FROM g
"""

FIND_LOG_RING_SQL = _ring_sql("log_ring", "otellogappender")

FIND_METRIC_RING_SQL = _ring_sql("metric_ring", "otelmetriccore")

SYMBOL_REPORT_SQL = """
SELECT net_id, plc_port, ord, name, type, '0x' || lpad(upper(printf('%x', flags)), 8, '0') AS flags_hex,
  CASE WHEN len(attributes) > 0 THEN CAST(i - 1 AS INTEGER) END AS attr_pos,
  CASE WHEN len(attributes) > 0 THEN attributes[i].name END AS attr_name,
  CASE WHEN len(attributes) > 0 THEN attributes[i].value END AS attr_value
FROM symbols, LATERAL (SELECT unnest(CASE WHEN len(attributes) > 0 THEN range(1, len(attributes) + 1) ELSE [1] END) AS i)
WHERE contains(lower(name), 'otel') OR contains(lower(name), 'ring')
"""

SYMBOL_TABLE_TOTALS_SQL = """
WITH n AS (SELECT net_id, plc_port, name, count(*) AS n, count(*) FILTER (WHERE len(attributes) > 0) AS wa FROM symbols GROUP BY ALL)
SELECT net_id, plc_port, sum(n) AS total_symbols, count(*) AS distinct_names, sum(wa) AS with_attributes,
  count(*) FILTER (WHERE n > 1) AS repeated_names
FROM n GROUP BY ALL
"""
