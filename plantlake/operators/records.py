"""Projection of the different sources onto log records.

A log record row carries service_name, net_id, scope, record_source, ts,
observed_ts, time_unix_nano (ns, DECIMAL(20,0)), severity_number,
severity_text, body and attributes as map<string, struct<t,s,b,i,d>>, where
``t`` names the used value field ('string', 'bool', 'int', 'double').
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlake.functions.severity import logger_severity_number, logger_severity_text
from plantlake.functions.timecols import ts_nanos

DEFAULT_SERVICE = "plant-collector"

SCOPE_LOGS = "receiver/logs"
SCOPE_LOGGER = "receiver/logs/tclogger"
SCOPE_PULL = "receiver/metrics"
SCOPE_PUSH = "receiver/metrics/push"
SCOPE_TELEMETRY = "receiver/telemetry"

LOGGER_EVENT = "ads.twincat.logger"

LOG_COLUMNS = [
    "service_name",
    "net_id",
    "scope",
    "record_source",
    "ts",
    "observed_ts",
    "time_unix_nano",
    "severity_number",
    "severity_text",
    "body",
    "attributes",
]

METRIC_COLUMNS = [
    "service_name",
    "net_id",
    "scope",
    "name",
    "unit",
    "description",
    "data_type",
    "is_monotonic",
    "temporality",
    "time_unix_nano",
    "ts",
    "value",
    "attributes",
]


def s_attr(v: Column) -> Column:
    """String attribute value."""
    return F.struct(
        F.lit("string").alias("t"),
        v.cast("string").alias("s"),
        F.lit(None).cast("boolean").alias("b"),
        F.lit(None).cast("bigint").alias("i"),
        F.lit(None).cast("double").alias("d"),
    )


def i_attr(v: Column) -> Column:
    """Integer attribute value."""
    return F.struct(
        F.lit("int").alias("t"),
        F.lit(None).cast("string").alias("s"),
        F.lit(None).cast("boolean").alias("b"),
        v.cast("bigint").alias("i"),
        F.lit(None).cast("double").alias("d"),
    )


def b_attr(v: Column) -> Column:
    """Boolean attribute value."""
    return F.struct(
        F.lit("bool").alias("t"),
        F.lit(None).cast("string").alias("s"),
        v.cast("boolean").alias("b"),
        F.lit(None).cast("bigint").alias("i"),
        F.lit(None).cast("double").alias("d"),
    )


def string_map_to_attrs(m: Column) -> Column:
    """map<string,string> -> map<string, struct<t,s,b,i,d>> with every value a string."""
    return F.transform_values(m, lambda k, v: s_attr(v))


def syslog_attributes(df_types: Column, sender: Column, sender_port: Column) -> Column:
    """Logger attributes of a system-logger entry, as map<string,string>."""
    types = F.coalesce(df_types, F.array().cast("array<string>"))
    base = F.create_map(
        F.lit("event.name"),
        F.lit(LOGGER_EVENT),
        F.lit("ads.event.source"),
        F.lit("twincat"),
        F.lit("ads.logger.sender"),
        sender,
        F.lit("ads.logger.sender_port"),
        sender_port.cast("string"),
    )
    with_types = F.map_concat(base, F.create_map(F.lit("ads.logger.types"), F.array_join(types, "|")))
    return F.when(F.size(types) > 0, with_types).otherwise(base)


def syslog_records(entries: DataFrame, service: str = DEFAULT_SERVICE) -> DataFrame:
    """System-logger entries (distinct rows) -> log records with string attributes."""
    e = entries.distinct()
    return e.select(
        F.lit(service).alias("service_name"),
        "net_id",
        F.lit(SCOPE_LOGGER).alias("scope"),
        "ts",
        "observed_ts",
        F.col("message").alias("body"),
        logger_severity_number(F.col("types")).alias("severity_number"),
        logger_severity_text(F.col("types")).alias("severity_text"),
        syslog_attributes(F.col("types"), F.col("sender"), F.col("sender_port")).alias("attributes"),
        "types",
        "sender",
        "sender_port",
        "message",
    )


def client_level_text(level: Column) -> Column:
    """slog level bucket: >= 8 ERROR, >= 4 WARN, >= 0 INFO, else DEBUG."""
    return (
        F.when(level >= 8, F.lit("ERROR"))
        .when(level >= 4, F.lit("WARN"))
        .when(level >= 0, F.lit("INFO"))
        .otherwise(F.lit("DEBUG"))
    )


def distinct_rows(df: DataFrame, map_cols: list[str]) -> DataFrame:
    """``distinct()`` for frames with map columns (maps are compared as sorted entry lists)."""
    d = df
    for c in map_cols:
        d = d.withColumn(c, F.array_sort(F.map_entries(F.col(c))))
    d = d.distinct()
    for c in map_cols:
        d = d.withColumn(c, F.map_from_entries(F.col(c)))
    return d.select(*df.columns)


def client_log_records(lines: DataFrame) -> DataFrame:
    """Client-library diagnostic lines (distinct rows) -> level bucket, prefixed body, string attributes."""
    d = distinct_rows(lines, ["attributes"])
    return d.select(
        "service_name",
        "ts",
        "level",
        client_level_text(F.col("level")).alias("level_text"),
        F.concat(F.col("prefix"), F.col("message")).alias("body"),
        F.coalesce(F.col("attributes"), F.create_map().cast("map<string,string>")).alias("attributes"),
    )
