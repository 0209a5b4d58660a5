"""Queries over the controller client library's diagnostic lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake import sources
from plantlake.operators import records as REC
from plantlake.operators.rename import DEFAULT_SERVICE, normalise_keys


def client_log_records(spark: SparkSession, root: str) -> DataFrame:
    """Level bucket, prefixed message and string attributes of each distinct line."""
    return REC.client_log_records(sources.client_logs(spark, root))


def renamed_records(lines: DataFrame, service: str = DEFAULT_SERVICE) -> DataFrame:
    """Client log records with the camelCase keys of ``service`` renamed to snake_case."""
    r = REC.client_log_records(lines)
    attrs = F.when(F.col("service_name") == F.lit(service), normalise_keys(F.col("attributes"))).otherwise(F.col("attributes"))
    return r.withColumn("attributes", attrs)


def attribute_key_rename(spark: SparkSession, root: str, service: str = DEFAULT_SERVICE) -> DataFrame:
    """One row per distinct line and resulting attribute key after renaming."""
    r = renamed_records(sources.client_logs(spark, root), service)
    x = r.select("service_name", "ts", "body", F.explode("attributes").alias("key", "value"))
    return x


# Reference SQL (DuckDB) of client_log_records, used by the tests.
CLIENT_LOG_RECORDS_SQL = """
SELECT service_name, ts, level,
  CASE WHEN level >= 8 THEN 'ERROR' WHEN level >= 4 THEN 'WARN' WHEN level >= 0 THEN 'INFO' ELSE 'DEBUG' END AS level_text,
  prefix || message AS body, coalesce(attributes, MAP {}) AS attributes
FROM (SELECT DISTINCT * FROM client_logs)
"""
