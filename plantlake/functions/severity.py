"""Severity mappings of the three record sources.

Numbers are the OpenTelemetry severity numbers (DEBUG 5, INFO 9, WARN 13,
ERROR 17, FATAL 21).  Ring entries spell warnings 'WARNING' and debug entries
'VERBOSE'; collector events and logger entries spell them 'WARN'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ring severity code -> (severity_number, severity_text)
RING_SEVERITIES = {0: (5, "VERBOSE"), 1: (9, "INFO"), 2: (13, "WARNING"), 3: (17, "ERROR"), 4: (21, "FATAL")}

# controller run-state names and the severity of a change into them
STATE_INFO_NAMES = ["Run", "PowerGood", "Resume"]
STATE_WARN_NAMES = ["Stop", "Stopping", "Shutdown", "Suspend"]
STATE_ERROR_NAMES = ["Error", "Exception", "PowerFailure", "Incompatible", "Invalid"]


def ring_severity_number(code: Column) -> Column:
    expr = F.lit(0)
    for k in sorted(RING_SEVERITIES, reverse=True):
        expr = F.when(code == k, F.lit(RING_SEVERITIES[k][0])).otherwise(expr)
    return expr.cast("int")


def ring_severity_text(code: Column) -> Column:
    expr = F.lit("")
    for k in sorted(RING_SEVERITIES, reverse=True):
        expr = F.when(code == k, F.lit(RING_SEVERITIES[k][1])).otherwise(expr)
    return expr


def logger_severity_number(types: Column) -> Column:
    """Highest type wins: 'error' beats 'warning' beats the INFO default (exact, case-sensitive)."""
    t = F.coalesce(types, F.array().cast("array<string>"))
    return (
        F.when(F.array_contains(t, "error"), F.lit(17))
        .when(F.array_contains(t, "warning"), F.lit(13))
        .otherwise(F.lit(9))
        .cast("int")
    )


def logger_severity_text(types: Column) -> Column:
    t = F.coalesce(types, F.array().cast("array<string>"))
    return (
        F.when(F.array_contains(t, "error"), F.lit("ERROR"))
        .when(F.array_contains(t, "warning"), F.lit("WARN"))
        .otherwise(F.lit("INFO"))
    )


def state_severity_number(name: Column) -> Column:
    return (
        F.when(name.isin(STATE_WARN_NAMES), F.lit(13))
        .when(name.isin(STATE_ERROR_NAMES), F.lit(17))
        .otherwise(F.lit(9))
        .cast("int")
    )


def state_severity_text(name: Column) -> Column:
    return (
        F.when(name.isin(STATE_WARN_NAMES), F.lit("WARN"))
        .when(name.isin(STATE_ERROR_NAMES), F.lit("ERROR"))
        .otherwise(F.lit("INFO"))
    )
