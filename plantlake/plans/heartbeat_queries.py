"""Queries over ring heartbeat readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake import sources
from plantlake.operators import heartbeat as HB


def heartbeat_gauge(spark: SparkSession, root: str) -> DataFrame:
    """Controller-epoch seconds per ring, only when changed, uninitialised readings skipped."""
    return HB.gauge(sources.heartbeats(spark, root))


def heartbeat_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest gauge value per ring and the number of emitted readings."""
    return HB.latest(HB.gauge(sources.heartbeats(spark, root)))


def heartbeat_clock_skew(spark: SparkSession, root: str) -> DataFrame:
    """Controller clock skew against the capture clock, summarised per ring."""
    return HB.clock_skew(sources.heartbeats(spark, root))


def heartbeat_stalls(spark: SparkSession, root: str, min_readings: int = 3) -> DataFrame:
    """Runs of consecutive readings whose heartbeat did not advance."""
    return HB.stalls(sources.heartbeats(spark, root), min_readings)


def heartbeat_clock_drift(spark: SparkSession, root: str, step_s: float = 30.0, min_readings: int = 10) -> DataFrame:
    """Drift of each controller's clock between two settings, from the live readings and from the history."""
    tables = ["heartbeats", "heartbeat_history"]
    drifts = [HB.clock_drift(sources.read_table(spark, root, t), step_s, min_readings).select(F.lit(t).alias("source"), "*") for t in tables]
    return drifts[0].unionByName(drifts[1])


# Reference SQL (DuckDB) of the queries above, used by the tests.

_VALID = """v AS (SELECT DISTINCT net_id, ring, symbol, ts, heartbeat_ns FROM heartbeats
            WHERE heartbeat_ns IS NOT NULL AND heartbeat_ns <> 0)"""

_GAUGE = _VALID + """,
g0 AS (SELECT *, CAST(heartbeat_ns AS DOUBLE) / 1e9 AS value,
         lag(CAST(heartbeat_ns AS DOUBLE) / 1e9) OVER (PARTITION BY net_id, ring, symbol ORDER BY ts, heartbeat_ns) AS prev,
         row_number() OVER (PARTITION BY net_id, ring, symbol ORDER BY ts, heartbeat_ns) AS rn FROM v),
g AS (SELECT net_id, ring, symbol, ts, value, 'plc.heartbeat_epoch_s' AS metric_name, 's' AS unit FROM g0 WHERE rn = 1 OR value <> prev)"""

HEARTBEAT_GAUGE_SQL = f"WITH {_GAUGE}\nSELECT * FROM g"

HEARTBEAT_LATEST_SQL = f"""WITH {_GAUGE}
SELECT net_id, ring, symbol, max({{'ts': ts, 'value': value}}).ts AS ts, max({{'ts': ts, 'value': value}}).value AS value, count(*) AS readings
FROM g GROUP BY ALL
"""

HEARTBEAT_CLOCK_SKEW_SQL = f"""WITH {_VALID},
s AS (SELECT *, CAST(heartbeat_ns AS DOUBLE) / 1e9 - epoch_us(ts) / 1e6 AS skew_s FROM v)
SELECT net_id, ring, symbol, count(*) AS readings, min(skew_s) AS min_skew_s, max(skew_s) AS max_skew_s, avg(skew_s) AS avg_skew_s,
  max({{'ts': ts, 'ns': heartbeat_ns, 'skew': skew_s}}).skew AS last_skew_s
FROM s GROUP BY ALL
"""

HEARTBEAT_STALLS_SQL = f"""WITH {_VALID},
r0 AS (SELECT *, lag(heartbeat_ns) OVER w AS prev FROM v WINDOW w AS (PARTITION BY net_id, ring, symbol ORDER BY ts, heartbeat_ns)),
r1 AS (SELECT *, sum(CASE WHEN prev IS NULL OR heartbeat_ns <> prev THEN 1 ELSE 0 END)
         OVER (PARTITION BY net_id, ring, symbol ORDER BY ts, heartbeat_ns ROWS UNBOUNDED PRECEDING) AS run FROM r0)
SELECT net_id, ring, symbol, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, any_value(heartbeat_ns) AS stalled_ns,
  (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS stall_s
FROM r1 GROUP BY net_id, ring, symbol, run HAVING count(*) >= 3
"""
