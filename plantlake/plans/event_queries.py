"""Queries over the state-poll history: lifecycle events, outages, dwell and availability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantlake import sources
from plantlake.operators import events as EV


def _polls(spark: SparkSession, root: str) -> DataFrame:
    return sources.state_polls(spark, root)


def state_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Initial state and every state change of each connection session."""
    return EV.state_change_events(_polls(spark, root))


def connection_events(spark: SparkSession, root: str) -> DataFrame:
    """Connection-established and connection-lost events per controller."""
    return EV.connection_events(_polls(spark, root))


def reconnect_events(spark: SparkSession, root: str) -> DataFrame:
    """Reconnected events: first successful poll in Run after each loss."""
    return EV.reconnect_events(_polls(spark, root))


def wedged_sessions(spark: SparkSession, root: str, wedge_after_s: float = EV.WEDGE_AFTER_S) -> DataFrame:
    """Failed polls at least wedge_after_s after the failure clock started."""
    return EV.wedged_sessions(_polls(spark, root), wedge_after_s)


def network_error_polls(spark: SparkSession, root: str) -> DataFrame:
    """Failed polls flagged when the error shows a broken network connection."""
    return EV.network_error_polls(_polls(spark, root))


def plc_outage_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per loss episode: failed polls, time to the first successful poll and back to Run."""
    return EV.outage_durations(_polls(spark, root))


def plc_state_dwell(spark: SparkSession, root: str) -> DataFrame:
    """Total time per controller and run state, between consecutive polls of a session."""
    return EV.state_dwell(_polls(spark, root))


def plc_availability_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of polls that reached each controller and found it in Run."""
    return EV.availability_daily(_polls(spark, root))


# Reference SQL (DuckDB) of the queries above, used by the tests.

_POLLS = "p AS (SELECT DISTINCT net_id, session, ts, ok, state_name, state_id, error FROM state_polls)"
_TIMELINE = _POLLS + """,
t AS (SELECT *, lag(ok) OVER (PARTITION BY net_id ORDER BY ts, session) AS prev_ok FROM p),
l AS (SELECT *, NOT ok AND coalesce(prev_ok, true) AS is_lost FROM t),
ep AS (SELECT *, max(CASE WHEN is_lost THEN ts END) OVER (PARTITION BY net_id ORDER BY ts, session ROWS UNBOUNDED PRECEDING) AS lost_ts FROM l)"""

STATE_CHANGE_EVENTS_SQL = f"""WITH {_POLLS},
o AS (
  SELECT *, lag(state_id) OVER w AS prev_id, lag(state_name) OVER w AS prev_name, row_number() OVER w AS rn
  FROM p WHERE ok WINDOW w AS (PARTITION BY session ORDER BY ts))
SELECT net_id, session, ts, 'ads.plc.state_change' AS event_name,
  CASE WHEN state_name IN ('Stop', 'Stopping', 'Shutdown', 'Suspend') THEN 13
       WHEN state_name IN ('Error', 'Exception', 'PowerFailure', 'Incompatible', 'Invalid') THEN 17 ELSE 9 END AS severity_number,
  CASE WHEN state_name IN ('Stop', 'Stopping', 'Shutdown', 'Suspend') THEN 'WARN'
       WHEN state_name IN ('Error', 'Exception', 'PowerFailure', 'Incompatible', 'Invalid') THEN 'ERROR' ELSE 'INFO' END AS severity_text,
  CASE WHEN rn = 1 THEN 'TwinCAT initial state: ' || state_name ELSE 'TwinCAT state changed: ' || prev_name || ' → ' || state_name END AS body,
  state_name, state_id,
  CASE WHEN rn > 1 THEN prev_name END AS previous_name, CASE WHEN rn > 1 THEN prev_id END AS previous_id
FROM o WHERE rn = 1 OR state_id IS DISTINCT FROM prev_id
"""

CONNECTION_EVENTS_SQL = f"""WITH {_TIMELINE}
SELECT net_id, session, min(ts) AS ts, 'ads.connection.established' AS event_name, 9 AS severity_number, 'INFO' AS severity_text,
  'Connected to ADS router' AS body
FROM p GROUP BY net_id, session
UNION ALL
SELECT net_id, session, ts, 'ads.connection.lost', 13, 'WARN', 'ADS connection lost: ' || coalesce(error, '') FROM l WHERE is_lost
"""

RECONNECT_EVENTS_SQL = f"""WITH {_TIMELINE}
SELECT net_id, min({{'ts': ts, 'session': session}}).session AS session, min(ts) AS ts, 'ads.plc.reconnected' AS event_name,
  9 AS severity_number, 'INFO' AS severity_text, 'Reconnected to TwinCAT after restart' AS body, lost_ts,
  (epoch_us(min(ts)) - epoch_us(lost_ts)) / 1e6 AS outage_s
FROM ep WHERE lost_ts IS NOT NULL AND ok AND state_id = 5 GROUP BY net_id, lost_ts
"""

_NETWORK = "coalesce(contains(error, 'EOF') OR contains(error, 'connection reset') OR contains(error, 'broken pipe') OR contains(error, 'forcibly closed') OR contains(error, 'use of closed network connection'), false)"

NETWORK_ERROR_POLLS_SQL = f"""WITH {_POLLS}
SELECT net_id, session, ts, error, {_NETWORK} AS is_network_error FROM p WHERE NOT ok
"""

PLC_OUTAGE_DURATIONS_SQL = f"""WITH {_TIMELINE},
g AS (
  SELECT net_id, lost_ts, count(*) FILTER (WHERE NOT ok) AS failed_polls, min(ts) FILTER (WHERE ok) AS first_ok_ts,
    min(ts) FILTER (WHERE ok AND state_id = 5) AS run_ts, bool_or({_NETWORK}) FILTER (WHERE is_lost) AS network
  FROM ep WHERE lost_ts IS NOT NULL GROUP BY net_id, lost_ts)
SELECT net_id, lost_ts, failed_polls, first_ok_ts, run_ts, (epoch_us(first_ok_ts) - epoch_us(lost_ts)) / 1e6 AS down_s,
  (epoch_us(run_ts) - epoch_us(lost_ts)) / 1e6 AS to_run_s, network
FROM g
"""

PLC_STATE_DWELL_SQL = f"""WITH {_POLLS},
n AS (SELECT *, lead(ts) OVER (PARTITION BY session ORDER BY ts) AS next_ts FROM p)
SELECT net_id, state_id, state_name, count(*) AS intervals, sum((epoch_us(next_ts) - epoch_us(ts)) / 1e6) AS dwell_s
FROM n WHERE ok AND next_ts IS NOT NULL GROUP BY ALL
"""

PLC_AVAILABILITY_DAILY_SQL = f"""WITH {_POLLS}
SELECT net_id, DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER) AS day, count(*) AS polls,
  count(*) FILTER (WHERE ok) AS ok_polls, count(*) FILTER (WHERE ok AND state_id = 5) AS run_polls,
  count(*) FILTER (WHERE ok) / count(*) AS reachability, count(*) FILTER (WHERE ok AND state_id = 5) / count(*) AS availability
FROM p GROUP BY ALL
"""
