"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from plantlake.plans import capture_queries as cap
from plantlake.plans import client_queries as cl
from plantlake.plans import event_queries as ev
from plantlake.plans import heartbeat_queries as hb
from plantlake.plans import jobs
from plantlake.plans import pull_queries as pull
from plantlake.plans import ring_queries as ring
from plantlake.plans import symbol_queries as sym
from plantlake.plans import syslog_queries as log
from tests.reference import compare, duck

CASES = {
    "syslog_severity": (log.syslog_severity, log.SYSLOG_SEVERITY_SQL),
    "classify_syslog": (log.classify_syslog, log.CLASSIFY_SYSLOG_SQL),
    "classify_captures": (log.classify_captures, log.CLASSIFY_CAPTURES_SQL),
    "unmatched_message_shapes": (log.unmatched_message_shapes, log.UNMATCHED_MESSAGE_SHAPES_SQL),
    "category_severity_daily": (log.category_severity_daily, log.CATEGORY_SEVERITY_DAILY_SQL),
    "activation_audit": (log.activation_audit, log.ACTIVATION_AUDIT_SQL),
    "syslog_records": (log.syslog_records, log.SYSLOG_RECORDS_SQL),
    "message_bursts": (log.message_bursts, log.MESSAGE_BURSTS_SQL),
    "axis_error_top": (log.axis_error_top, log.AXIS_ERROR_TOP_SQL),
    "exception_tasks": (log.exception_tasks, log.EXCEPTION_TASKS_SQL),
    "error_code_frequency": (log.error_code_frequency, log.ERROR_CODE_FREQUENCY_SQL),
    "syslog_outage_precursors": (jobs.syslog_outage_precursors, jobs.SYSLOG_OUTAGE_PRECURSORS_SQL),
    "ring_discovery_job": (jobs.ring_discovery_job, jobs.RING_DISCOVERY_JOB_SQL),
    "state_change_events": (ev.state_change_events, ev.STATE_CHANGE_EVENTS_SQL),
    "connection_events": (ev.connection_events, ev.CONNECTION_EVENTS_SQL),
    "reconnect_events": (ev.reconnect_events, ev.RECONNECT_EVENTS_SQL),
    "network_error_polls": (ev.network_error_polls, ev.NETWORK_ERROR_POLLS_SQL),
    "plc_outage_durations": (ev.plc_outage_durations, ev.PLC_OUTAGE_DURATIONS_SQL),
    "plc_state_dwell": (ev.plc_state_dwell, ev.PLC_STATE_DWELL_SQL),
    "plc_availability_daily": (ev.plc_availability_daily, ev.PLC_AVAILABILITY_DAILY_SQL),
    "heartbeat_gauge": (hb.heartbeat_gauge, hb.HEARTBEAT_GAUGE_SQL),
    "heartbeat_latest": (hb.heartbeat_latest, hb.HEARTBEAT_LATEST_SQL),
    "heartbeat_clock_skew": (hb.heartbeat_clock_skew, hb.HEARTBEAT_CLOCK_SKEW_SQL),
    "heartbeat_stalls": (hb.heartbeat_stalls, hb.HEARTBEAT_STALLS_SQL),
    "find_symbol_by_attribute": (sym.find_symbol_by_attribute, sym.FIND_SYMBOL_BY_ATTRIBUTE_SQL),
    "find_log_ring": (sym.find_log_ring, sym.FIND_LOG_RING_SQL),
    "find_metric_ring": (sym.find_metric_ring, sym.FIND_METRIC_RING_SQL),
    "symbol_report": (sym.symbol_report, sym.SYMBOL_REPORT_SQL),
    "symbol_table_totals": (sym.symbol_table_totals, sym.SYMBOL_TABLE_TOTALS_SQL),
    "sample_value_coercion": (pull.sample_value_coercion, pull.SAMPLE_VALUE_COERCION_SQL),
    "subscription_binding": (pull.subscription_binding, pull.SUBSCRIPTION_BINDING_SQL),
    "client_log_records": (cl.client_log_records, cl.CLIENT_LOG_RECORDS_SQL),
    "sample_rejects": (pull.sample_rejects, pull.SAMPLE_REJECTS_SQL),
    "pull_cycle_sampling": (pull.pull_cycle_sampling, pull.PULL_CYCLE_SAMPLING_SQL),
    "pull_send_on_change": (pull.pull_send_on_change, pull.PULL_SEND_ON_CHANGE_SQL),
    "subscription_check": (pull.subscription_check, pull.SUBSCRIPTION_CHECK_SQL),
    "subscription_coverage": (pull.subscription_coverage, pull.SUBSCRIPTION_COVERAGE_SQL),
    "sample_gaps": (pull.sample_gaps, pull.SAMPLE_GAPS_SQL),
    "metric_minute_rollup": (pull.metric_minute_rollup, pull.METRIC_MINUTE_ROLLUP_SQL),
    "counter_increase": (pull.counter_increase, pull.COUNTER_INCREASE_SQL),
    "metric_outliers": (pull.metric_outliers, pull.METRIC_OUTLIERS_SQL),
    "ring_read_cursor": (ring.ring_read_cursor, ring.RING_READ_CURSOR_SQL),
    "subscription_cycle_drift": (cap.subscription_cycle_drift, cap.SUBSCRIPTION_CYCLE_DRIFT_SQL),
    "heartbeat_restart_detection": (cap.heartbeat_restart_detection, cap.HEARTBEAT_RESTART_DETECTION_SQL),
    "metrics_by_plc_state": (cap.metrics_by_plc_state, cap.METRICS_BY_PLC_STATE_SQL),
    "ring_read_latency": (cap.ring_read_latency, cap.RING_READ_LATENCY_SQL),
    "ring_capture_coverage": (cap.ring_capture_coverage, cap.RING_CAPTURE_COVERAGE_SQL),
    "fault_metric_context": (cap.fault_metric_context, cap.FAULT_METRIC_CONTEXT_SQL),
    "snapshot_gaps": (ring.snapshot_gaps, ring.SNAPSHOT_GAPS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    root, con = folder
    fn, sql = CASES[name]
    only_spark, only_sql = compare(fn(spark, root), con, sql)
    assert not only_spark and not only_sql, (name, only_spark[:3], only_sql[:3], len(only_spark), len(only_sql))
