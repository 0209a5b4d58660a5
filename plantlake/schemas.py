"""Fixed schemas of the capture tables and of typed attribute values."""

from __future__ import annotations

from pyspark.sql import types as T

ATTR_VALUE = T.StructType(
    [
        T.StructField("t", T.StringType()),
        T.StructField("s", T.StringType()),
        T.StructField("b", T.BooleanType()),
        T.StructField("i", T.LongType()),
        T.StructField("d", T.DoubleType()),
    ]
)
ATTR_MAP = T.MapType(T.StringType(), ATTR_VALUE)

U64 = T.DecimalType(20, 0)

RING_SNAPSHOTS = T.StructType(
    [
        T.StructField("net_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ring", T.StringType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("snap_seq", T.LongType()),
        T.StructField("observed_ts", T.TimestampType()),
        T.StructField("head", T.LongType()),
        T.StructField("raw", T.BinaryType()),
    ]
)

SYMBOL_SAMPLES = T.StructType(
    [
        T.StructField("net_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("plc_type", T.StringType()),
        T.StructField("i", T.LongType()),
        T.StructField("u", U64),
        T.StructField("d", T.DoubleType()),
        T.StructField("b", T.BooleanType()),
        T.StructField("s", T.StringType()),
    ]
)

SUBSCRIPTIONS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("cycle_time_ms", T.LongType()),
        T.StructField("send_on_change", T.BooleanType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    ]
)

SYSLOG_ENTRIES = T.StructType(
    [
        T.StructField("net_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("observed_ts", T.TimestampType()),
        T.StructField("sender", T.StringType()),
        T.StructField("sender_port", T.IntegerType()),
        T.StructField("types", T.ArrayType(T.StringType())),
        T.StructField("message", T.StringType()),
    ]
)

STATE_POLLS = T.StructType(
    [
        T.StructField("net_id", T.StringType()),
        T.StructField("session", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("state_id", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)

HEARTBEATS = T.StructType(
    [
        T.StructField("net_id", T.StringType()),
        T.StructField("ring", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("heartbeat_ns", U64),
    ]
)

SYMBOLS = T.StructType(
    [
        T.StructField("net_id", T.StringType()),
        T.StructField("plc_port", T.IntegerType()),
        T.StructField("ord", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("flags", T.LongType()),
        T.StructField(
            "attributes",
            T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])),
        ),
    ]
)

CLIENT_LOGS = T.StructType(
    [
        T.StructField("service_name", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("prefix", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    ]
)

RECEIVERS = T.StructType(
    [
        T.StructField("service_name", T.StringType()),
        T.StructField("net_id", T.StringType()),
        T.StructField("router_addr", T.StringType()),
        T.StructField("logs", T.BooleanType()),
        T.StructField("metrics", T.BooleanType()),
        T.StructField("plc_state_changes", T.BooleanType()),
        T.StructField("connection_events", T.BooleanType()),
        T.StructField("system_logger", T.BooleanType()),
        T.StructField("log_ring_enabled", T.BooleanType()),
        T.StructField("log_ring_cycle_ms", T.LongType()),
        T.StructField("ring_overflows", T.BooleanType()),
    ]
)

HEAD_NOTIFICATIONS = T.StructType(
    [
        T.StructField("net_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ring", T.StringType()),
        T.StructField("notified_ts", T.TimestampType()),
        T.StructField("head", T.LongType()),
    ]
)

TABLES = {
    "ring_snapshots": RING_SNAPSHOTS,
    "symbol_samples": SYMBOL_SAMPLES,
    "subscriptions": SUBSCRIPTIONS,
    "syslog_entries": SYSLOG_ENTRIES,
    "state_polls": STATE_POLLS,
    "heartbeats": HEARTBEATS,
    "symbols": SYMBOLS,
    "client_logs": CLIENT_LOGS,
    "receivers": RECEIVERS,
    "head_notifications": HEAD_NOTIFICATIONS,
    "heartbeat_history": HEARTBEATS,
}
