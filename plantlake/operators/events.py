"""Events derived from the collector's state polls of each controller.

A poll either reaches the controller (ok, with its run state) or fails with
an error text.  From the poll history this module derives what the collector
reports as log events:

* state changes per connection session, including the initial state;
* connection established (first poll of a session) and connection lost (a
  failed poll after a successful one, or a controller's very first poll);
* reconnected: the first successful poll in Run after a loss;
* wedged connections: failures lasting at least ``wedge_after_s`` on a clock
  that restarts after a success or after a detection;
* outage measurements, state dwell times and daily availability.

Ordered per-controller logic runs on chunked windows
(:mod:`plantlake.operators.sequences`), so one controller with a long history
is spread over many bounded window partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlake.functions.severity import state_severity_number, state_severity_text
from plantlake.functions.timecols import MICROS_PER_DAY, seconds_between
from plantlake.operators.sequences import followed, time_chunk, with_forward_fill, with_previous

RUN_STATE_ID = 5
WEDGE_AFTER_S = 30.0

STATE_CHANGE = "ads.plc.state_change"
CONNECTED = "ads.connection.established"
LOST = "ads.connection.lost"
RECONNECTED = "ads.plc.reconnected"

# error texts that mean the network connection itself broke (case-sensitive substrings)
NETWORK_ERROR_MARKERS = ["EOF", "connection reset", "broken pipe", "forcibly closed", "use of closed network connection"]

EVENT_COLUMNS = ["net_id", "session", "ts", "event_name", "severity_number", "severity_text", "body"]


def distinct_polls(polls: DataFrame) -> DataFrame:
    """Identical repeated poll rows count once."""
    return polls.select("net_id", "session", "ts", "ok", "state_name", "state_id", "error").distinct()


def is_network_error(error: Column) -> Column:
    """Does an error text show a broken network connection (false for null)."""
    expr = F.lit(False)
    for marker in NETWORK_ERROR_MARKERS:
        expr = expr | error.contains(marker)
    return F.coalesce(expr, F.lit(False))


def _day_chunk() -> Column:
    return time_chunk("ts", MICROS_PER_DAY)


def state_change_events(polls: DataFrame) -> DataFrame:
    """Initial state and state changes of each session, from its successful polls in ts order."""
    ok = distinct_polls(polls).filter(F.col("ok")).withColumn("_seen", F.lit(True))
    p = with_previous(ok, ["session"], ["ts"], ["state_id", "state_name", "_seen"], _day_chunk())
    p = p.withColumn("_first", F.col("prev__seen").isNull())
    changed = p.filter(F.col("_first") | ~F.col("state_id").eqNullSafe(F.col("prev_state_id")))
    body = F.when(
        F.col("_first"), F.concat(F.lit("TwinCAT initial state: "), F.col("state_name"))
    ).otherwise(F.concat(F.lit("TwinCAT state changed: "), F.col("prev_state_name"), F.lit(" → "), F.col("state_name")))
    return changed.select(
        "net_id",
        "session",
        "ts",
        F.lit(STATE_CHANGE).alias("event_name"),
        state_severity_number(F.col("state_name")).alias("severity_number"),
        state_severity_text(F.col("state_name")).alias("severity_text"),
        body.alias("body"),
        "state_name",
        "state_id",
        F.when(~F.col("_first"), F.col("prev_state_name")).alias("previous_name"),
        F.when(~F.col("_first"), F.col("prev_state_id")).cast("int").alias("previous_id"),
    )


def poll_timeline(polls: DataFrame) -> DataFrame:
    """Distinct polls of each controller in (ts, session) order with loss markers.

    Adds ``prev_ok`` (previous poll of the controller), ``is_lost`` (a failed
    poll after a success, or the controller's first poll failing) and
    ``episode_lost_ts`` (ts of the latest loss at or before the poll; null
    before the first loss).
    """
    d = distinct_polls(polls)
    p = with_previous(d, ["net_id"], ["ts", "session"], ["ok"], _day_chunk())
    p = p.withColumn("is_lost", ~F.col("ok") & (F.col("prev_ok").isNull() | F.col("prev_ok")))
    p = p.withColumn("_lost_ts", F.when(F.col("is_lost"), F.col("ts")))
    return with_forward_fill(p, ["net_id"], ["ts", "session"], "_lost_ts", _day_chunk(), "episode_lost_ts").drop("_lost_ts")


def connection_events(polls: DataFrame, timeline: DataFrame | None = None) -> DataFrame:
    """Connection established at the first poll of every session; lost at each failure after a success."""
    first = distinct_polls(polls).groupBy("net_id", "session").agg(F.min("ts").alias("ts"))
    established = first.select(
        "net_id",
        "session",
        "ts",
        F.lit(CONNECTED).alias("event_name"),
        F.lit(9).alias("severity_number"),
        F.lit("INFO").alias("severity_text"),
        F.lit("Connected to ADS router").alias("body"),
    )
    t = timeline if timeline is not None else poll_timeline(polls)
    lost = t.filter(F.col("is_lost")).select(
        "net_id",
        "session",
        "ts",
        F.lit(LOST).alias("event_name"),
        F.lit(13).alias("severity_number"),
        F.lit("WARN").alias("severity_text"),
        F.concat(F.lit("ADS connection lost: "), F.coalesce(F.col("error"), F.lit(""))).alias("body"),
    )
    return established.unionByName(lost)


def episodes(timeline: DataFrame, run_state_id: int = RUN_STATE_ID) -> DataFrame:
    """One row per connection-lost episode: failures, first successful poll, first poll back in Run."""
    e = timeline.filter(F.col("episode_lost_ts").isNotNull())
    reconnect = F.min(F.when(F.col("ok") & (F.col("state_id") == run_state_id), F.struct(F.col("ts").alias("ts"), F.col("session").alias("session"))))
    return e.groupBy("net_id", F.col("episode_lost_ts").alias("lost_ts")).agg(
        F.count_if(~F.col("ok")).alias("failed_polls"),
        F.min(F.when(F.col("ok"), F.col("ts"))).alias("first_ok_ts"),
        reconnect.alias("reconnect"),
        F.max(F.when(F.col("is_lost"), is_network_error(F.col("error")))).alias("network"),
    )


def reconnect_events(polls: DataFrame, timeline: DataFrame | None = None, run_state_id: int = RUN_STATE_ID) -> DataFrame:
    """Reconnected event at the first successful poll in Run of each loss episode."""
    t = timeline if timeline is not None else poll_timeline(polls)
    ep = episodes(t, run_state_id).filter(F.col("reconnect").isNotNull())
    return ep.select(
        "net_id",
        F.col("reconnect.session").alias("session"),
        F.col("reconnect.ts").alias("ts"),
        F.lit(RECONNECTED).alias("event_name"),
        F.lit(9).alias("severity_number"),
        F.lit("INFO").alias("severity_text"),
        F.lit("Reconnected to TwinCAT after restart").alias("body"),
        "lost_ts",
        seconds_between(F.col("reconnect.ts"), F.col("lost_ts")).alias("outage_s"),
    )


def outage_durations(polls: DataFrame, run_state_id: int = RUN_STATE_ID) -> DataFrame:
    """Each loss episode: failed polls until the first success, time to it and time back to Run."""
    ep = episodes(poll_timeline(polls), run_state_id)
    return ep.select(
        "net_id",
        "lost_ts",
        F.col("failed_polls").cast("bigint").alias("failed_polls"),
        "first_ok_ts",
        F.col("reconnect.ts").alias("run_ts"),
        seconds_between(F.col("first_ok_ts"), F.col("lost_ts")).alias("down_s"),
        seconds_between(F.col("reconnect.ts"), F.col("lost_ts")).alias("to_run_s"),
        "network",
    )


def wedged_sessions(polls: DataFrame, wedge_after_s: float = WEDGE_AFTER_S) -> DataFrame:
    """Wedges: failed polls at least ``wedge_after_s`` after the running failure clock started.

    If the clock started at a given failure, the wedge is the first failure of
    its run that is late enough, and the clock starts again at the failure
    after that one.  These two are found for every failure at once; the starts
    that really happen are those on the chain from a run's first failure.
    """
    run = ["net_id", "episode_lost_ts"]
    limit = int(round(wedge_after_s * 1_000_000))
    fails = poll_timeline(polls).filter(~F.col("ok")).select(*run, F.unix_micros("ts").alias("us"), "session", F.lit(0).alias("is_search")).checkpoint()
    searches = fails.select(*run, (F.col("us") + limit).alias("us"), "session", F.lit(1).alias("is_search"))
    # backwards in time, a search sees the failures at or after its time; the latest seen is the first of them
    back = ["_us", "is_search", "_session"]
    rows = fails.unionByName(searches).withColumn("_us", -F.col("us")).withColumn("_session", -F.col("session"))
    day = F.floor(F.col("_us") / MICROS_PER_DAY)
    failure = F.struct(F.col("net_id"), F.col("us"), F.col("session"))
    after = with_previous(rows.filter("is_search = 0").withColumn("to", failure), run, back, ["to"], day).drop("to")
    seen = rows.join(after.select("net_id", "us", "session", F.col("prev_to").alias("to"), F.lit(0).alias("is_search")), ["net_id", "us", "session", "is_search"], "left")
    seen = seen.withColumn("_failure", F.when(F.col("is_search") == 0, F.struct("us", "session", "to")))
    found = with_forward_fill(seen, run, back, "_failure", day, "wedge").filter("is_search = 1 and wedge is not null")
    wedges = found.select("net_id", (F.col("us") - limit).alias("us"), "session", "wedge").checkpoint()
    first = fails.groupBy(*run).agg(F.min(F.struct("us", "session")).alias("_first")).select("net_id", "_first.*")
    starts = followed(first, wedges.filter("wedge.to is not null").select("net_id", "us", "session", F.col("wedge.to").alias("to")), ["net_id", "us", "session"])
    return wedges.join(starts, ["net_id", "us", "session"]).select(
        "net_id",
        F.col("wedge.session").alias("session"),
        F.timestamp_micros("wedge.us").alias("ts"),
        F.timestamp_micros("us").alias("first_failure_ts"),
        ((F.col("wedge.us") - F.col("us")) / F.lit(1e6)).alias("stuck_for_s"),
    )


def network_error_polls(polls: DataFrame) -> DataFrame:
    """Distinct failed polls with the network-error flag."""
    d = distinct_polls(polls).filter(~F.col("ok"))
    return d.select("net_id", "session", "ts", "error", is_network_error(F.col("error")).alias("is_network_error"))


def state_dwell(polls: DataFrame) -> DataFrame:
    """Time per (controller, state): each successful poll's interval to the next poll of its session."""
    d = distinct_polls(polls)
    p = with_previous(d, ["session"], ["ts"], ["ts", "ok", "state_id", "state_name"], _day_chunk())
    iv = p.filter(F.col("prev_ok"))
    return iv.groupBy("net_id", F.col("prev_state_id").alias("state_id"), F.col("prev_state_name").alias("state_name")).agg(
        F.count(F.lit(1)).alias("intervals"),
        F.sum(seconds_between(F.col("ts"), F.col("prev_ts"))).alias("dwell_s"),
    )


def availability_daily(polls: DataFrame, run_state_id: int = RUN_STATE_ID) -> DataFrame:
    """Per controller and UTC day: polls, successful polls, polls in Run, and their shares."""
    from plantlake.functions.timecols import utc_day

    d = distinct_polls(polls)
    g = d.groupBy("net_id", utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(F.col("ok")).alias("ok_polls"),
        F.count_if(F.col("ok") & (F.col("state_id") == run_state_id)).alias("run_polls"),
    )
    return g.select("*", (F.col("ok_polls") / F.col("polls")).alias("reachability"), (F.col("run_polls") / F.col("polls")).alias("availability"))
