"""Streaming lifecycle events: state changes, connections and reconnects as polls arrive.

Polls wait until their controller's greatest ts is more than the lateness past
them, then the batch operators derive events from them in ts order.  What later
events depend on is kept as a few earlier polls (see :func:`polls_to_keep`), so
the state grows with controllers and sessions, not with their history.  Polls
that arrive later than the lateness go to the late table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantlake import sources
from plantlake.operators import events as EV
from plantlake.operators import outputs as O
from plantlake.operators import records as REC
from plantlake.schemas import STATE_POLLS
from plantlake.streaming import common as C

DEFAULT_LATENESS_S = 3600
CLOCK_STATE = T.StructType([T.StructField("net_id", T.StringType()), T.StructField("max_ts", T.TimestampType())])


def polls_to_keep(polls: DataFrame) -> DataFrame:
    """The polls of a history that events of later polls depend on.

    Per session its last successful poll (or the last one, when all failed);
    per controller its last poll, the latest loss of connection, and a poll in
    Run after that loss, which shows that the reconnect has been reported.
    """
    poll = F.struct("ts", "session", *[c for c in STATE_POLLS.fieldNames() if c not in ("net_id", "ts", "session")])
    in_run = F.col("ok") & (F.col("state_id") == EV.RUN_STATE_ID) & F.col("episode_lost_ts").isNotNull()
    controllers = EV.poll_timeline(polls).groupBy("net_id").agg(
        F.max(poll).alias("last"),
        F.max(F.when(F.col("is_lost"), poll)).alias("loss"),
        F.max(F.when(in_run, F.struct("episode_lost_ts", poll.alias("poll")))).getField("poll").alias("run"),
    )
    sessions = polls.groupBy("net_id", "session").agg(F.max(F.struct("ok", poll.alias("poll"))).getField("poll").alias("poll"))
    kept = controllers.select("net_id", F.explode(F.array("last", "loss", "run")).alias("poll")).unionByName(sessions.select("net_id", "poll"))
    return kept.filter(F.col("poll").isNotNull()).select("net_id", "poll.*").select(*STATE_POLLS.fieldNames()).distinct()


def _events(released: DataFrame, kept: DataFrame, service: str) -> DataFrame:
    return C.since_release(O.event_log_records(kept.unionByName(released), service), released, ["net_id"])


def state_event_stream(
    spark: SparkSession,
    root: str,
    service: str = REC.DEFAULT_SERVICE,
    lateness_s: float = DEFAULT_LATENESS_S,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Lifecycle events as log records, derived from polls as they arrive."""
    out = C.job_root(spark, "state_event_stream", root)
    stream = sources.read_stream(spark, root, "state_polls", max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        kept = C.read_state(s, out, "kept", batch_id, STATE_POLLS)
        waiting = C.read_state(s, out, "waiting", batch_id, STATE_POLLS)
        clock = C.read_state(s, out, "clock", batch_id, CLOCK_STATE)
        released, waiting, late, clock = C.split_by_lateness(batch, waiting, clock, ["net_id"], lateness_s)
        released = released.persist()
        C.write_batch(_events(released, kept, service), out, "records", batch_id)
        C.write_batch(late, out, "late", batch_id)
        C.write_state(polls_to_keep(kept.unionByName(released)), out, "kept", batch_id)
        C.write_state(waiting, out, "waiting", batch_id)
        C.write_state(clock, out, "clock", batch_id)
        released.unpersist()

    C.run_available(stream, process, out, "state_event_stream")
    waiting, kept = (C.read_state(spark, out, name, None, STATE_POLLS) for name in ("waiting", "kept"))
    C.write_provisional(_events(waiting, kept, service), out, "records", "clock")
    return C.read_with_provisional(spark, out, "records", "clock", REC.LOG_COLUMNS)
