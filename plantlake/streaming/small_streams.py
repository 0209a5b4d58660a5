"""Streaming heartbeat gauge, logger classification and running overflow totals.

The heartbeat stream keeps per series the last used reading and the
greatest ts seen, plus the readings still waiting out the lateness, as
versioned state tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantlake import sources
from plantlake.operators import heartbeat as HB
from plantlake.operators import records as REC
from plantlake.plans import ring_queries, syslog_queries
from plantlake.streaming import common as C
from plantlake.streaming import ring_stream

SERIES_FIELDS = [T.StructField(name, T.StringType()) for name in HB.SERIES]
READING_STATE = T.StructType(SERIES_FIELDS + [T.StructField("ts", T.TimestampType()), T.StructField("heartbeat_ns", T.DecimalType(20, 0))])
CLOCK_STATE = T.StructType(SERIES_FIELDS + [T.StructField("max_ts", T.TimestampType())])
GAUGE_COLUMNS = [*HB.SERIES, "ts", "value", "metric_name", "unit"]
# entries already written: their fingerprint, and the greatest observed_ts (microseconds) known when they arrived
SEEN_SCHEMA = T.StructType([T.StructField("fingerprint", T.StringType()), T.StructField("clock", T.LongType()), T.StructField("batch", T.LongType())])


def _gauge(released: DataFrame, last: DataFrame) -> DataFrame:
    """Gauge rows of released readings, compared with the last reading used before them."""
    return C.since_release(HB.gauge(last.unionByName(released)), released, HB.SERIES)


def heartbeat_gauge_stream(spark: SparkSession, root: str, lateness_s: float = 3600, max_files_per_trigger: int | None = None) -> DataFrame:
    """Heartbeat gauge as readings arrive: readings wait out the lateness, then are used in ts order per series."""
    out = C.job_root(spark, "heartbeat_gauge_stream", root)
    stream = sources.read_stream(spark, root, "heartbeats", max_files_per_trigger).select(*READING_STATE.fieldNames())

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        last = C.read_state(s, out, "last", batch_id, READING_STATE)
        waiting = C.read_state(s, out, "waiting", batch_id, READING_STATE)
        clock = C.read_state(s, out, "clock", batch_id, CLOCK_STATE)
        released, waiting, late, clock = C.split_by_lateness(batch, waiting, clock, HB.SERIES, lateness_s)
        newest = HB.valid_readings(last.unionByName(released)).groupBy(*HB.SERIES).agg(F.max(F.struct("ts", "heartbeat_ns")).alias("_l"))
        C.write_batch(_gauge(released, last), out, "gauge", batch_id)
        C.write_batch(late, out, "late", batch_id)
        C.write_state(newest.select(*HB.SERIES, "_l.*"), out, "last", batch_id)
        C.write_state(waiting, out, "waiting", batch_id)
        C.write_state(clock, out, "clock", batch_id)

    C.run_available(stream, process, out, "heartbeat_gauge_stream")
    waiting, last = (C.read_state(spark, out, name, None, READING_STATE) for name in ("waiting", "last"))
    C.write_provisional(_gauge(waiting, last), out, "gauge", "clock")
    return C.read_with_provisional(spark, out, "gauge", "clock", GAUGE_COLUMNS)


def syslog_classify_stream(spark: SparkSession, root: str, lateness_s: float = 12 * 3600, service: str = REC.DEFAULT_SERVICE, max_files_per_trigger: int | None = None) -> DataFrame:
    """Logger entries classified as they arrive, however old they are.

    Identical redeliveries are dropped while the first delivery is remembered:
    until the greatest observed_ts has moved on by more than ``lateness``.
    A repeated micro-batch looks at earlier batches only and replaces its own
    output, so a restart neither loses nor repeats entries.
    """
    out = C.job_root(spark, "syslog_classify_stream", root)
    stream = sources.read_stream(spark, root, "syslog_entries", max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        seen = C.read_output(batch.sparkSession, out, "seen", SEEN_SCHEMA).filter(F.col("batch") < batch_id)
        before = seen.agg(F.max("clock")).first()[0] or 0
        clock = max(before, batch.agg(F.max(F.unix_micros("observed_ts"))).first()[0] or 0)
        whole_entry = F.to_json(F.struct(*batch.columns), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
        remembered = seen.filter(F.col("clock") >= before - int(lateness_s * 1_000_000)).select("fingerprint")
        fresh = batch.withColumn("fingerprint", F.md5(whole_entry)).join(remembered, "fingerprint", "left_anti")
        C.write_batch(syslog_queries.syslog_log_records(fresh.drop("fingerprint"), service), out, "records", batch_id)
        C.write_batch(fresh.select("fingerprint", F.lit(clock).cast("bigint").alias("clock")).distinct(), out, "seen", batch_id)

    C.run_available(stream, process, out, "syslog_classify_stream")
    if not C._fs_exists(spark, f"{out}/records"):
        return syslog_queries.syslog_log_records(sources.syslog_entries(spark, root), service).limit(0)
    return spark.read.parquet(f"{out}/records").select(*REC.LOG_COLUMNS)


def overflow_total_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running overflow totals per ring over the loss rows the streaming drains write.

    The table of totals counts loss rows that are final; the returned totals add
    those of snapshots still waiting, as the drains' own results do.
    """
    ring_stream.log_ring_stream(spark, root)
    ring_stream.metric_ring_stream(spark, root)
    out = C.job_root(spark, "overflow_total_stream", root)
    drains = [C.job_root(spark, job, root) for job in ("log_ring_stream", "metric_ring_stream")]
    waiting = [C.read_provisional(spark, drain, "ring_loss", "seen") for drain in drains]
    parts = ring_queries.overflow_parts(waiting[0].unionByName(waiting[1]))
    final = [spark.readStream.schema(waiting[0].schema).parquet(f"{drain}/ring_loss") for drain in drains]

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/totals")

    q = (
        ring_queries.overflow_parts(final[0].unionByName(final[1]))
        .writeStream.queryName("overflow_total_stream")
        .outputMode("complete")
        .foreachBatch(process)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return ring_queries.overflow_totals_of(C.read_output(spark, out, "totals", parts.schema).unionByName(parts))
