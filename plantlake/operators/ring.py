"""Batch drain of captured ring-buffer snapshots.

A controller publishes log and metric entries into fixed-size ring buffers; the
collector reads the whole ring after each head notification and consumes the
slots between its read cursor and the notified head.  Given the captured
snapshots, this module reproduces every decision of that consumer as Spark
columns:

* ``snapshot_headers``  one narrow row per distinct snapshot: header fields,
  blob length, parsability (no blob bytes are carried further);
* ``with_cursor``       the read cursor before/after each snapshot and the
  drain action; the cursor only ever jumps to the head of the latest parsable
  snapshot, so it is a "last non-null value before" scan, computed without a
  sequential fold and split into bounded chunks so that one busy ring cannot
  become one giant window partition;
* ``with_read_plan``    lap detection, skipped entries, start index, entries
  to read, and how many slots can be visited before a cut blob stops the read;
* ``visited_slots``     one row per visited slot with its bytes, sequence
  number, expected generation and status (committed / torn / overwritten);
* ``loss_report``       per-snapshot lost / torn counts.

Only narrow header rows are shuffled for the cursor.  The blobs stay where they
are read: their drain plans are sent to them, and only visited slots move on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlake.functions.binary import TWO_32, le_u64, le_uint
from plantlake.operators.joins import TASK_ROWS, dealt

HEADER_SIZE = 64
SLOT_SIZE = {"metric": 672, "log": 1280}
# capacity used when the header says 0
CAPACITY_FALLBACK = {"metric": 2048, "log": 128}
# log rings count loss against this fixed capacity, whatever the header holds
LOG_LOSS_CAPACITY = 128
# snapshots per cursor window partition (bounds the largest window partition)
CURSOR_CHUNK = 1 << 16
# drain plans broadcast at once, at about a hundred bytes each
PLAN_ROWS = 1 << 19
# slots, of about a kilobyte each, that one task compares at once
TASK_SLOTS = 1 << 16

RING_KEY = ["net_id", "symbol", "epoch"]
SNAP_KEY = ["net_id", "symbol", "epoch", "snap_seq"]


def _per_ring(ring: Column, values: dict) -> Column:
    expr = F.lit(None).cast("bigint")
    for name, v in values.items():
        expr = F.when(ring == name, F.lit(v).cast("bigint")).otherwise(expr)
    return expr


def slot_size_of(ring: Column) -> Column:
    return _per_ring(ring, SLOT_SIZE)


def snapshot_headers(snaps: DataFrame) -> DataFrame:
    """One row per distinct snapshot with its parsed 64-byte header.

    Identical redelivered rows collapse into one.  ``raw`` is reduced to its
    length and header in the first projection, so the de-duplicating shuffle
    moves a few dozen bytes per snapshot.
    """
    raw_len = F.length("raw").cast("bigint")
    valid = raw_len >= HEADER_SIZE
    hdr = F.hex(F.substring("raw", 1, 24))
    capacity = F.when(valid, le_uint(hdr, 4, 4))
    df = snaps.select(
        *SNAP_KEY,
        "ring",
        "observed_ts",
        "head",
        valid.alias("valid"),
        raw_len.alias("raw_length"),
        F.when(valid, le_uint(hdr, 0, 4)).alias("header_index"),
        capacity.alias("capacity"),
        F.when(valid, le_uint(hdr, 8, 4)).alias("overflow_cnt"),
        F.when(valid, le_u64(hdr, 16)).alias("header_heartbeat_ns"),
    ).distinct()
    ring = F.col("ring")
    slot = slot_size_of(ring)
    return df.select(
        "*",
        F.when(F.col("valid"), F.when(F.col("capacity") == 0, _per_ring(ring, CAPACITY_FALLBACK)).otherwise(F.col("capacity"))).alias(
            "effective_capacity"
        ),
        slot.alias("slot_size"),
        F.when(F.col("valid"), F.floor((F.col("raw_length") - HEADER_SIZE) / slot).cast("bigint")).alias("slots_in_blob"),
    )


def with_cursor(headers: DataFrame, chunk: int = CURSOR_CHUNK) -> DataFrame:
    """Read cursor before and after each snapshot of a ring key (net_id, symbol, epoch).

    cursor_before = head of the latest earlier parsable snapshot of the key,
    else 0.  action: 'noop' when head equals it, else 'invalid' for a blob
    shorter than the header, else 'drain'.  pending = (head - cursor) mod 2^32
    for drains, so a head that moved backwards yields a pending near 2^32.

    Implementation: snapshots are grouped in chunks of ``chunk`` consecutive
    snap_seq numbers.  The last parsable head of every chunk is carried into
    the following chunks by a window over the (small) chunk summaries; inside
    a chunk an ordinary running window finishes the job.  No window partition
    ever holds more than ``chunk`` rows, however busy a ring is.
    """
    h = headers.withColumn("cursor_chunk", F.floor(F.col("snap_seq") / F.lit(chunk)).cast("bigint"))
    ck = RING_KEY + ["cursor_chunk"]
    parsable_head = F.when(F.col("valid"), F.struct(F.col("snap_seq"), F.col("head")))
    summary = h.groupBy(*ck).agg(F.max(parsable_head).getField("head").alias("chunk_last_head"))
    carry_w = Window.partitionBy(*RING_KEY).orderBy("cursor_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*ck, F.last("chunk_last_head", ignorenulls=True).over(carry_w).alias("carry_head"))
    in_w = Window.partitionBy(*ck).orderBy("snap_seq").rowsBetween(Window.unboundedPreceding, -1)
    prev_head = F.last(F.when(F.col("valid"), F.col("head")), ignorenulls=True).over(in_w)
    df = h.join(summary, ck, "left").withColumn("cursor_before", F.coalesce(prev_head, F.col("carry_head"), F.lit(0)).cast("bigint"))
    action = (
        F.when(F.col("head") == F.col("cursor_before"), F.lit("noop"))
        .when(~F.col("valid"), F.lit("invalid"))
        .otherwise(F.lit("drain"))
    )
    df = df.withColumn("action", action)
    return df.select(
        *[c for c in df.columns if c not in ("cursor_chunk", "carry_head", "action")],
        F.when(F.col("action") == "invalid", F.col("cursor_before")).otherwise(F.col("head")).alias("cursor_after"),
        "action",
        F.when(F.col("action") == "drain", F.pmod(F.col("head") - F.col("cursor_before"), F.lit(TWO_32))).otherwise(F.lit(0)).cast("bigint").alias(
            "pending"
        ),
    )


def with_read_plan(cursor: DataFrame) -> DataFrame:
    """Lap decision and read range of every 'drain' snapshot.

    Lapped (pending > cap): skip pending - cap div 2 and read the last cap div 2
    entries.  ``n_visit`` is how many of the ``to_read`` slots are read before
    the first slot that does not lie wholly inside the blob (a cut blob stops
    the read there, even if later slots would fit after wrap-around).  It is
    computed in closed form, including the jump of slot positions when the
    absolute index wraps at 2^32 with a capacity that is no power of two.
    """
    cap = F.col("effective_capacity")
    pending = F.col("pending")
    lapped = pending > cap
    skipped = F.when(lapped, pending - F.floor(cap / 2)).otherwise(F.lit(0)).cast("bigint")
    df = cursor.filter(F.col("action") == "drain").select(
        "*",
        cap.alias("cap"),
        skipped.alias("skipped"),
        F.pmod(F.col("cursor_before") + skipped, F.lit(TWO_32)).alias("start_index"),
        F.when(lapped, F.floor(cap / 2)).otherwise(pending).cast("bigint").alias("to_read"),
        (skipped > 0).alias("lapped"),
    )
    nphys = F.col("slots_in_blob")
    to_read = F.col("to_read")
    start = F.col("start_index")
    len_a = F.least(to_read, F.lit(TWO_32) - start)
    pos_a = F.pmod(start, F.col("cap"))
    first_bad = (
        F.when(nphys >= F.col("cap"), to_read)
        .when(pos_a >= nphys, F.lit(0))
        .when(nphys - pos_a < len_a, nphys - pos_a)
        .otherwise(len_a + nphys)
    )
    return df.withColumn("n_visit", F.least(to_read, first_bad).cast("bigint"))


def slot_trailers(raw: Column, ring: Column) -> Column:
    """The last four bytes of every whole slot of a blob: its sequence number, all that a slot's status needs."""
    size = slot_size_of(ring)
    slots = F.floor((F.length(raw) - HEADER_SIZE) / size).cast("int")
    trailer = lambda i: F.substring(raw, (F.lit(HEADER_SIZE - 3) + (i + 1) * size).cast("int"), 4)
    return F.when(slots > 0, F.transform(F.sequence(F.lit(0), slots - 1), trailer))


def _read_in_place(snaps: DataFrame, plan: DataFrame, content: Column) -> DataFrame:
    """Rows of ``plan`` with the ``content`` of their snapshot, without moving a blob.

    Plan rows are about a thousandth of their blobs' size, so they go to the
    blobs: in time slices of about ``PLAN_ROWS`` rows, each broadcast to the
    snapshots of its own period (a range that the file statistics can prune).
    """
    us = F.unix_micros("observed_ts")
    rows, first, last = plan.agg(F.count(F.lit(1)), F.min("observed_ts"), F.max("observed_ts")).first()
    blobs = snaps.select(*SNAP_KEY, F.col("observed_ts").alias("_read_ts"), content.alias("content"))
    if not rows:
        return plan.join(blobs.limit(0), SNAP_KEY).drop("_read_ts")
    inner = [k * PLAN_ROWS / rows for k in range(1, -(-rows // PLAN_ROWS))]
    cuts = plan.agg(F.transform(F.percentile_approx(us, inner), F.timestamp_micros)).first()[0] if inner else []
    starts = sorted({first, *cuts})
    slices = []
    for start, end in zip(starts, [*starts[1:], None], strict=True):
        within = lambda ts: (F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(end) if end else F.col(ts) <= F.lit(last))
        slices.append(blobs.filter(within("_read_ts")).join(F.broadcast(plan.filter(within("observed_ts"))), SNAP_KEY))
    return reduce(DataFrame.union, slices).drop("_read_ts")


def slot_positions(plan: DataFrame) -> DataFrame:
    """One row per slot a drain visits (no blob needed): read order, absolute index, position, offset."""
    todo = plan.filter(F.col("n_visit") > 0)
    i = F.col("read_order")
    abs_index = F.pmod(F.col("start_index") + i, F.lit(TWO_32))
    return (
        todo.select(*SNAP_KEY, "ring", "observed_ts", "cap", "slot_size", "start_index", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_visit") - 1)).alias("read_order"))
        .withColumn("abs_index", abs_index.cast("bigint"))
        .withColumn("slot_position", F.pmod(F.col("abs_index"), F.col("cap")).cast("bigint"))
        .withColumn("byte_offset", (F.lit(HEADER_SIZE) + F.col("slot_position") * F.col("slot_size")).cast("bigint"))
        .drop("start_index")
    )


def visited_slots(snaps: DataFrame, plan: DataFrame, with_bytes: bool = True) -> DataFrame:
    """One row per visited slot with its bytes, sequence number, expected generation and status.

    ``plan`` is the output of :func:`with_read_plan`.  Each blob meets its plan
    where it is read and is cut to the visited slots in one projection, then
    exploded; only these slots are shuffled, to drop those of redelivered
    snapshots, which are byte-identical.  ``slot`` holds the slot's bytes when
    ``with_bytes``; otherwise only the slots' sequence numbers are kept.
    """
    todo = plan.filter(F.col("n_visit") > 0).select(*SNAP_KEY, "ring", "observed_ts", "cap", "start_index", "n_visit", "slot_size").checkpoint()
    n_slots = todo.agg(F.sum("n_visit")).first()[0] or 0
    joined = _read_in_place(snaps, todo, F.col("raw") if with_bytes else slot_trailers(F.col("raw"), F.col("ring")))
    slot_size = F.col("slot_size")

    def one(i):
        abs_index = F.pmod(F.col("start_index") + i, F.lit(TWO_32))
        pos = F.pmod(abs_index, F.col("cap"))
        offset = F.lit(HEADER_SIZE) + pos * slot_size
        return F.struct(
            i.cast("bigint").alias("read_order"),
            abs_index.cast("bigint").alias("abs_index"),
            pos.cast("bigint").alias("slot_position"),
            offset.cast("bigint").alias("byte_offset"),
            (F.substring(F.col("content"), (offset + 1).cast("int"), slot_size.cast("int")) if with_bytes else F.get("content", pos.cast("int"))).alias("slot"),
        )

    arr = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("n_visit") - 1), one)
    exploded = joined.select(*SNAP_KEY, "ring", "observed_ts", "cap", "slot_size", F.explode(arr).alias("v")).select(
        *SNAP_KEY, "ring", "observed_ts", "cap", "slot_size", "v.*"
    )
    exploded = dealt(exploded, n_slots, SNAP_KEY, TASK_SLOTS if with_bytes else TASK_ROWS).distinct()
    seq_hex = F.hex(F.substring(F.col("slot"), (slot_size - 3).cast("int"), 4) if with_bytes else F.col("slot"))
    sequence = F.conv(
        F.concat(F.substring(seq_hex, 7, 2), F.substring(seq_hex, 5, 2), F.substring(seq_hex, 3, 2), F.substring(seq_hex, 1, 2)), 16, 10
    ).cast("bigint")
    expected = F.pmod((F.floor(F.col("abs_index") / F.col("cap")) + 1) * 2, F.lit(TWO_32)).cast("bigint")
    status = (
        F.when(F.col("sequence") == F.col("expected"), F.lit("committed"))
        .when(F.col("sequence") % 2 == 1, F.lit("torn"))
        .otherwise(F.lit("overwritten"))
    )
    out = exploded.withColumn("sequence", sequence).withColumn("expected", expected).withColumn("status", status)
    return out if with_bytes else out.drop("slot")


def first_deliveries(slots: DataFrame) -> DataFrame:
    """Committed slots without those that an earlier drain of the same ring delivered already.

    After a reconnect the ring is read from its start, so entries that are
    still in it come again: same index, same bytes.  The first delivery, by
    epoch and snap_seq, stays.  An index that a rebooted controller uses again
    for other content is a new entry.
    """
    delivery = F.struct("epoch", "snap_seq", *[c for c in slots.columns if c not in (*SNAP_KEY, "ring", "abs_index", "slot")])
    first = slots.filter(F.col("status") == "committed").groupBy("net_id", "symbol", "ring", "abs_index", "slot").agg(F.min(delivery).alias("_first"))
    return first.select("net_id", "symbol", "ring", "abs_index", "slot", "_first.*").select(*slots.columns)


def loss_report(plan: DataFrame, slots: DataFrame) -> DataFrame:
    """Lost and torn counts of every 'drain' snapshot that lost entries.

    ``slots`` may leave out log rings, whose losses follow from the plan alone.

    Metric rings: lost = skipped + overwritten visited slots, torn = torn
    visited slots, capacity = effective capacity.  Log rings: lost = pending -
    64 when pending > 128 (a fixed capacity of 128), torn 0.  Slots not visited
    because the blob was cut are not lost.
    """
    counts = slots.groupBy(*SNAP_KEY).agg(
        F.count_if(F.col("status") == "overwritten").alias("overwritten"),
        F.count_if(F.col("status") == "torn").alias("torn"),
    )
    df = plan.join(counts, SNAP_KEY, "left")
    is_metric = F.col("ring") == "metric"
    lost = F.when(
        is_metric, F.col("skipped") + F.coalesce(F.col("overwritten"), F.lit(0))
    ).otherwise(
        F.when(F.col("pending") > LOG_LOSS_CAPACITY, F.col("pending") - LOG_LOSS_CAPACITY // 2).otherwise(F.lit(0))
    )
    return (
        df.select(
            *SNAP_KEY,
            "ring",
            "observed_ts",
            lost.cast("bigint").alias("lost_count"),
            F.when(is_metric, F.coalesce(F.col("torn"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("torn_reads"),
            F.when(is_metric, F.col("cap")).otherwise(F.lit(LOG_LOSS_CAPACITY)).cast("bigint").alias("capacity"),
            F.col("overflow_cnt").alias("plc_overflow_total"),
        )
        .filter(F.col("lost_count") > 0)
    )


def loss_rows(snaps: DataFrame) -> DataFrame:
    """Loss report of all drains; only the slots of metric rings are visited."""
    plan = drain_plan(snaps)
    is_metric = F.col("ring") == "metric"
    return loss_report(plan, visited_slots(snaps.filter(is_metric), plan.filter(is_metric), with_bytes=False))


def drain_plan(snaps: DataFrame) -> DataFrame:
    """Headers, cursor and read plan of every 'drain' snapshot.

    The narrow header table (about a hundred bytes per snapshot) feeds both
    the cursor window and its chunk summaries; it is checkpointed so the blob
    column is read once for headers and once more for the visited slots,
    rather than once per branch.
    """
    return with_read_plan(with_cursor(snapshot_headers(snaps).checkpoint()))
