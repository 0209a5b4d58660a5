"""Steps that deal rows to tasks by their number, and the medians that are worked out in two ways."""

import datetime as dt

from pyspark.sql import functions as F

from plantlake.operators import joins, outputs, pull, ring, selection, sequences
from plantlake.plans import syslog_queries
from plantlake.schemas import SYMBOL_SAMPLES, SYSLOG_ENTRIES
from plantlake.sources import ring_snapshots, symbol_samples


def test_rows_are_dealt_to_as_many_tasks_as_they_need(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(cores * 10)
    assert joins.dealt(rows, cores * 10, ["id"], 5).rdd.getNumPartitions() == cores * 2
    assert joins.dealt(rows, cores * 10, ["id"], 10) is rows


def test_medians_of_small_and_large_groups(spark, monkeypatch):
    monkeypatch.setattr(selection, "BUCKETS", 8)
    values = {"one": [3.0], "small": [5.0, 1.0, 2.0, 9.0], "equal": [4.0] * 20, "large": [float(k * k % 101) for k in range(90)], "tail": [1.0, 2.0, 3.0] * 9 + [1e300]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v double")
    got = {r.k: r.median for r in selection.lower_median(rows, ["k"], "v").collect()}
    assert got == {k: sorted(vs)[(len(vs) - 1) // 2] for k, vs in values.items()}


def test_small_groups_are_sorted_in_one_pass(spark, monkeypatch):
    monkeypatch.setattr(selection, "_bucket", None)  # bucketing would fail
    rows = spark.range(1000).select((F.col("id") % 7).alias("k"), "id")
    assert selection.lower_median(rows, ["k"], "id").count() == 7


def test_ring_slots_are_dealt_by_their_number(spark, sf001, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    snaps = ring_snapshots(spark, sf001, "log")
    whole = ring.visited_slots(snaps, ring.drain_plan(snaps))
    monkeypatch.setattr(ring, "TASK_SLOTS", 64)
    slots = ring.visited_slots(snaps, ring.drain_plan(snaps))
    assert slots.rdd.getNumPartitions() > cores and slots.count() == whole.count()
    assert slots.exceptAll(whole).isEmpty()


def test_samples_are_dealt_by_their_number(spark, sf001, monkeypatch):
    samples = symbol_samples(spark, sf001).limit(100)
    whole = pull.distinct_samples(samples).count()
    monkeypatch.setattr(pull, "dealt", lambda df, rows, keys: joins.dealt(df, rows, keys, 1))
    dealt = pull.distinct_samples(samples)
    assert dealt.rdd.getNumPartitions() == 100 and dealt.count() == whole


def test_latest_points_are_those_of_bound_samples(spark, monkeypatch):
    values = [(0, 1.0), (0, 1.0), (0, 2.0), (400, float("nan")), (400, 9.0), (500, None), (900, 3.0), (1100, 3.0), (86_400_000, 3.0)]
    samples = spark.createDataFrame([(n, s, ms, v) for n in ("1.1", "1.2") for s in ("a", "b", "c") for ms, v in values], "net_id string, symbol string, ms long, d double")
    rows = samples.withColumn("ts", F.timestamp_millis("ms")).withColumn("plc_type", F.lit("LREAL"))
    samples = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SYMBOL_SAMPLES])
    # the last two feed one series at different cycles, and the first comes twice with other units
    entries = [("a", "m", "s", 500, True), ("a", "m", "kg", 500, True), ("b", "n", "s", None, False), ("b", "n", "s", 1000, True)]
    subs = spark.createDataFrame(entries, "symbol string, name string, unit string, cycle_time_ms long, send_on_change boolean")
    subs = subs.select("*", F.lit("").alias("description"), F.lit("gauge").alias("type"), F.create_map(F.lit(""), F.lit("x"), F.lit("k"), F.lit("v")).alias("attributes"))
    catalogue = pull.valid_catalogue(subs)
    columns = ["net_id", "ts", "value", "sub_id"]
    expected = pull.cycle_sampled(pull.bound_samples(samples, catalogue).filter("value is not null")).select(*columns)
    expected = sorted(map(repr, expected.collect()))
    monkeypatch.setattr(pull, "distinct_samples", None)  # dropping copies first would fail
    points = pull.latest_points(samples, pull.numbered_series(catalogue)).select(*columns)
    assert expected and sorted(map(repr, points.collect())) == expected
    sent = outputs.pull_points(samples, subs).filter("symbol = 'a'").collect()
    assert sorted((r.net_id, r.ts.microsecond // 1000, str(r.value)) for r in sent) == [(n, *p) for n in ("1.1", "1.2") for p in ((400, "nan"), (900, "3.0"))]
    assert all(r.attributes == {"k": "v"} for r in sent)


def test_attributes_are_cleaned_once_per_subscription(spark):
    subs = spark.createDataFrame([("a", "m")], "symbol string, name string")
    empty = {c: F.lit(None).cast("string") for c in ("unit", "description", "data_type", "is_monotonic", "temporality")}
    subs = subs.withColumns(empty | {"sub_id": F.lit(1), "on_change": F.lit(True), "attributes": F.create_map(F.lit(""), F.lit("x"), F.lit("k"), F.lit("v"))})
    assert outputs.catalogue_details(subs).first().attributes == {"k": "v"}


def test_previous_values_in_one_order_need_one_sort(spark, capsys):
    rows = spark.createDataFrame([("a", 1, 1.0), ("a", 2, None), ("a", 11, 3.0), ("b", 25, 4.0), ("b", 30, 5.0)], "k string, t long, v double")
    got = sequences.with_previous(rows, ["k"], ["t"], ["v"], F.floor(F.col("t") / 10))
    assert {(r.k, r.t): r.prev_v for r in got.collect()} == {("a", 1): None, ("a", 2): 1.0, ("a", 11): None, ("b", 25): None, ("b", 30): 4.0}
    got.explain()
    assert "SortAggregate" not in capsys.readouterr().out


def test_logger_entries_are_dealt_by_their_number(spark, monkeypatch):
    start = dt.datetime(2026, 1, 1)
    entries = [("1.1", start + dt.timedelta(seconds=k % 600), start, "s", 1, ["error"], "No license found!") for k in range(640)]
    entries = spark.createDataFrame(entries, SYSLOG_ENTRIES)
    monkeypatch.setattr(syslog_queries, "TASK_RECORDS", 10)
    dealt = syslog_queries.classified(entries)
    assert dealt.rdd.getNumPartitions() == 64
    assert dealt.filter("pattern = 'no_license'").count() == 600
