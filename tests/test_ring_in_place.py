"""Blobs are cut where they are read."""

import re

import pytest

from plantlake import sources
from plantlake.operators import ring as R
from plantlake.plans import ring_queries as Q


def test_no_exchange_carries_blobs(spark, sf001):
    snaps = sources.ring_snapshots(spark, sf001)
    slots = R.visited_slots(snaps, R.drain_plan(snaps))
    plan = slots._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moved = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*?)\]\n", plan)
    assert moved and not any("raw#" in columns or "content#" in columns for columns in moved)


@pytest.mark.parametrize("rows", [1, 100])
def test_time_slices_do_not_change_the_slots(spark, odd_dir, monkeypatch, rows):
    want = sorted(map(tuple, Q.ring_slot_status(spark, odd_dir).collect()))
    # slices of ``rows`` drain plans, about twenty at most
    n = R.drain_plan(sources.ring_snapshots(spark, odd_dir)).filter("n_visit > 0").count()
    monkeypatch.setattr(R, "PLAN_ROWS", max(rows, n // 20))
    assert sorted(map(tuple, Q.ring_slot_status(spark, odd_dir).collect())) == want
