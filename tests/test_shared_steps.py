"""Steps that several results need run once, and snapshots don't fill the executors."""

from plantlake import sources
from plantlake.operators import outputs
from plantlake.plans.jobs import LOG_RING_COLUMNS
from plantlake.streaming import ring_stream


def test_sampled_points_are_computed_once(spark, sf001):
    points = outputs.pull_points(sources.symbol_samples(spark, sf001), sources.subscriptions(spark, sf001))
    assert not any("symbol_samples" in f for f in points.inputFiles())


def test_drained_snapshots_are_not_kept_in_memory(spark, sf001, monkeypatch):
    read, drained = ring_stream._reread, []

    def reread(*args):
        drained.append(read(*args))
        return drained[-1]

    def build(slots, service):
        assert not drained[-1].storageLevel.useMemory
        return outputs.ring_log_records(slots, service)

    monkeypatch.setattr(ring_stream, "_reread", reread)
    ring_stream.drain_stream(spark, sf001, "log", "not_kept", build, LOG_RING_COLUMNS, "own", 3600, None)
    assert drained
