"""Jobs whose output has no row return an empty table."""

from plantlake.plans import jobs


def test_event_job_with_both_switches_off(spark, sf001):
    out = jobs.lifecycle_event_ingest(spark, sf001, plc_state_changes=False, connection_events=False)
    assert out.columns and out.count() == 0
